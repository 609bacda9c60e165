"""Language of texts by a linear-chain conditional random field over their words.

Each word gets a label, so texts that switch between languages are told apart
word by word. A word's features are its affixes, its runs of three bytes and
whether the lexicon knows it. Weights of features and of transitions between
labels are learned together, on passages spliced from texts in different
languages. The forward-backward algorithm then gives each word's probability
for each language, and a text's language is the one most of its words have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impactlens.llm.encoding import forget_texts, slices, stretches

UNKNOWN = "und"

#: Labelled documents per language that the model is fitted on, chosen by a hash of their text.
FITTED_DOCUMENTS = 200
LEXICON_WORDS = 4_000

#: Hashed features. Words of the lexicon have ids after them.
HASHED = 1 << 16

#: Words in a chain; longer texts are several chains.
CHAIN = 128
PUNCTUATION = " \t\n\v\f\r.,;:!?()[]{}\"'«»“”„|*#$%&<>-–"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray


def clean_words(pieces: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(pieces), characters=PUNCTUATION)


def word_features(words: pa.Array, lexicon: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature ids of all words, and the word that each belongs to."""
    padded = pc.binary_join_element_wise(pa.scalar(" "), words, pa.scalar(" "), "")
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1).astype(np.int64)
    data = np.append(np.frombuffer(padded.buffers()[2], np.uint8)[: offsets[-1]], [0, 0, 0, 0]).astype(np.uint32)

    def hashed(at: np.ndarray, n_bytes: int, kind: int) -> np.ndarray:
        value = np.full(len(at), kind, np.uint32)
        for i in range(n_bytes):
            value = (value ^ data[at + i]) * np.uint32(0x01000193)
        return (value ^ value >> np.uint32(15)) % np.uint32(HASHED)

    lengths = np.diff(offsets)
    word = np.arange(len(words))
    owner = np.repeat(word, lengths)
    at = np.arange(offsets[-1])
    inside = at + 3 <= np.repeat(offsets[1:], lengths)
    long = lengths >= 6
    known = pc.index_in(words, value_set=lexicon).fill_null(-1).to_numpy()
    listed = np.flatnonzero(known >= 0)
    ids = [
        hashed(at[inside], 3, 1),
        hashed(offsets[:-1][long], 5, 2),
        hashed(offsets[1:][long] - 5, 5, 3),
        HASHED + known[listed],
    ]
    return np.concatenate(ids).astype(np.int64), np.concatenate([owner[inside], word[long], word[long], listed])


def emissions(ids: np.ndarray, owner: np.ndarray, n_words: int, weights: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(owner, w[ids], n_words) for w in weights.T], axis=1)


def marginals(scores: np.ndarray, transitions: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities by forward-backward, and the expected transitions.

    ``scores`` is chains x words x labels; ``used`` says which places hold a word.
    """
    potential = np.where(used[:, :, None], np.exp(scores - scores.max(axis=2, keepdims=True)), 1.0)
    step = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(potential), np.ones_like(potential)
    forward[:, 0] = potential[:, 0] / potential[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, scores.shape[1]):
        after = (forward[:, t - 1] @ step) * potential[:, t]
        forward[:, t] = after / after.sum(axis=1, keepdims=True)
    for t in range(scores.shape[1] - 2, -1, -1):
        before = (backward[:, t + 1] * potential[:, t + 1]) @ step.T
        backward[:, t] = before / before.sum(axis=1, keepdims=True)
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    following = potential[:, 1:] * backward[:, 1:]
    norm = np.einsum("nti,ij,ntj->nt", forward[:, :-1], step, following)
    pairs = np.einsum("nti,ntj->ij", forward[:, :-1] * (used[:, 1:] / norm)[:, :, None], following) * step
    return both, pairs


def fit(texts: list[str], languages: list[str], rounds: int = 80, seed: int = 0) -> LanguageModel | None:
    """Fit the model by gradient ascent on passages that switch between the texts' languages; None without texts."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    words_of = {}
    for name in names:
        own = pa.array([t for t, x in zip(texts, languages, strict=True) if x == name], pa.string())
        words = clean_words(stretches(own)[0])
        words_of[name] = words.filter(pc.match_substring_regex(words, r"\p{L}"))
    words_of = {name: words for name, words in words_of.items() if len(words)}
    names = sorted(words_of)
    if not names:
        return None
    coded = pa.chunked_array([words_of[name] for name in names]).combine_chunks().dictionary_encode()
    index, n_labels = coded.indices.to_numpy(), len(names)
    starts = np.cumsum([0, *(len(words_of[name]) for name in names)])
    common = np.argsort(-np.bincount(index), kind="stable")[:LEXICON_WORDS]
    lexicon = coded.dictionary.take(pa.array(common))
    ids, owner = word_features(coded.dictionary, lexicon)
    order = np.argsort(owner, kind="stable")
    ids, sizes = ids[order], np.bincount(owner, minlength=len(coded.dictionary))
    first = np.cumsum(sizes) - sizes
    weights, transitions = np.zeros((HASHED + len(lexicon), n_labels)), np.zeros((n_labels, n_labels))
    squares = [np.full_like(weights, 1e-2), np.full_like(transitions, 1e-2)]
    chains, length = 96, 64
    for _ in range(rounds):
        labels = np.empty((chains, length), np.int64)
        places = np.empty((chains, length), np.int64)
        for row in range(chains):
            at = 0
            while at < length:
                label, run = rng.integers(n_labels), min(int(rng.integers(4, length)), length - at)
                own = starts[label + 1] - starts[label]
                places[row, at : at + run] = starts[label] + (rng.integers(own) + np.arange(run)) % own
                labels[row, at : at + run] = label
                at += run
        word, label = index[places].ravel(), labels.ravel()
        n = sizes[word]
        ends = np.cumsum(n)
        used_ids = ids[np.arange(ends[-1]) + np.repeat(first[word] - ends + n, n)]
        used_by = np.repeat(np.arange(len(word)), n)
        scores = emissions(used_ids, used_by, len(word), weights).reshape(chains, length, n_labels)
        expected, pairs = marginals(scores, transitions, np.ones((chains, length), bool))
        missed = np.eye(n_labels)[label] - expected.reshape(-1, n_labels)
        observed = np.bincount((labels[:, :-1] * n_labels + labels[:, 1:]).ravel(), minlength=n_labels**2)
        steps = [
            np.stack([np.bincount(used_ids, missed[used_by, k], len(weights)) for k in range(n_labels)], axis=1) / chains,
            (observed.reshape(n_labels, n_labels) - pairs) / chains,
        ]
        for value, step, square in zip((weights, transitions), steps, squares, strict=True):
            square += step**2
            value += 0.2 * step / np.sqrt(square)
    return LanguageModel(names, lexicon, weights, transitions)


def predict(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the share of its words in each language, and its number of words with a letter."""
    shares, _, n_words = judged(model, texts)
    return shares, n_words


def judged(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``predict``, with each text's certainty between: the mean over its words of the likeliest language's probability."""
    pieces, first = stretches(pc.fill_null(texts.cast(pa.string()), ""))
    shares, n_labels = np.zeros((len(texts), len(model.languages))), len(model.languages)
    certainty = np.zeros(len(texts))
    if not len(pieces):
        return shares, certainty, np.zeros(len(texts))
    coded = pieces.dictionary_encode()
    words = clean_words(coded.dictionary)
    lettered = pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)
    emitted = emissions(*word_features(words, model.lexicon), len(words), model.weights) * lettered[:, None]
    which = coded.indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    keep = lettered[which]
    which, text = which[keep], text[keep]
    n_words = np.bincount(text, minlength=len(texts))
    chains = -(-n_words // CHAIN)
    within = np.arange(len(text)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    row = np.repeat(np.cumsum(chains) - chains, n_words) + within // CHAIN
    for start in range(0, int(chains.sum()), 4096):
        own = (row >= start) & (row < start + 4096)
        at = row[own] - start, within[own] % CHAIN
        size = int(at[0].max()) + 1
        scores, used = np.zeros((size, CHAIN, n_labels)), np.zeros((size, CHAIN), bool)
        scores[at], used[at] = emitted[which[own]], True
        found = marginals(scores, model.transitions, used)[0][at]
        for k in range(n_labels):
            shares[:, k] += np.bincount(text[own], found[:, k], len(texts))
        certainty += np.bincount(text[own], found.max(axis=1), len(texts))
    return shares / np.maximum(n_words, 1)[:, None], certainty / np.maximum(n_words, 1), n_words


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: one in three, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on(docs: DataFrame, text_column: str, language_column: str, per_language: int = FITTED_DOCUMENTS) -> LanguageModel | None:
    """Fit on at most ``per_language`` labelled documents of each language."""
    labelled = docs.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    by_hash = Window.partitionBy(language_column).orderBy(F.xxhash64(text_column), text_column)
    sample = labelled.select(language_column, text_column).withColumn("__n", F.row_number().over(by_hash)).where(F.col("__n") <= per_language)
    rows = sorted(tuple(row)[:2] for row in sample.collect())
    return fit([text for _, text in rows], [language for language, _ in rows])


def identify_languages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """One row per document: ``held_out``, ``lang_pred`` and ``score``, the share of its words in that language.

    The model is fitted on labelled documents that are not held out; the
    prediction reads the text alone. ``lang_pred`` is ``und`` and the score 0
    for a null text, one without a letter, or when no document has a label.
    Each input row gives a row.
    """
    learned = docs.where(~is_held_out(F.col(id_column)))
    model = docs.sparkSession.sparkContext.broadcast(fit_on(learned, text_column, language_column))
    id_type = docs.schema[id_column].dataType.simpleString()

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*(model.value.languages if model.value else []), UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, text_column):
                best, score = np.full(len(part), len(names) - 1), np.zeros(len(part))
                if model.value:
                    shares, _, n_words = judged(model.value, _texts(part, text_column))
                    best = np.where(n_words > 0, shares.argmax(axis=1), best)
                    score = np.where(n_words > 0, np.minimum(shares.max(axis=1), 1.0), 0.0)
                yield pa.record_batch([part.column(id_column), pa.array(names[best], pa.string()), pa.array(score)], [id_column, "lang_pred", "score"])

    found = docs.select(id_column, text_column).mapInArrow(label, f"`{id_column}` {id_type}, lang_pred string, score double")
    return found.select(id_column, is_held_out(F.col(id_column)).alias("held_out"), "lang_pred", "score")


def _texts(batch: pa.RecordBatch, text_column: str) -> pa.Array:
    return pc.fill_null(batch.column(text_column).cast(pa.string()), "")


def drop_unidentified(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", min_certainty: float = 0.5
) -> DataFrame:
    """``docs`` without texts that have no letter, or whose words are in no language for certain; columns unchanged.

    Each word counts by the probability of its own likeliest language, so texts
    that switch between languages stay. Without a model all texts with a letter do.
    Rows are judged one by one, whatever their ids.
    """
    learned = docs.where(~is_held_out(F.col(id_column)))
    model = docs.sparkSession.sparkContext.broadcast(fit_on(learned, text_column, language_column))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_texts()
        for batch in batches:
            for part in slices(batch, text_column):
                texts = _texts(part, text_column)
                if model.value:
                    certain = judged(model.value, texts)[1] >= min_certainty
                else:
                    certain = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                yield part.filter(pa.array(certain, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
