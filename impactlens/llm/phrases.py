"""Collocations: phrases whose words keep company more than their parts' frequencies explain.

Phrases grow from the most promising words first. No phrase can score more than
a bound that the count of its first word sets, and another that its last word
sets, so words are taken up in order of their bounds, by classes of frequency,
and growth stops in a language once no word left could reach the lowest score
that is still reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impactlens.llm.blocks import blocks_of, list_row
from impactlens.llm.scratch import scratch_table

#: Bytes of text in a block. Larger blocks repeat fewer words among them and need more memory.
BLOCK_BYTES = 16 << 20

#: Words of the longest phrase. The columns of a window hold this many.
LONGEST = 5

#: Classes of words taken up next in a language that has too few phrases to report so far.
MORE_CLASSES = 5

#: What each byte is: 0 part of a word, 1 a space between words, 2 the end of a piece.
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[[10, 11, 12, 13, *b".,;:!?"]] = 2

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def words_of(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The lower-cased words of all texts in order, and for each whether a piece starts with it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1 + texts.offset)[texts.offset :]
    if not len(texts) or offsets[-1] == offsets[0]:
        return pa.array([], pa.string()), np.zeros(0, bool)
    flat = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    kind = _KIND[flat]
    in_word = kind == 0
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    first_bytes = (offsets[:-1] - offsets[0])[np.diff(offsets) > 0]
    begins[first_bytes] = in_word[first_bytes]
    breaks = kind == 2
    breaks[first_bytes] = True
    starts = np.flatnonzero(begins)
    if not len(starts):
        return pa.array([], pa.string()), np.zeros(0, bool)
    # Breaks up to a word, its own first byte included when a text starts there.
    seen = np.cumsum(breaks)[starts]
    bounds = np.append(np.cumsum(in_word)[starts] - 1, in_word.sum()).astype(np.int32)
    kept = _LOWER[flat[in_word]]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(kept)), np.diff(seen, prepend=-1) > 0


def _runs(sequence: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """``sequence`` without the words whose id is 0, nor those that stand alone between breaks; breaks are 0."""
    kept = np.where(np.append(0, ids)[sequence] > 0, sequence, 0)
    before, after = np.append(0, kept[:-1]), np.append(kept[1:], 0)
    kept = np.where((before > 0) | (after > 0), kept, 0)
    return kept[(kept > 0) | (np.append(0, kept[:-1]) > 0)]


def _windows(sequence: np.ndarray, ids: np.ndarray, last: int) -> dict[str, np.ndarray]:
    """Distinct runs of two to ``LONGEST`` words from each word taken up, as ids with their number.

    They go forward, and also ``back`` from the word where they hold a word not
    taken up, whose phrases don't start where one is taken up.
    """
    taken_up = np.append(False, (ids & 63) <= last)
    padded = np.concatenate([np.zeros(LONGEST, sequence.dtype), sequence, np.zeros(LONGEST, sequence.dtype)])
    starts = np.flatnonzero(taken_up[padded])
    sides = []
    for step in (1, -1):
        at = starts[padded[starts + step] > 0]
        columns = [padded[at]]
        for k in range(1, LONGEST):
            columns.append(np.where(columns[-1] > 0, padded[at + step * k], 0))
        run = np.stack(columns)
        sides.append(run if step > 0 else run[:, ((run > 0) & ~taken_up[run]).any(axis=0)])
    run = np.concatenate(sides, axis=1)
    back = np.repeat([False, True], [x.shape[1] for x in sides])
    order = np.lexsort([*run[::-1], back])
    run, back = run[:, order], back[order]
    new = np.ones(len(back), bool)
    new[1:] = (run[:, 1:] != run[:, :-1]).any(axis=0) | (back[1:] != back[:-1])
    first = np.flatnonzero(new)
    named = {f"w{k + 1}": np.append(0, ids)[x[first]] for k, x in enumerate(run)}
    return {"back": back[first]} | named | {"times": np.diff(np.append(first, len(back)))}


def _score(a: str, n: str, left: str, right: str) -> Column:
    """floor(1000 a n / (left right)) without rounding on the way."""
    wide = [f"cast({x} as decimal(19, 0))" for x in (a, n, left, right)]
    return F.expr(f"({wide[0]} * {wide[1]} * 1000) div ({wide[2]} * {wide[3]})")


def _class(word: Column) -> Column:
    """The frequency class of a word, the power of two at or below its count, which its id carries."""
    return word.bitwiseAND(F.lit(63))


def phrase_collocations(
    docs: DataFrame,
    top: int = 2000,
    least: int = 100,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """The ``top`` collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends,
    and those into words at spaces and tabs. A candidate is a run of two to five
    words within a piece that occurs ``least`` times or more (``a``). Cut in two,
    its parts occur ``l`` and ``r`` times; with ``n`` words in the language, the
    cut scores floor(1000 a n / (l r)). The lowest cut counts, the first of equal
    ones. A candidate that only ever occurs within the same longer one is left
    out. Ties are ranked by ``a``, then by the phrase's bytes.

    A null text has no words, and a null language is ``und``. Rows count one by
    one, whatever their ids. An empty table gives an empty result.
    """

    def gather_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for block in blocks_of(batches, "text", BLOCK_BYTES):
            for lang in pc.unique(block["lang"]).to_pylist():
                texts = block.filter(pc.equal(block["lang"], lang))["text"]
                found, starts = words_of(texts)
                coded = found.dictionary_encode()
                index = coded.indices.to_numpy()
                # Word numbers from 1, with a 0 before each piece.
                sequence = np.insert(index + 1, np.flatnonzero(starts), 0).astype("<i4")
                times = np.bincount(index, minlength=len(coded.dictionary))
                yield list_row(
                    {"block": number, "lang": lang, "n_words": len(index), "words": coded.dictionary, "times": times, "sequence": sequence.tobytes()}
                )
                number += 1

    texts = docs.select(
        F.coalesce(F.col(language_column).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    blocks = scratch_table(
        texts.mapInArrow(gather_words, "block long, lang string, n_words long, words array<string>, times array<long>, sequence binary"),
        "word-blocks",
    )
    # All blocks' rows of a word meet, one from each block. The first lends the word its number.
    same_word = Window.partitionBy("lang", "word")
    places = scratch_table(
        blocks.select(F.col("block").alias("in_block"), "lang", F.posexplode(F.arrays_zip("words", "times")).alias("place", "w"))
        .select("in_block", "lang", "place", F.col("w.words").alias("word"), "w.times", F.monotonically_increasing_id().alias("own"))
        .select("*", F.sum("times").over(same_word).alias("a"), F.min("own").over(same_word).alias("number"))
        .where(F.col("a") >= least)
        .select(
            "in_block",
            "place",
            (F.col("number") * 64 + 64 + F.length(F.bin("a")) - 1).alias("id"),
            F.when(F.col("own") == F.col("number"), F.struct("lang", "word", "a")).alias("word"),
        ),
        "frequent-words",
    )
    words = places.where("word is not null").select("id", "word.*")

    def number_words(block: pa.Table, frequent: pa.Table) -> pa.Table:
        sequence = np.frombuffer(block["sequence"][0].as_buffer(), "<i4")
        ids = np.zeros(int(sequence.max(initial=0)), np.int64)
        ids[frequent["place"].to_numpy()] = frequent["id"].to_numpy()
        runs = _runs(sequence, ids)
        used, runs = np.unique(np.append(0, runs), return_inverse=True)
        row = {"lang": block["lang"][0].as_py(), "ids": np.append(0, ids)[used[1:]], "runs": runs[1:].astype("<i4").tobytes()}
        return pa.Table.from_batches([list_row(row)])

    runs = scratch_table(
        blocks.select("block", "lang", "sequence")
        .groupBy("block")
        .cogroup(places.select("in_block", "place", "id").groupBy("in_block"))
        .applyInArrow(number_words, "lang string, ids array<long>, runs binary"),
        "word-runs",
    )

    open_languages = scratch_table(_first_classes(words).join(blocks.groupBy("lang").agg(F.sum("n_words").alias("n")), "lang"), "open-languages")
    settled = []
    while not open_languages.isEmpty():
        phrases = _grown(runs, words, open_languages, least)
        reached = open_languages.join(_lowest_reported(phrases, top), "lang", "left").select(
            "lang", "n", "last", "highest", "lowest", _last_class("n", "lowest", "last").alias("needed")
        )
        reached = scratch_table(reached.withColumn("done", F.least("needed", "highest") <= F.col("last")), "reached-languages")
        done = reached.where("done").select("lang", F.coalesce("lowest", F.lit(0)).alias("lowest"))
        settled.append(phrases.join(done, "lang").where("score >= lowest").drop("lowest"))
        open_languages = reached.where("not done").select("lang", F.col("needed").alias("last"), "highest", "n")
    if not settled:
        return docs.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    return _ranked(reduce(DataFrame.unionByName, settled), words, top)


def _first_classes(words: DataFrame) -> DataFrame:
    """The ``highest`` class of each language's words, and the ``last`` to begin with: the rarest words, a sixteenth of all occurrences."""
    classes = words.groupBy("lang", _class(F.col("id")).alias("class")).agg(F.sum("a").alias("a"))
    upto = F.sum("a").over(Window.partitionBy("lang").orderBy("class"))
    every = F.sum("a").over(Window.partitionBy("lang"))
    return (
        classes.select("lang", "class", (upto * 16 <= every).alias("rare"))
        .groupBy("lang")
        .agg(F.coalesce(F.max(F.when(F.col("rare"), F.col("class"))), F.min("class")).alias("last"), F.max("class").alias("highest"))
    )


def _lowest_reported(phrases: DataFrame, top: int) -> DataFrame:
    """The score of each language's ``top``-th phrase, for languages that have as many."""
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"))
    return phrases.select("lang", "score", F.row_number().over(best_first).alias("rank")).where(F.col("rank") <= top).groupBy("lang").agg(
        F.max(F.when(F.col("rank") == top, F.col("score"))).alias("lowest")
    )


def _last_class(n: str, lowest: str, last: str) -> Column:
    """The last class of words that a phrase scoring ``lowest`` can start or end with; without one, some more than ``last``.

    A phrase occurs no more often than its part after the first word, so it
    scores at most 1000 n divided by the first word's count, and likewise for
    the last word.
    """
    return F.expr(f"case when {lowest} is null then {last} + {MORE_CLASSES} when {lowest} > 0 then length(bin((1000 * {n}) div {lowest})) - 1 else 63 end")


def _grown(runs: DataFrame, words: DataFrame, languages: DataFrame, least: int) -> DataFrame:
    """Scored phrases of these languages that start and end with words of the classes up to ``last``.

    Phrases of three words or more grow from pairs that are frequent themselves.
    They are counted if either end is taken up, so that every part of a scored
    phrase, and every longer phrase around it, has its count.
    """
    names = [f"w{k}" for k in range(1, LONGEST + 1)]

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = batch["ids"][row].values.to_numpy() if len(batch["ids"][row]) else np.zeros(0, np.int64)
                last = batch["last"][row].as_py()
                found = _windows(np.frombuffer(batch["runs"][row].as_buffer(), "<i4"), ids, last)
                same = {"lang": batch["lang"][row], "last": batch["last"][row]}
                whole = pa.table({k: pa.repeat(v, len(found["times"])) for k, v in same.items()} | found)
                yield from whole.to_batches(max_chunksize=1 << 16)

    windows = scratch_table(
        runs.join(languages.select("lang", F.col("last").cast("int").alias("last")), "lang")
        .select("lang", "last", "ids", "runs")
        .mapInArrow(list_windows, f"lang string, last int, back boolean, {', '.join(f'{x} long' for x in names)}, times long"),
        "word-windows",
    )
    pairs = scratch_table(
        windows.where(~F.col("back") | (_class(F.col("w2")) > F.col("last")))
        .groupBy("lang", "last", F.when(F.col("back"), F.col("w2")).otherwise(F.col("w1")).alias("p1"), F.when(F.col("back"), F.col("w1")).otherwise(F.col("w2")).alias("p2"))
        .agg(F.sum("times").alias("a"))
        .where(F.col("a") >= least),
        "frequent-pairs",
    )
    held = [F.col(x) for x in names]
    forward = [F.when(held[k - 1] > 0, F.array(*held[:k])) for k in range(3, LONGEST + 1)]
    backward = [F.when(_class(held[k - 1]) > F.col("last"), F.array(*held[k - 1 :: -1])) for k in range(3, LONGEST + 1)]
    longer = scratch_table(
        windows.where("w3 > 0")
        .select("*", F.when(F.col("back"), F.col("w2")).otherwise(F.col("w1")).alias("p1"), F.when(F.col("back"), F.col("w1")).otherwise(F.col("w2")).alias("p2"))
        .join(pairs.select("p1", "p2"), ["p1", "p2"])
        .select("lang", "last", "times", F.explode(F.array_compact(F.when(F.col("back"), F.array(*backward)).otherwise(F.array(*forward)))).alias("phrase"))
        .groupBy("lang", "last", "phrase")
        .agg(F.sum("times").alias("a"))
        .where(F.col("a") >= least),
        "frequent-phrases",
    )
    every = pairs.select("lang", "last", F.array("p1", "p2").alias("phrase"), "a").unionByName(longer)
    counts = every.select("phrase", "a").unionByName(words.select(F.array("id").alias("phrase"), "a"))
    size = F.size("phrase")
    within = longer.select(F.explode(F.array(F.slice("phrase", 1, size - 1), F.slice("phrase", 2, size - 1))).alias("phrase"), "a").distinct()
    taken_up = (_class(F.element_at("phrase", 1)) <= F.col("last")) & (_class(F.element_at("phrase", -1)) <= F.col("last"))
    scored = (
        every.where(taken_up)
        .join(within, ["phrase", "a"], "left_anti")
        .join(languages.select("lang", "n"), "lang")
        .select("lang", "n", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
        .withColumn("left", F.slice("phrase", F.lit(1), F.col("cut")))
        .withColumn("right", F.slice("phrase", F.col("cut") + 1, size - F.col("cut")))
        .join(counts.select(F.col("phrase").alias("left"), F.col("a").alias("l")), "left")
        .join(counts.select(F.col("phrase").alias("right"), F.col("a").alias("r")), "right")
        .groupBy("lang", "n", "phrase", "a")
        .agg(F.min(F.struct(_score("a", "n", "l", "r").alias("score"), "cut", "l", "r")).alias("lowest"))
        .select("lang", "n", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
    )
    return scratch_table(scored, "scored-phrases")


def _ranked(phrases: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language, spelled out."""
    spelled = (
        phrases.select("*", F.posexplode("phrase").alias("place", "id"))
        .join(words.select("id", "word"), "id")
        .groupBy(*phrases.columns)
        .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("parts"))
        .withColumn("phrase", F.array_join("parts.word", " "))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        spelled.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
