"""Alignment of two tokenizers' tokens over the same texts.

Token A is a byte-level tokenizer's, token B a sentencepiece model's. Both
leave a border where white space starts, so a text falls into stretches that
are aligned apart, each distinct one of a block once. All stretches of a block
are merged in lockstep: one state vector holds a pointer into the A tokens and
one into the B tokens for each of them, and every step links the two tokens
pointed at and moves the pointer of the one that ends first, or both.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.llm.blocks import blocks_of, list_row
from impactlens.llm.encoding import TextEncoder, gather
from impactlens.llm.scratch import scratch_table

#: Bytes of text in a block. Larger blocks repeat fewer pairs among them and need more memory.
BLOCK_BYTES = 8 << 20

#: Links handled at a time when a block's texts are gone through, or those of one text. They bound memory and change no result.
SLICE_LINKS = 1 << 20

#: Distinct stretches aligned at a time, and those whose A ids a worker remembers at most.
SLICE_STRETCHES = 1 << 16
REMEMBERED = 150_000

#: White space besides the plain space, before which a space is no border; texts with a wide one stay whole.
_OTHER_SPACE = np.zeros(256, dtype=bool)
_OTHER_SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
_WIDE_SPACE = "[\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def lockstep(
    a_ends: np.ndarray, a_first: np.ndarray, b_ends: np.ndarray, b_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts between the A and B tokens of many texts at once.

    ``a_ends`` holds the byte offsets at which the A tokens of all texts end,
    counted from the start of their text; text ``t`` has those from
    ``a_first[t]`` to before ``a_first[t + 1]``, one or more. ``b_ends`` and
    ``b_first`` are the same for B, and both sides of a text end at the same byte.
    Returns the A and B numbers of each pair of tokens that share a byte, and
    those of each pair that end together, which is where the text can be cut.
    """
    i, j = a_first[:-1].astype(np.int64), b_first[:-1].astype(np.int64)
    i_stop, j_stop = a_first[1:], b_first[1:]
    linked_a, linked_b, cut_a, cut_b = [], [], [], []
    while len(i):
        end_a, end_b = a_ends[i], b_ends[j]
        linked_a.append(i)
        linked_b.append(j)
        together = end_a == end_b
        cut_a.append(i[together])
        cut_b.append(j[together])
        i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        going = i < i_stop
        if not going.all():  # finished texts leave the vector
            i, j, i_stop, j_stop = i[going], j[going], i_stop[going], j_stop[going]
    none = [np.zeros(0, np.int64)]
    return tuple(np.concatenate(x or none) for x in (linked_a, linked_b, cut_a, cut_b))


class _Vocabulary:
    """The bytes that each token id stands for, put together."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        return gather(self.flat, self.starts[ids], self.lengths[ids])


class TokenAligner:
    """Both tokenizers, and the links between their tokens in stretches of text."""

    def __init__(self, a_path: str, b_path: str):
        import sentencepiece

        self.a = TextEncoder(a_path)
        self.a.tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        of_symbol = {symbol: bytes([ord(byte)]) for byte, symbol in self.a.letters.items()}
        symbols = [self.a.tokenizer.id_to_token(i) or "" for i in range(self.a.tokenizer.get_vocab_size())]
        self.a_vocabulary = _Vocabulary([b"".join(of_symbol.get(x, b"") for x in s) for s in symbols])
        self.b_vocabulary = _Vocabulary([self._piece(i) for i in range(self.b.get_piece_size())])
        self.space = self.b.piece_to_id("▁")
        size = max(len(symbols), self.b.get_piece_size())
        self.decimals = _Vocabulary([b"%d%c" % (i, mark) for i in range(size) for mark in b",|;"])

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def b_ids(self, pieces: list[str]) -> list[list[int]]:
        """B's ids for stretches that start with a space, which the model adds itself."""
        found = self.b.encode([x[1:] for x in pieces], num_threads=1)
        return [ids or [self.space] for ids in found]

    def align(self, pieces: pa.StringArray) -> dict[str, np.ndarray | pa.Array]:
        """For each stretch: whether both spell it, its tokens, groups and links, and its groups as text."""
        strings = pieces.to_pylist()
        if len(self.a.known) > REMEMBERED:
            self.a.known.clear()
        a_parts = self.a.ids_of(strings)
        b_parts = self.b_ids(strings)
        n_a = np.fromiter(map(len, a_parts), np.int64, len(strings)) // 4
        n_b = np.fromiter(map(len, b_parts), np.int64, len(strings))
        a = np.frombuffer(b"".join(a_parts), "<u4").astype(np.int64)
        b = np.fromiter((x for ids in b_parts for x in ids), np.int64, int(n_b.sum()))
        valid = self._spelled(pieces, a, n_a, self.a_vocabulary) & self._spelled(pieces, b, n_b, self.b_vocabulary)
        if not valid.all():
            a, b = a[np.repeat(valid, n_a)], b[np.repeat(valid, n_b)]
            n_a, n_b = n_a * valid, n_b * valid
        rows = np.flatnonzero(valid)
        a_first, b_first = (np.append(0, np.cumsum(n[rows])) for n in (n_a, n_b))
        a_ends, b_ends = np.cumsum(self.a_vocabulary.lengths[a]), np.cumsum(self.b_vocabulary.lengths[b])
        link_a, link_b, cut_a, cut_b = lockstep(a_ends, a_first, b_ends, b_first)
        of_link = rows[np.searchsorted(a_first, link_a, "right") - 1]
        order = np.argsort(of_link, kind="stable")
        text, bounds = self._groups(a, b, np.sort(cut_a), np.sort(cut_b))
        ends = np.zeros(len(strings) + 1, np.int64)
        ends[1:] = np.cumsum(n_a + n_b)
        return {
            "valid": valid,
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.bincount(rows[np.searchsorted(a_first, cut_a, "right") - 1], minlength=len(strings)),
            "n_links": np.bincount(of_link, minlength=len(strings)),
            "link_a": a[link_a[order]],
            "link_b": b[link_b[order]],
            "groups": pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(strings), [None, pa.py_buffer(bounds[ends]), pa.py_buffer(text)]
            ),
        }

    @staticmethod
    def _spelled(pieces: pa.StringArray, ids: np.ndarray, counts: np.ndarray, vocabulary: _Vocabulary) -> np.ndarray:
        """Whether each stretch's tokens spell its bytes."""
        spelled = vocabulary.spelled(ids)
        bounds = np.append(0, np.cumsum(vocabulary.lengths[ids]))[np.append(0, np.cumsum(counts))]
        joined = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(pieces), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(spelled))]
        )
        return pc.equal(joined, pieces.cast(pa.large_binary())).to_numpy(zero_copy_only=False)

    def _groups(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``a1,a2|b1;`` for each group in order, and the byte at which each token's part starts (and the last ends)."""
        n_a, n_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
        at_a = np.arange(len(a)) + np.repeat(np.cumsum(n_b) - n_b, n_a)
        at_b = np.arange(len(b)) + np.repeat(np.cumsum(n_a), n_b)
        parts = np.empty(len(a) + len(b), np.int64)
        parts[at_a], parts[at_b] = a * 3, b * 3
        parts[at_a[cut_a]] += 1
        parts[at_b[cut_b]] += 2
        return np.ascontiguousarray(self.decimals.spelled(parts)), np.append(0, np.cumsum(self.decimals.lengths[parts]))


@functools.lru_cache(maxsize=1)
def token_aligner(a_path: str, b_path: str) -> TokenAligner:
    """The worker's aligner for these files; it stays for the worker's later tasks."""
    return TokenAligner(a_path, b_path)


def spaced_stretches(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """A space and each text, cut before each space that follows no white space; and for each text (and one past the last) the index of its first stretch."""
    texts = pc.binary_join_element_wise(pa.scalar(""), texts, pa.scalar(" ")).cast(pa.string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return pa.array([], pa.string()), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1 + texts.offset)[texts.offset :]
    data = texts.buffers()[2].slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
    offsets = offsets - offsets[0]
    flat = np.frombuffer(data, np.uint8)
    start = np.empty(len(flat), bool)
    start[0] = True
    np.logical_and(flat[1:] == 32, ~_OTHER_SPACE[flat[:-1]], out=start[1:])
    for i in np.flatnonzero(pc.match_substring_regex(texts, _WIDE_SPACE).to_numpy(zero_copy_only=False)):
        start[offsets[i] : offsets[i + 1]] = False
    start[offsets[:-1]] = True
    starts = np.flatnonzero(start)
    bounds = np.append(starts, len(flat)).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), data), np.searchsorted(starts, offsets)


def align_tokens(
    docs: DataFrame, a_path: str, b_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: how A's and B's tokens of a space and its text line up.

    ``a_path`` is a byte-level ``tokenizers`` file, ``b_path`` a ``sentencepiece``
    model. Columns: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches
    between bytes where tokens of both end), ``n_links`` (pairs of tokens that
    share a byte), ``n_best`` (links to the B id that is linked with the A id in
    most documents of the corpus, ties included), ``count_sum`` (over the links,
    the number of documents that have the same two ids linked) and
    ``groups_sha256`` (of the groups' ids).

    A text that is null or empty, or that the tokens of A or B don't spell, has
    no tokens: zeros and an empty ``groups_sha256``. Rows that repeat an id, or
    have none, count one by one. An empty table gives an empty result.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def align_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = token_aligner(a_path, b_path)
        first_block = TaskContext.get().partitionId() << 32
        for number, block in enumerate(blocks_of(batches, text_column, BLOCK_BYTES)):
            yield list_row({"block": first_block + number, "ids": block.column(id_column)} | _aligned_block(aligner, block.column(text_column)))

    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    blocks = scratch_table(
        docs.select(id_column, text_column).mapInArrow(
            align_blocks,
            f"block long, ids array<{id_type}>, {', '.join(f'{x} array<long>' for x in numbers)}, groups_sha256 array<string>,"
            " n_stretches binary, which binary, times binary, links binary, linked binary, pairs array<long>, held array<int>",
        ),
        "aligned-blocks",
    )
    pairs = blocks.select(F.col("block").alias("in_block"), F.posexplode(F.arrays_zip("pairs", "held")).alias("pair", "of"))
    pairs = pairs.select("in_block", "pair", "of.pairs", "of.held")
    counts = scratch_table(pairs.groupBy("pairs").agg(F.sum("held").alias("count")), "pair-counts")
    # One row per A id, so never more than its vocabulary has.
    highest = counts.groupBy(F.shiftright("pairs", 32).alias("a")).agg(F.max("count").alias("highest"))
    counts = counts.join(F.broadcast(highest), F.shiftright("pairs", 32) == F.col("a")).select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))

    def add_up(block: pa.Table, counted: pa.Table) -> pa.Table:
        row = block.drop_columns(["block"]).to_pylist()[0]
        count, best = np.zeros(len(counted), np.int64), np.zeros(len(counted), np.int64)
        at = counted["pair"].to_numpy()
        count[at], best[at] = counted["count"].to_numpy(), counted["best"].to_numpy()
        n_stretches, which, times, links, linked = (np.frombuffer(row[x], "<i4") for x in ("n_stretches", "which", "times", "links", "linked"))
        which = np.cumsum(which)
        link_ends, text_ends = np.cumsum(links), np.cumsum(n_stretches)
        sums = []
        for value in (best, count):
            total = np.append(0, np.cumsum(value[linked]))
            each = total[link_ends] - total[link_ends - links]  # of a stretch
            total = np.append(0, np.cumsum(each[which] * times))
            sums.append(total[text_ends] - total[text_ends - n_stretches])
        return pa.table(
            {id_column: pa.array(row["ids"], block.schema.field("ids").type.value_type)}
            | {x: pa.array(row[x], pa.int64()) for x in numbers}
            | {"n_best": sums[0], "count_sum": sums[1], "groups_sha256": row["groups_sha256"]}
        )

    return (
        blocks.drop("pairs", "held")
        .groupBy("block")
        .cogroup(pairs.join(counts, "pairs").select("in_block", "pair", "count", "best").groupBy("in_block"))
        .applyInArrow(
            add_up,
            f"`{id_column}` {id_type}, {', '.join(f'{x} long' for x in numbers)}, n_best long, count_sum long, groups_sha256 string",
        )
    )


def _aligned_block(aligner: TokenAligner, texts: pa.Array) -> dict[str, object]:
    """What a block keeps: its texts' own figures, their distinct stretches with frequencies, and the stretches' links as numbers into its distinct pairs."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    pieces, first = spaced_stretches(texts)
    coded = pieces.dictionary_encode()
    parts = [aligner.align(coded.dictionary.slice(i, SLICE_STRETCHES)) for i in range(0, max(len(coded.dictionary), 1), SLICE_STRETCHES)]
    found = {k: pa.concat_arrays([x[k] for x in parts]) if k == "groups" else np.concatenate([x[k] for x in parts]) for k in parts[0]}
    index = coded.indices.to_numpy()
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    counted = (np.bincount(text_of, ~found["valid"][index], len(texts)) == 0) & ~empty

    numbers = {}
    for name in ("n_a", "n_b", "n_groups", "n_links"):
        numbers[name] = (np.bincount(text_of, found[name][index], len(texts)) * counted).astype(np.int64)
    distinct = max(len(found["valid"]), 1)
    keep = counted[text_of]
    in_text, times = np.unique(text_of[keep] * distinct + index[keep], return_counts=True)
    text, which = in_text // distinct, in_text % distinct
    pairs, linked = np.unique(found["link_a"] << 32 | found["link_b"], return_inverse=True)
    links = found["n_links"]
    starts = np.cumsum(links) - links
    held = np.zeros(len(pairs), np.int64)
    digests: list[str] = []
    part = np.cumsum(numbers["n_links"]) // SLICE_LINKS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for begin, end in zip(cuts, cuts[1:], strict=False):
        groups = found["groups"].take(coded.indices[int(first[begin]) : int(first[end])])
        bounds = np.frombuffer(groups.buffers()[1], np.int64, len(groups) + 1)[first[begin : end + 1] - first[begin]].tolist()
        data = memoryview(groups.buffers()[2]) if groups.buffers()[2] else b""
        for a, b, ok in zip(bounds, bounds[1:], counted[begin:end].tolist(), strict=False):
            digests.append(hashlib.sha256(data[a : b - 1]).hexdigest() if ok else "")
        here = slice(*np.searchsorted(text, (begin, end)))
        n = links[which[here]]
        in_texts = gather(linked, starts[which[here]], n) + np.repeat(text[here] * len(pairs), n)
        if len(in_texts):
            held += np.bincount(np.unique(in_texts) % len(pairs), minlength=len(pairs))
    return numbers | {
        "groups_sha256": pa.array(digests, pa.string()),
        "n_stretches": np.bincount(text, minlength=len(texts)).astype("<i4").tobytes(),
        "which": np.diff(which, prepend=0).astype("<i4").tobytes(),
        "times": times.astype("<i4").tobytes(),
        "links": links.astype("<i4").tobytes(),
        "linked": linked.astype("<i4").tobytes(),
        "pairs": pairs,
        "held": held.astype(np.int32),
    }
