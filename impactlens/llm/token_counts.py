"""Token counts of whole texts, from the pieces of each distinct pre-token.

A pre-token is a run of letters, digits or marks with the white space before it;
no token crosses its start. Documents are read in blocks. A block keeps each document's
pre-token frequencies as numbers into its own list of distinct pre-tokens, and
only those lists are shuffled to have their pieces counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.llm.blocks import blocks_of
from impactlens.llm.encoding import stretches, text_encoder
from impactlens.llm.scratch import scratch_table

#: Bytes of text in a block. Larger blocks repeat fewer pre-tokens among them and need more memory.
BLOCK_BYTES = 32 << 20


#: Kinds of ASCII characters: no token crosses from one kind to another. An apostrophe can start the end of a
#: word ("'ll") and so is of no kind, like white space and all other characters.
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = 3
_KINDS[[*range(65, 91), *range(97, 123)]] = 1
_KINDS[48:58] = 2
_KINDS[ord("'")] = 0


def pre_tokens(texts: pa.StringArray, special: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """The pre-tokens of all texts in order, and for each text (and one past the last) the index of its first.

    A text with any of the ``special`` strings, which the tokenizer takes as a
    whole, is only cut at white space.
    """
    pieces, first = stretches(texts)
    if not len(pieces):
        return pieces, first
    bounds = np.frombuffer(pieces.buffers()[1], np.int32, len(pieces) + 1)
    kinds = _KINDS[np.frombuffer(pieces.buffers()[2], np.uint8)[: bounds[-1]]]
    start = np.zeros(len(kinds), bool)
    start[1:] = (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)
    whole = np.zeros(len(texts), bool)
    for string in special:
        whole |= pc.match_substring(texts, string).to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(whole):
        start[bounds[first[i]] : bounds[first[i + 1]]] = False
    start[bounds[:-1]] = True
    starts = np.flatnonzero(start).astype(np.int32)
    cut = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, bounds[-1])), pieces.buffers()[2])
    return cut, np.searchsorted(starts, bounds[first])


def packed(numbers: np.ndarray) -> bytes:
    """32-bit integers, compressed with the bytes of one place side by side, as the upper ones are nearly all alike."""
    return zstandard.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def unpacked(data: bytes) -> np.ndarray:
    """The integers behind ``packed``."""
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<i4").ravel()


def frequencies(texts: pa.Array, special: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pre-tokens; then, by text, how many differ in it, which they are and how often each occurs."""
    pieces, first = pre_tokens(texts, special)
    coded = pieces.dictionary_encode()
    distinct = max(len(coded.dictionary), 1)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    found, times = np.unique(text * distinct + coded.indices.to_numpy(), return_counts=True)
    return coded.dictionary, np.bincount(found // distinct, minlength=len(texts)), found % distinct, times


def token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    limit: int = 512,
) -> DataFrame:
    """One row per document: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Tokens are those that ``tokenizers`` gives for the whole text without added
    special tokens. A null text counts as empty and has none. Each input row
    gives a row, also if its id repeats or is null; other columns are not read.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def gather_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        special = [token.content for token in text_encoder(tokenizer_path).tokenizer.get_added_tokens_decoder().values()]
        for number, part in enumerate(blocks_of(batches, text_column, BLOCK_BYTES)):
            texts = pc.fill_null(part.column(text_column).cast(pa.string()), "")
            words, n_words, which, times = frequencies(texts, special)
            row = {
                "block": first + number,
                "ids": part.column(id_column).to_pylist(),
                "n_bytes": pc.binary_length(texts).to_pylist(),
                "words": words,
                "n_words": packed(n_words),
                "which": packed(np.diff(which, prepend=0)),
                "times": packed(times),
            }
            columns = [
                pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) if isinstance(x, pa.Array) else pa.array([x])
                for x in row.values()
            ]
            yield pa.record_batch(columns, list(row))

    blocks = scratch_table(
        docs.select(id_column, text_column).mapInArrow(
            gather_blocks,
            f"block long, ids array<{id_type}>, n_bytes array<long>, words array<string>,"
            " n_words binary, which binary, times binary",
        ),
        "pre-token-frequencies",
    )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            words = batch.column(2).dictionary_encode()
            pieces = np.fromiter(map(len, encoder.ids_of(words.dictionary.to_pylist())), np.int32) // 4
            counted = pa.array(pieces[words.indices.to_numpy()] if len(batch) else pieces)
            yield pa.record_batch([batch.column(0), batch.column(1), counted], ["block", "word", "pieces"])

    # All blocks' copies of a pre-token meet in one task, which splits it once.
    pieces = (
        blocks.select("block", F.posexplode("words").alias("word", "text"))
        .repartition("text")
        .mapInArrow(count_pieces, "block long, word int, pieces int")
    )

    def add_up(block: pa.Table, counted: pa.Table) -> pa.Table:
        row = block.drop_columns(["block"]).to_pylist()[0]
        each = np.zeros(len(counted), np.int64)
        each[counted["word"].to_numpy()] = counted["pieces"].to_numpy()
        n_words, which, times = (unpacked(row[x]) for x in ("n_words", "which", "times"))
        before = np.append(0, np.cumsum(each[np.cumsum(which)] * times))
        ends = np.cumsum(n_words)
        tokens = before[ends] - before[ends - n_words]
        return pa.table(
            {
                id_column: pa.array(row["ids"], block.schema.field("ids").type.value_type),
                "n_bytes": pa.array(row["n_bytes"], pa.int64()),
                "n_tokens": tokens,
                "over_limit": tokens > limit,
            }
        )

    return (
        blocks.drop("words")
        .groupBy("block")
        .cogroup(pieces.groupBy("block"))
        .applyInArrow(add_up, f"`{id_column}` {id_type}, n_bytes long, n_tokens long, over_limit boolean")
    )
