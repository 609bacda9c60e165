"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

Ids are replaced by their rank of frequency in the corpus, so frequent ones are
small. A rank takes one to four bytes. The lengths of four ranks share one
control byte, kept apart from the data, so a reader finds all of them by table
lookup before it touches the data. The files are Parquet: one row per document
in ascending order of id, with its control bytes and data, and beside them the
table of ranks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impactlens.llm.encoding import slices, text_encoder
from impactlens.llm.scratch import scratch_table
from impactlens.session import checkpoint_root

#: For each control byte, the bytes of its four ranks.
CODE_LENGTHS = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data of one document's ranks."""
    sizes = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = sizes - 1
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    every = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), every[np.arange(4) < sizes[:, None]].tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks behind control bytes and data."""
    sizes = CODE_LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n].astype(np.int64)
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    at = np.cumsum(sizes) - sizes
    ranks = padded[at].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(sizes > byte)
        if not len(longer):
            break
        ranks[longer] |= padded[at[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 2,
) -> None:
    """Encode every text, end it with ``end_id`` and write the files below ``path``, replacing earlier ones.

    A null or empty text is ``end_id`` alone. Rows that repeat an id lie side by
    side, in any order; rows without an id come first.

    The texts are tokenised once, into a scratch table. Counting the ids there
    gives the ranks, one row per id of the vocabulary. Documents are then dealt
    out by ranges of id, sorted within each and coded.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        width = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        for batch in batches:
            for part in slices(batch, text_column):
                ids, lengths = encoder.encode(part.column(text_column))
                ends = np.cumsum(lengths)
                ids = np.insert(ids, ends, end_id).astype(width)
                at = np.append(0, (ends + np.arange(1, len(ends) + 1)) * ids.itemsize).astype(np.int32)
                coded = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(at), pa.py_buffer(ids)])
                yield pa.record_batch(
                    [part.column(id_column), pa.array(lengths + 1), pa.array([ids.itemsize] * len(part), pa.int32()), coded],
                    ["id", "n_tokens", "width", "ids"],
                )

    tokens = scratch_table(
        docs.select(id_column, text_column).mapInArrow(tokenise, f"id {id_type}, n_tokens long, width int, ids binary"),
        "token-ids",
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for width, ids in zip(batch.column(0).to_pylist()[:1], [b"".join(batch.column(1).to_pylist())], strict=True):
                found = np.bincount(np.frombuffer(ids, f"<u{width}"))
                longest = max(len(found), len(counts))
                counts = np.pad(counts, (0, longest - len(counts))) + np.pad(found, (0, longest - len(found)))
        met = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(met.astype(np.int32)), pa.array(counts[met])], ["token", "n"])

    frequency = tokens.select("width", "ids").mapInArrow(count, "token int, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # One row per id of the vocabulary at most, whatever the size of the corpus.
    ranked = [(rank, row.token) for rank, row in enumerate(frequency.orderBy(F.desc("n"), "token").collect())]
    spark = docs.sparkSession
    spark.createDataFrame(ranked, "rank int, token int").coalesce(1).write.mode("overwrite").parquet(f"{path}/ranks")
    rank_of = np.zeros(max((token for _, token in ranked), default=0) + 1, np.uint32)
    rank_of[[token for _, token in ranked]] = [rank for rank, _ in ranked]
    shared = spark.sparkContext.broadcast(rank_of)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            lengths = batch.column(1).to_numpy()
            starts = before + np.cumsum(lengths) - lengths
            before += int(lengths.sum())
            widths, ids = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            coded = [pack_ranks(shared.value[np.frombuffer(x, f"<u{w}")]) for w, x in zip(widths, ids, strict=True)]
            columns = [pa.array(x, pa.binary()) for x in zip(*coded, strict=True)] or [pa.array([], pa.binary())] * 2
            placed = [pa.array([shard] * len(batch), pa.int32()), pa.array(starts), batch.column(0), batch.column(1), *columns]
            yield pa.record_batch(placed, ["shard", "start", "id", "n_tokens", "control", "data"])

    # Spark reads what it deals out by range twice, first to find the ranges, so the ids are coded only after it.
    (
        tokens.repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(code, f"shard int, start long, id {id_type}, n_tokens long, control binary, data binary")
        .write.mode("overwrite")
        .parquet(f"{path}/tokens")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in token files: ``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    token_of = np.array([row.token for row in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")
    shared = spark.sparkContext.broadcast(token_of)
    files = spark.read.parquet(f"{path}/tokens")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(x).to_pylist() for x in ("control", "data", "n_tokens")), strict=True)
            ids = pa.array([shared.value[unpack_ranks(*row)].tobytes() for row in rows], pa.binary())
            yield pa.record_batch([*(batch.column(x) for x in ("shard", "id", "start", "n_tokens")), ids], ["shard", "id", "start", "n_tokens", "ids"])

    # One row per file part, few enough to send to every task; documents carry their place within it.
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")
    )
    id_type = files.schema["id"].dataType.simpleString()
    decoded = files.mapInArrow(decode, f"shard int, id {id_type}, start long, n_tokens long, ids binary")
    return decoded.join(F.broadcast(shards), "shard").select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_file_digests(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write token files to a new scratch folder, read them back and digest each document's ids."""
    path = f"{checkpoint_root(docs.sparkSession).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, tokenizer_path, path, id_column, text_column)
    read = read_token_files(docs.sparkSession, path)
    return read.select(F.col("id").alias(id_column), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
