"""Packing documents into fixed-length token sequences by hierarchical best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from impactlens.llm.encoding import slices, text_encoder
from impactlens.llm.scratch import scratch_table

#: Tasks whose underfull sequences meet in one task of the next round.
FAN_IN = 16

#: Pieces packed together in a task of the first round, about.
PACKED_TOGETHER = 50_000

PIECES = "{id} {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, filled int, open boolean, task int"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each item, the item that opened its bin and its offset there: longest items first, tightest bin that fits.

    Bins lie on one stack per free space, and the bits of an integer say which
    stacks have any, so the tightest fit is the lowest set bit from the item's length up.
    """
    host, offset = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = free >> length
        if length and fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            bin_ = stacks[space].pop()
            if not stacks[space]:
                free ^= 1 << space
            host[item], offset[item] = bin_, capacity - space
        else:
            space, bin_ = capacity, item
        left = space - length
        if left:
            stacks[left].append(bin_)
            free |= 1 << left
    return host, offset


def cut(n_tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: whole if it fits, else full pieces after a shorter first one."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    yield 0, first
    for start in range(first, n_tokens, capacity):
        yield start, capacity


def _placed(pieces: pd.DataFrame, capacity: int, nearly_full: int, arrivals: int) -> pd.DataFrame:
    """Merge the sequences in ``pieces`` by best fit and mark those that go on to the next round.

    No two of the merged ones go together, so at most one is no more than half
    full, and only such a one can still move into another. At most ``arrivals``
    of them come in all later rounds. That many sequences of each length are
    therefore enough to place them just as among all.
    """
    bins = pieces.drop_duplicates("sequence_id")[["sequence_id", "filled"]].sort_values("sequence_id")
    ids, filled = bins.sequence_id.to_numpy(), bins.filled.to_numpy()
    host, shift = best_fit(filled, capacity)
    at = np.searchsorted(ids, pieces.sequence_id.to_numpy())
    total = np.bincount(host, filled, len(ids)).astype(np.int64)
    hosts = np.unique(host)
    underfull = hosts[total[hosts] < nearly_full]
    carried = np.zeros(len(ids), bool)
    carried[underfull[(pd.Series(total[underfull]).groupby(total[underfull]).cumcount() < arrivals).to_numpy()]] = True
    return pieces.assign(
        offset=pieces.offset.to_numpy() + shift[at],
        sequence_id=ids[host[at]],
        filled=total[host[at]].astype(np.int32),
        open=carried[host[at]],
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
    nearly_full: int | None = None,
) -> DataFrame:
    """One row per piece of a document: where it lies in the packed sequences.

    Columns: the document's id, ``piece`` (from 0), ``start`` (its document's
    tokens before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset`` (its place there,
    without gaps from 0). A document is its token ids and ``end_id``; a null or
    empty text is ``end_id`` alone. Only documents longer than ``capacity`` are
    cut. Rows that repeat an id, or have none, are packed like any other.

    Pieces are dealt out evenly, so that each task has the same mix of lengths
    however the documents lie. It packs them by best fit, longest first. Full
    sequences are done, and so are those of ``nearly_full`` tokens or more, if
    that is given. The others then count as items: those of ``FAN_IN`` tasks
    are packed together, and so on until one task is left. Of sequences of one
    length a task hands on as many as can still take another in.
    """
    nearly_full = nearly_full or capacity
    schema = PIECES.format(id=f"`{id_column}`", id_type=docs.schema[id_column].dataType.simpleString())
    names = [id_column, "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "filled", "open", "task"]

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch, text_column):
                ids, lengths = encoder.encode(part.column(text_column))
                data, rows, at = memoryview(ids.astype("<u4").tobytes()), [], 0
                for doc, n in enumerate(lengths.tolist()):
                    text = data[4 * at : 4 * (at + n)]
                    for piece, (start, length) in enumerate(cut(n + 1, capacity)):
                        crc = zlib.crc32(text[4 * start : 4 * (start + length)])
                        rows.append((doc, piece, start, length, zlib.crc32(end, crc) if start + length > n else crc))
                    at += n
                found = pd.DataFrame(rows, columns=["doc", *names[1:5]])
                found.insert(0, id_column, part.column(id_column).to_pandas(integer_object_nulls=True).to_numpy()[found.doc])
                yield pa.RecordBatch.from_pandas(found.drop(columns="doc"), schema=cut_schema, preserve_index=False)

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if len(batch)]
        if found:
            task = TaskContext.get().partitionId()
            pieces = pa.Table.from_batches(found).to_pandas(integer_object_nulls=True)
            pieces["sequence_id"] = (task << 40) + np.arange(len(pieces))
            pieces["offset"], pieces["filled"] = 0, pieces.length
            placed = _placed(pieces, capacity, nearly_full, arrivals).assign(task=task)[names]
            yield pa.RecordBatch.from_pandas(placed, schema=arrow_schema, preserve_index=False)

    def pack_group(pieces: pd.DataFrame) -> pd.DataFrame:
        return _placed(pieces, capacity, nearly_full, arrivals)[names]

    cut_type = StructType(StructType.fromDDL(schema).fields[:5])
    cut_schema, arrow_schema = to_arrow_schema(cut_type), to_arrow_schema(StructType.fromDDL(schema))
    pieces = scratch_table(docs.select(id_column, text_column).mapInArrow(tokenised, cut_type), "pieces")
    tasks = -(-pieces.count() // PACKED_TOGETHER) or 1
    rounds = 1
    while FAN_IN**rounds < tasks:
        rounds += 1
    arrivals = FAN_IN * rounds
    # Dealt by row, as ids may repeat or be missing.
    dealt = pieces.withColumn("deal", F.xxhash64(F.monotonically_increasing_id())).repartition(tasks, "deal")
    level = scratch_table(dealt.sortWithinPartitions("deal").select(*names[:5]).mapInArrow(pack_task, schema), "packed-pieces")
    tasks = (level.agg(F.max("task")).first()[0] or 0) + 1
    done = level.where("not open")
    while True:
        merged = level.where("open").withColumn("task", F.expr(f"cast(task div {FAN_IN} as int)"))
        level = scratch_table(merged.groupBy("task").applyInPandas(pack_group, schema), "packed-pieces")
        tasks = -(-tasks // FAN_IN)
        if tasks == 1:
            break
        done = done.unionByName(level.where("not open"))
    done = done.unionByName(level)
    return done.select(*names[:7])
