"""Blocks of texts whose shared strings or pairs are counted once for each block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from impactlens.llm.encoding import slices


def blocks_of(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in blocks of about ``max_bytes`` bytes of ``column``; a longer text is a block of its own.

    Small batches are put together and large ones cut, so that a block's size
    does not depend on how the files were read.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for part in slices(batch, column, max_bytes):
            texts = part.column(column)
            n_bytes = texts.nbytes
            if held and size + n_bytes > max_bytes:
                yield _joined(held)
                held, size = [], 0
            held.append(part)
            size += n_bytes
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def list_row(values: dict[str, object]) -> pa.RecordBatch:
    """One row whose Arrow arrays and lists become list columns, and whose other values stay as they are."""
    columns = []
    for value in values.values():
        if isinstance(value, (list, np.ndarray)):
            value = pa.array(value)
        if isinstance(value, pa.Array):
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(value)], pa.int32()), value))
        else:
            columns.append(pa.array([value]))
    return pa.record_batch(columns, list(values))
