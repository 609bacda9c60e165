"""Removing passages that an earlier document has too, with a family of suffix arrays.

A passage is repeated if a string of ``WINDOW`` bytes of it also starts in a
document with a smaller id. Every such window is keyed by the smallest hash of
the short strings within it. Equal windows therefore have equal keys, and
neighbouring windows mostly share theirs, so a text is a row of short fragments,
each with one key. Keys that only one document has need no further look. The
fragments of the others are dealt out by key and indexed in order of document:
each batch gets its suffix array, which is scanned against those of the batches
before it; arrays of similar size are merged, so there are never many.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.llm.encoding import gather, slices
from impactlens.llm.near_dedup import mixed
from impactlens.llm.scratch import scratch_table, with_row_keys

WINDOW = 50

#: Bytes of the strings that are hashed; a window holds ``WINDOW - GRAM + 1`` of them.
GRAM = 20
PER_WINDOW = WINDOW - GRAM + 1

SLICE_BYTES = 2 << 20

#: Bytes of a key that are shuffled. Two keys that agree in them only cause a needless look.
KEY_BYTES = 5

#: Bytes of text for each part of the index, about.
PART_BYTES = 16 << 20

#: Windows indexed at a time; they take ``WINDOW`` bytes each.
BATCH_WINDOWS = 250_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, null ones being empty, and where each begins, with the end."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1 + texts.offset)[texts.offset :].astype(np.int64)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> np.uint64(29)) * _ODD + right


def window_keys(data: np.ndarray) -> np.ndarray:
    """The key of the window that starts at each byte: a hash of the smallest hash within it."""
    if len(data) < WINDOW:
        return np.zeros(0, np.uint64)
    one = (data.astype(np.uint64) + np.uint64(1)) * _ODD
    two = _joined(one[:-1], one[1:])
    four = _joined(two[:-2], two[2:])
    eight = _joined(four[:-4], four[4:])
    sixteen = _joined(eight[:-8], eight[8:])
    least = mixed(_joined(sixteen[: len(data) - GRAM + 1], four[16 : 16 + len(data) - GRAM + 1]))
    span = 1
    while 2 * span <= PER_WINDOW:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < PER_WINDOW:
        rest = PER_WINDOW - span
        least = np.minimum(least[:-rest], least[rest:])
    return mixed(least)


def fragments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one key within a text: their keys, texts, first windows (in ``data``) and numbers of windows."""
    keys = window_keys(data)
    lengths = np.diff(offsets)
    n = np.maximum(lengths - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(lengths)), n)
    at = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + offsets[text]
    keys = keys[at]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    run = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    starts = np.flatnonzero(run % PER_WINDOW == 0)  # a repeating text may have one key for very long
    return keys[starts], text[starts], at[starts], np.diff(np.append(starts, len(keys)))


def short_keys(keys: np.ndarray) -> bytes:
    """The upper ``KEY_BYTES`` bytes of each key: enough to tell those of one part apart, nearly always."""
    return (keys >> np.uint64(64 - 8 * KEY_BYTES)).view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()


def long_keys(packed: bytes) -> np.ndarray:
    """The numbers behind ``short_keys``."""
    keys = np.zeros((len(packed) // KEY_BYTES, 8), np.uint8)
    keys[:, :KEY_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, KEY_BYTES)
    return keys.view(np.uint64).ravel()


class SuffixLevels:
    """Suffix arrays of growing size, each with the smallest document of its distinct windows.

    Batches come in ascending order of document. Only the first ``WINDOW``
    bytes of a suffix count.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Index a batch; says which of its windows start in a smaller document too."""
        order = np.argsort(windows, kind="stable")
        ordered = windows[order]
        new = np.ones(len(order), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        firsts = np.flatnonzero(new)
        distinct, lowest = ordered[firsts], ids[order][firsts]
        for level, level_ids in self.levels:
            at = np.minimum(np.searchsorted(level, distinct), len(level) - 1)
            lowest = np.where(level[at] == distinct, np.minimum(level_ids[at], lowest), lowest)
        found = np.empty(len(order), bool)
        found[order] = np.repeat(lowest, np.diff(np.append(firsts, len(order)))) < ids[order]
        self.levels.append((distinct, lowest))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, a_ids), (b, b_ids) = self.levels.pop(), self.levels.pop()
            both, both_ids = np.concatenate([b, a]), np.concatenate([b_ids, a_ids])
            order = np.argsort(both, kind="stable")  # the older level first: it has the smaller documents
            both, both_ids = both[order], both_ids[order]
            new = np.ones(len(both), bool)
            new[1:] = both[1:] != both[:-1]
            self.levels.append((both[new], both_ids[new]))
        return found


def _repeated_keys(docs: DataFrame, parts: int) -> DataFrame:
    """``id`` and ``keys``: the keys of a document that other documents have too, in one row.

    Each part of the keys answers in a row for each group of documents, not in one
    for each document, so their number depends on ``parts`` alone.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_ in slices(batch, "text", SLICE_BYTES):
                keys, text, _, _ = fragments(*text_buffer(slice_.column("text")))
                ids = slice_.column("id").to_numpy()
                order = np.lexsort((text, keys))
                keys, text = keys[order], text[order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
                keys, text = keys[new], text[new]
                first = np.ones(len(keys), bool)
                first[1:] = keys[1:] != keys[:-1]
                several = ~first
                several[:-1] |= ~first[1:]
                # Keys that documents here share are known to be repeated; one document stands for them elsewhere.
                for known, chosen in ((True, several), (False, first)):
                    own_keys, own_text = keys[chosen], text[chosen]
                    part = (own_keys % np.uint64(parts)).astype(np.int64)
                    order = np.lexsort((own_text, part))
                    own_keys, owner, part = own_keys[order], ids[own_text[order]], part[order]
                    bounds = np.searchsorted(part, np.arange(parts + 1))
                    rows = [(p, known, owner[a:b].tobytes(), short_keys(own_keys[a:b])) for p, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if b > a]
                    yield pa.record_batch(
                        [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int32(), pa.bool_(), pa.binary(), pa.binary()))],
                        ["part", "known", "ids", "keys"],
                    )

    def answer(rows: pa.Table) -> pa.Table:
        def columns(known: bool) -> tuple[np.ndarray, np.ndarray]:
            chosen = rows.filter(pc.equal(rows["known"], known))
            keys, ids = (b"".join(chosen[name].to_pylist()) for name in ("keys", "ids"))
            return long_keys(keys), np.frombuffer(ids, np.int64)

        keys, ids = columns(False)
        order = np.argsort(keys, kind="stable")
        keys, ids = keys[order], ids[order]
        same = np.zeros(len(keys) + 1, bool)
        same[1:-1] = keys[1:] == keys[:-1]
        repeated = same[:-1] | same[1:]
        known_keys, known_ids = columns(True)
        keys, ids = np.append(keys[repeated], known_keys), np.append(ids[repeated], known_ids)
        group = (mixed(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((ids, group))
        keys, ids, group = keys[order] << np.uint64(64 - 8 * KEY_BYTES), ids[order], group[order]
        bounds = np.searchsorted(group, np.arange(parts + 1))
        answers = []
        for number, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            if b > a:
                owners, sizes = np.unique(ids[a:b], return_counts=True)
                answers.append((number, owners.tobytes(), sizes.astype(np.int32).tobytes(), short_keys(keys[a:b])))
        kinds = {"documents": pa.int32(), "ids": pa.binary(), "sizes": pa.binary(), "keys": pa.binary()}
        return pa.table({name: pa.array([x[i] for x in answers], kind) for i, (name, kind) in enumerate(kinds.items())})

    def gather_keys(rows: pa.Table) -> pa.Table:
        ids, sizes, keys = (b"".join(rows[name].to_pylist()) for name in ("ids", "sizes", "keys"))
        owners = np.repeat(np.frombuffer(ids, np.int64), np.frombuffer(sizes, np.int32))
        order = np.argsort(owners, kind="stable")
        ids, starts = np.unique(owners[order], return_index=True)
        bounds = pa.py_buffer((np.append(starts, len(owners)) * KEY_BYTES).astype(np.int32))
        packed = np.frombuffer(keys, np.uint8).reshape(-1, KEY_BYTES)[order]
        return pa.table({"id": ids, "keys": pa.Array.from_buffers(pa.binary(), len(ids), [None, bounds, pa.py_buffer(packed.tobytes())])})

    asked = docs.mapInArrow(ask, "part int, known boolean, ids binary, keys binary")
    answered = asked.groupBy("part").applyInArrow(answer, "documents int, ids binary, sizes binary, keys binary")
    return answered.groupBy("documents").applyInArrow(gather_keys, "id long, keys binary")


def _shared_fragments(searched: DataFrame) -> DataFrame:
    """Fragments whose key is among the document's ``keys``, as ``key``, ``id``, ``start``, ``n`` and ``content``.

    Those that a smaller document of the same batch has whole are found already.
    They come without content and with any key, so a common passage sends one
    fragment of each kind and batch to be indexed.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                data, offsets = text_buffer(part.column("text"))
                key, text, at, n = fragments(data, offsets)
                wanted = [long_keys(b"".join(x or ())) for x in part.column("keys").to_pylist()]
                owner = np.repeat(np.arange(len(part)), [len(x) for x in wanted])
                salt = mixed(np.arange(len(part), dtype=np.uint64))
                chosen = np.isin(long_keys(short_keys(key)) ^ salt[text], np.concatenate(wanted) ^ salt[owner])
                key, text, at, n = key[chosen], text[chosen], at[chosen], n[chosen]
                ids = part.column("id").to_numpy()[text]
                order = np.argsort(ids, kind="stable")
                key, ids, at, n, text = key[order], ids[order], at[order], n[order], text[order]
                sizes = n + WINDOW - 1
                ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
                content = pa.Array.from_buffers(pa.binary(), len(key), [None, pa.py_buffer(ends), pa.py_buffer(gather(data, at, sizes))])
                code = content.dictionary_encode().indices.to_numpy()
                first = ids[np.unique(code, return_index=True)[1]]
                found = first[code] < ids if len(code) else np.zeros(0, bool)
                key = np.where(found, mixed(ids.view(np.uint64)), key).view(np.int64)
                kept = pc.if_else(pa.array(found), pa.scalar(None, pa.binary()), content)
                columns = [pa.array(key), pa.array(ids), pa.array((at - offsets[text]).astype(np.int32)), pa.array(n.astype(np.int32)), kept]
                yield pa.record_batch(columns, ["key", "id", "start", "n", "content"])

    return searched.mapInArrow(cut, "key long, id long, start int, n int, content binary")


def _matched_spans(shared: DataFrame, parts: int) -> DataFrame:
    """``id``, ``start`` and ``end`` of bytes covered by windows that a smaller document has."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, waiting, size = SuffixLevels(), [], 0
        names = ["id", "start", "end"]

        def indexed() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            ids, start, n = (rows[x].to_numpy().astype(np.int64) for x in ("id", "start", "n"))
            data = np.frombuffer(b"".join(rows["content"].to_pylist()), np.uint8)
            begins = np.cumsum(n + WINDOW - 1) - (n + WINDOW - 1)
            row = np.repeat(np.arange(len(n)), n)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[begins[row] + nth]
            found = levels.add(windows.view(f"S{WINDOW}").ravel(), ids[row])
            place, row = (start[row] + nth)[found], row[found]
            new = np.ones(len(place), bool)
            new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
            last = np.append(new[1:], True)[: len(place)]
            return pa.record_batch([ids[row[new]], place[new], place[last] + WINDOW], names)

        for batch in batches:
            open_ = batch.column("content").is_valid()
            done = batch.filter(pc.invert(open_))
            ids, start, n = (done.column(x).to_numpy().astype(np.int64) for x in ("id", "start", "n"))
            yield pa.record_batch([ids, start, start + n + WINDOW - 1], names)
            waiting.append(batch.filter(open_))
            size += pc.sum(waiting[-1].column("n")).as_py() or 0
            if size >= BATCH_WINDOWS:
                yield indexed()
                waiting, size = [], 0
        if size:
            yield indexed()

    dealt = shared.repartition(parts, "key").sortWithinPartitions("id").select("id", "start", "n", "content")
    return dealt.mapInArrow(scan, "id long, start long, end long")


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: what is left of its UTF-8 bytes without repeated passages.

    A byte is removed if a string of 50 bytes that covers it also starts in a
    document with a smaller id. Columns: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes), ``kept`` (the remaining bytes) and
    ``kept_sha256``. Ids are whole numbers. Rows that repeat one, or have none,
    are documents of their own; those without come after all others. A null text
    is empty. No match crosses documents, and all are judged on the texts as they
    came. An empty table gives an empty result.
    """
    docs, key = with_row_keys(docs, id_column)
    if key != id_column:
        found = remove_repeated_passages(docs.select(key, text_column), key, text_column)
        return docs.select(key, id_column).join(found, key).drop(key)
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    # Later copies of a whole text go whole, so only the first of each is searched.
    hashed = texts.where(F.octet_length("text") >= WINDOW).select("id", F.octet_length("text").alias("end"), F.sha2(F.col("text").cast("binary"), 256).alias("sha"))
    thin = scratch_table(hashed, "text-hashes")
    n_bytes = thin.agg(F.sum(F.col("end").cast("long"))).first()[0] or 0
    key_parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    parts = max(key_parts, n_bytes // PART_BYTES)
    firsts = thin.groupBy("sha").agg(F.min("id").alias("first")).withColumn("part", F.xxhash64("sha"))
    copies = scratch_table(
        thin.withColumn("part", F.xxhash64("sha")).join(firsts, ["sha", "part"]).where("id > first").select("id", F.lit(0).cast("long").alias("start"), F.col("end").cast("long").alias("end")),
        "copied-texts",
    )
    keys = _repeated_keys(texts, key_parts)
    marked = keys.withColumn("is_copy", F.lit(False)).unionByName(copies.select("id", F.lit(True).alias("is_copy")), allowMissingColumns=True)
    searched = marked.groupBy("id").agg(F.collect_list("keys").alias("keys"), F.max("is_copy").alias("is_copy")).where("not is_copy").drop("is_copy")
    # Both joins want the texts dealt out by id, so Spark shuffles them once.
    shared = _shared_fragments(texts.join(searched, "id", "left").select("id", "text", "keys"))
    spans = _matched_spans(shared, parts).unionByName(copies).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                data, n_spans = text.encode(), 0
                size = len(data)
                if spans.is_valid:
                    bounds = spans.values
                    change = np.bincount(bounds.field("start").to_numpy(), minlength=size + 1) - np.bincount(
                        bounds.field("end").to_numpy(), minlength=size + 1
                    )
                    covered = np.cumsum(change)[:size] > 0
                    n_spans = int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
                    data = np.frombuffer(data, np.uint8)[~covered].tobytes()
                rows.append((size, size - len(data), n_spans, data, hashlib.sha256(data).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.record_batch([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return (
        texts.join(spans, "id", "left")
        .select("id", "text", "spans")
        .mapInArrow(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
        .withColumnRenamed("id", id_column)
    )
