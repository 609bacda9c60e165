"""Near duplicates among texts: weighted MinHash by throwing darts, banded joining and exact checks.

A text is a set of five-word shingles weighted by how often each occurs. Every
unit of a shingle's weight is a region that darts hit at random times, the same
in every text that has the region. A signature keeps the earliest dart of each
coordinate. As all regions share the darts, only those that fall early enough
to matter are ever made, and a long text costs little more than reading it.
Two texts agree in a coordinate with the probability of their similarity: the
weight they share by the weight they have together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.llm.components import connected_components
from impactlens.llm.encoding import forget_texts, gather, slices
from impactlens.llm.scratch import scratch_table, with_row_keys

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

#: A pair at the least similarity agrees in a band with probability 0.41, and misses all 24 once in 300,000 times.
BANDS = 24
BAND_ROWS = 4
COORDINATES = BANDS * BAND_ROWS

#: Pairs whose signatures agree in fewer coordinates are not worth the exact check: five standard errors below the threshold.
LEAST_AGREEMENT = MIN_SIMILARITY - 5 * math.sqrt(MIN_SIMILARITY * (1 - MIN_SIMILARITY) / COORDINATES)

#: Shingles and signature coordinates, about, on each side of a comparison within a task. Bounds memory and changes no result.
SHARE = 1 << 19

SLICE_BYTES = 4 << 20
_BYTE_VALUES = np.random.default_rng(5).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit values."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, np.uint64)
    if n:
        values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shingles' hashes and the text of each; then, for each text, its number of words and a hash of them all.

    A text of one to four words has all of them as its only shingle.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1 + texts.offset)[texts.offset :].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = solid[begins]
    place = np.append(0, np.cumsum(solid))
    values = _BYTE_VALUES[data[solid]]
    values[first[solid]] *= np.uint64(0xA0761D6478BD642F)  # so that the words' limits count
    sums = np.append(np.uint64(0), np.cumsum(values * _powers(_BASE, len(values)), dtype=np.uint64))
    back = _powers(_INVERSE, len(values) + 1)
    word_at = np.append(place[np.flatnonzero(first)], len(values))
    upto = np.searchsorted(np.flatnonzero(first), offsets)
    n_words = np.diff(upto)
    span = np.minimum(n_words, SHINGLE_WORDS)
    count = np.where(n_words > 0, n_words - span + 1, 0)
    text = np.repeat(np.arange(len(texts)), count)
    word = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + upto[text]
    hashes = mixed((sums[word_at[word + span[text]]] - sums[word_at[word]]) * back[word_at[word]])
    whole = mixed((sums[word_at[upto[1:]]] - sums[word_at[upto[:-1]]]) * back[word_at[upto[:-1]]])
    return hashes, text, n_words, whole


def regions(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each unit of weight: the shingle with the number of its earlier occurrences in the text."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    repeat = np.arange(len(hashes)) - np.repeat(starts, np.diff(np.append(starts, len(hashes))))
    return mixed(hashes + repeat.astype(np.uint64) * np.uint64(0xE7037ED1A0B428DB)), text


def signatures(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """The earliest dart of each coordinate, for texts whose weight units have these hashes; zeros for those without any."""
    signature = np.zeros((n_texts, COORDINATES), np.uint32)
    weight = np.bincount(text, minlength=n_texts)
    todo, darts = weight > 0, COORDINATES * (math.log(COORDINATES) + 3)
    while todo.any():
        until = darts / np.maximum(weight, 1)
        mine = todo[text]
        state, owner, time = hashes[mine], text[mine], np.zeros(mine.sum())
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(state):
            state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53)
            early = time <= until[owner]
            state, owner, time = state[early], owner[early], time[early]
            found.append((state, owner, time))
        state, owner, time = (np.concatenate(x) for x in zip(*found, strict=True))
        dart = mixed(state ^ np.uint64(0x8EBC6AF09C88C6E3))
        cell = owner * COORDINATES + (dart >> np.uint64(32)).astype(np.int64) % COORDINATES
        order = np.lexsort((time, cell))
        cell, first = np.unique(cell[order], return_index=True)
        full = np.bincount(cell // COORDINATES, minlength=n_texts) == COORDINATES
        done = full[cell // COORDINATES]
        signature.reshape(-1)[cell[done]] = dart[order][first][done].astype(np.uint32)
        todo, darts = todo & ~full, 2 * darts  # a coordinate that no dart has hit yet needs later ones
    return signature


def _signed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, words, text hash, signature and band keys of each document.

    ``brief`` has one byte of each coordinate. Coordinates that agree do so
    there too, so it screens pairs at a quarter of the size and misses none.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_texts()
        for batch in batches:
            for part in slices(batch, text_column, SLICE_BYTES):
                hashes, text, n_words, whole = shingles(part.column(text_column))
                signature = signatures(*regions(hashes, text), len(part))
                rows = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(4 * COORDINATES), len(part), [None, pa.py_buffer(signature.tobytes())]
                ).cast(pa.binary())
                bands = mixed(
                    np.ascontiguousarray(signature).view(np.uint64).reshape(len(part), BANDS, BAND_ROWS // 2)[:, :, 0]
                    + mixed(signature.view(np.uint64).reshape(len(part), BANDS, BAND_ROWS // 2)[:, :, 1])
                    + np.arange(BANDS, dtype=np.uint64)
                ).view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * BANDS, pa.array(bands.ravel()))
                brief = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(COORDINATES), len(part), [None, pa.py_buffer(signature.astype(np.uint8).tobytes())]
                ).cast(pa.binary())
                yield pa.record_batch(
                    [part.column(id_column), pa.array(n_words), pa.array(whole.view(np.int64)), rows, brief, lists],
                    ["id", "n_words", "whole", "signature", "brief", "bands"],
                )

    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, n_words long, whole long, signature binary, brief binary, bands array<long>"
    return docs.where(F.col(id_column).isNotNull()).select(id_column, text_column).mapInArrow(sign, schema)


def _shingle_sets(docs: DataFrame, needed: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id`` and ``units``, the sorted hashes of all weight units, of the documents whose ids are in ``needed``."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column, SLICE_BYTES):
                units, text = regions(*shingles(part.column(text_column))[:2])
                units = units[np.lexsort((units, text))]
                ends = np.append(0, np.cumsum(np.bincount(text, minlength=len(part)))).astype(np.int32) * 8
                packed = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(units)])
                yield pa.record_batch([part.column(id_column), packed], ["id", "units"])

    found = docs.select(id_column, text_column).join(needed.select(F.col("id").alias(id_column)).distinct(), id_column, "left_semi")
    return scratch_table(found.mapInArrow(weigh, f"id {id_type}, units binary"), "shingle-sets")


def _checked(pairs: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts reach the least similarity, measured on all their shingles."""
    id_type = docs.schema[id_column].dataType.simpleString()
    units = _shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), id_column, text_column)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(z.as_buffer(), np.uint64) for z in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(both >= MIN_SIMILARITY * (len(x) + len(y) - both))
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return (
        pairs.join(units.select(F.col("id").alias("a"), F.col("units").alias("units_a")), "a")
        .join(units.select(F.col("id").alias("b"), F.col("units").alias("units_b")), "b")
        .select("a", "b", "units_a", "units_b")
        .mapInArrow(compare, f"a {id_type}, b {id_type}")
    )


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the id, ``class_id`` (smallest id of its class) and ``class_size``.

    Two documents are in one class if their texts have a similarity of 0.8 or
    more, or a chain of such pairs connects them. White space between words
    does not count. A text without words, null included, is a class of its own
    for each row. Rows without an id are left out; rows that repeat one count
    once each and share its class.

    Equal texts are one text from the start. In each band, a text is compared
    with the one that comes first there, so a bucket of any size gives one pair
    for each text. In buckets that still hold texts of different classes, every
    text is then compared with all those of other classes.
    """
    signed = scratch_table(_signed(docs, id_column, text_column), "signatures")
    alike = ["whole", "n_words"]
    texts = scratch_table(
        signed.where("n_words > 0").groupBy(*alike).agg(F.min_by(F.struct("id", "signature", "brief", "bands"), "id").alias("x")).select(*alike, "x.*"),
        "distinct-texts",
    )
    met = texts.select("id", (F.col("n_words") + COORDINATES).alias("size"), F.posexplode("bands").alias("band", "key"))
    hubs = met.groupBy("band", "key").agg(F.min_by("id", F.xxhash64("id", "band")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    # The added key has both sides shuffled anew, so that a bucket with very many texts can be split.
    buckets = scratch_table(
        met.withColumn("part", F.xxhash64("key")).join(hubs.withColumn("part", F.xxhash64("key")), ["band", "key", "part"]).select("band", "key", "id", "size", "hub"),
        "buckets",
    )
    pairs = _likely(buckets.where("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct(), texts)
    classes = scratch_table(connected_components(_checked(pairs, docs, id_column, text_column)), "classes")
    joined = connected_components(_links_between(buckets, classes, texts, docs, id_column, text_column))
    classes = classes.join(joined.select(F.col("id").alias("component"), F.col("component").alias("whole_class")), "component", "left").select(
        "id", F.coalesce("whole_class", "component").alias("component")
    ).unionByName(joined.join(classes, "id", "left_anti"))
    members = signed.withColumn("part", F.xxhash64("whole")).join(
        texts.select(*alike, F.xxhash64("whole").alias("part"), F.col("id").alias("text_id")), [*alike, "part"], "left"
    )
    placed = members.join(classes.withColumnRenamed("id", "text_id"), "text_id", "left").select(
        "id", F.coalesce("component", "text_id", "id").alias("class_id")
    )
    sizes = placed.groupBy("class_id").agg(F.count("*").alias("class_size")).withColumn("part", F.xxhash64("class_id"))
    return (
        placed.withColumn("part", F.xxhash64("class_id"))
        .join(sizes, ["class_id", "part"])
        .select(F.col("id").alias(id_column), "class_id", "class_size")
    )


def _agreeing(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which rows of signatures agree often enough for the exact check."""
    return (x == y).sum(axis=1) >= LEAST_AGREEMENT * COORDINATES


def _stacked(signatures: pa.Array, kind: type = np.uint32) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), kind).reshape(-1, COORDINATES)


def _links_between(buckets: DataFrame, classes: DataFrame, texts: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Pairs ``a``, ``b`` of classes that similar texts connect, from all pairs of texts that share a bucket and no class.

    A bucket's hub has been checked against all its texts and is left out. The
    texts outside the largest class are compared with all texts there. Both sides are dealt out in shares, and each share of one meets each
    of the other in a task of its own, so that a bucket of any size is spread.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    placed = scratch_table(
        buckets.where("id <> hub").join(classes, "id", "left").select("band", "key", "id", "size", F.coalesce("component", "id").alias("of")), "placed-texts"
    )
    sizes = placed.groupBy("band", "key", "of").agg(F.sum("size").alias("size"))
    several = (
        sizes.groupBy("band", "key")
        .agg(F.max(F.struct("size", "of")).alias("largest"), F.sum("size").alias("size"), F.count("*").alias("n_classes"))
        .where("n_classes > 1")
        .select(
            "band",
            "key",
            F.col("largest.of").alias("main"),
            F.ceil((F.col("size") - F.col("largest.size")) / SHARE).cast("int").alias("n_rows"),
            F.ceil(F.col("size") / SHARE).cast("int").alias("n_columns"),
        )
    )
    dealt = placed.join(several, ["band", "key"]).withColumn("place", F.xxhash64("id")).withColumn("in_main", F.expr("of = main"))
    row, column = F.expr("cast(pmod(place, n_rows) as int)"), F.expr("cast(pmod(place, n_columns) as int)")
    as_column = F.transform(F.sequence(F.lit(0), F.col("n_rows") - 1), lambda i: F.struct(i.alias("i"), column.alias("j"), F.lit(False).alias("is_row")))
    as_row = F.transform(F.sequence(F.lit(0), F.col("n_columns") - 1), lambda j: F.struct(row.alias("i"), j.alias("j"), F.lit(True).alias("is_row")))
    dealt = scratch_table(
        dealt.select("band", "key", "id", "of", "place", "in_main", F.explode(F.when(F.col("in_main"), as_column).otherwise(F.concat(as_column, as_row))).alias("x"))
        .select(F.xxhash64("band", "key", "x.i", "x.j").alias("cell"), "band", "id", "of", "place", "in_main", "x.is_row"),
        "dealt-texts",
    )
    # Signatures alone tell which texts are worth comparing; only those texts' shingles are sent.
    roles = ["cell", "band", "id", "of", "place", "in_main", "is_row"]

    def by_cell(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.repartition("cell").sortWithinPartitions("cell", "band").select(*roles, *columns)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_cells(batches, promising)

    def promising(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        of = rows["of"].combine_chunks().dictionary_encode().indices.to_numpy()
        place, in_main, is_row = (rows[c].to_numpy() for c in ("place", "in_main", "is_row"))
        tags = rows["tags"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        kept = pa.array(_with_partners(of, place, in_main, is_row, _stacked(rows["brief"], np.uint8), tags, rows["band"][0].as_py()))
        return rows.select(roles).filter(kept).combine_chunks().to_batches()[0] if pc.any(kept).as_py() else parts[0].slice(0, 0).select(roles)

    kinds = {f.name: f.dataType.simpleString() for f in dealt.schema.fields}
    # Two bytes of a band's key and one of each of its coordinates tell bands that agree from others, but for one pair in a million.
    tagged = texts.select("id", "brief", F.transform("bands", lambda key: key.bitwiseAND(F.lit(0x7FFF)).cast("short")).alias("tags"))
    likely = scratch_table(
        by_cell(dealt.join(tagged, "id"), "brief", "tags").mapInArrow(screen, ", ".join(f"{c} {kinds[c]}" for c in roles)), "likely-texts"
    )
    sets = _shingle_sets(docs, likely.select("id"), id_column, text_column)
    met = by_cell(likely.join(sets.join(texts.select("id", "signature"), "id"), "id"), "signature", "units")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_cells(batches, linked)

    def linked(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        of = rows["of"].combine_chunks().dictionary_encode()
        x, y = _connections(
            of.indices.to_numpy(),
            rows["place"].to_numpy(),
            *(rows[c].to_numpy() for c in ("in_main", "is_row")),
            _stacked(rows["signature"]),
            [np.frombuffer(u.as_buffer(), np.uint64) for c in rows["units"].chunks for u in c],
            rows["band"][0].as_py(),
        )
        return pa.record_batch([of.dictionary.take(pa.array(x, pa.int64())), of.dictionary.take(pa.array(y, pa.int64()))], ["a", "b"])

    return scratch_table(met.mapInArrow(compare, f"a {id_type}, b {id_type}"), "class-links")


def _in_cells(batches: Iterator[pa.RecordBatch], handle: Callable[[list[pa.RecordBatch]], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What ``handle`` makes of the rows of each ``cell``, which come one after the other in the first column."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        cell = batch.column(0).to_numpy()
        starts = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
        for start, end in zip(starts, starts[1:], strict=False):
            if waiting and end > start and waiting[0].column(0)[0].as_py() != cell[start]:
                yield handle(waiting)
                waiting = []
            if end > start:
                waiting.append(batch.slice(start, end - start))
    if waiting:
        yield handle(waiting)


def _with_partners(
    of: np.ndarray, place: np.ndarray, in_main: np.ndarray, is_row: np.ndarray, signature: np.ndarray, tags: np.ndarray, band: int
) -> np.ndarray:
    """Which rows and columns have a signature much like one of another class on the other side.

    A pair that an earlier band brings together is compared there and doesn't count.
    """
    columns, kept = np.flatnonzero(~is_row), np.zeros(len(of), bool)
    own = signature[columns]
    for row in np.flatnonzero(is_row):
        at = np.flatnonzero((of[columns] != of[row]) & (in_main[columns] | (place[columns] >= place[row])))
        at = at[_agreeing(own[at], signature[row])]
        earlier = (own[at, : band * BAND_ROWS] == signature[row, : band * BAND_ROWS]).reshape(len(at), band, BAND_ROWS).all(axis=2)
        likely = columns[at[~(earlier & (tags[columns[at], :band] == tags[row, :band])).any(axis=1)]]
        kept[likely] = True
        kept[row] |= len(likely) > 0
    return kept


def _connections(
    of: np.ndarray, place: np.ndarray, in_main: np.ndarray, is_row: np.ndarray, signature: np.ndarray, units: list[np.ndarray], band: int
) -> tuple[list[int], list[int]]:
    """Pairs of classes with similar texts, as few as connect them; rows are compared with columns.

    Of two texts that are both rows and columns, the one with the lower
    ``place`` counts as the row. A pair that an earlier band brings together is
    compared there.
    """
    columns, found = np.flatnonzero(~is_row), ([], [])
    label, own, lengths = of.copy(), signature[columns], np.array([len(units[c]) for c in columns])
    marked = codes = starts = None
    for row in np.flatnonzero(is_row):
        at = np.flatnonzero((label[columns] != label[row]) & (in_main[columns] | (place[columns] >= place[row])))
        same = own[at] == signature[row]
        likely = same.sum(axis=1) >= LEAST_AGREEMENT * COORDINATES
        at, same = at[likely], same[likely]
        at = at[~same[:, : band * BAND_ROWS].reshape(len(at), band, BAND_ROWS).all(axis=2).any(axis=1)]
        if not len(at):
            continue
        if codes is None:
            distinct, codes = np.unique(np.concatenate([units[c] for c in columns]), return_inverse=True)
            starts, marked = np.cumsum(lengths) - lengths, np.zeros(len(distinct), bool)
        mine = np.searchsorted(distinct, units[row])
        mine = mine[distinct[np.minimum(mine, len(distinct) - 1)] == units[row]]
        marked[mine] = True
        both = np.add.reduceat(marked[gather(codes, starts[at], lengths[at])], np.cumsum(lengths[at]) - lengths[at], dtype=np.int64)
        marked[mine] = False
        alike = columns[at[both >= MIN_SIMILARITY * (len(units[row]) + lengths[at] - both)]]
        met, first = np.unique(label[alike], return_index=True)
        found[0].extend([of[row]] * len(met))
        found[1].extend(of[alike[first]])
        label[np.isin(label, met)] = label[row]
    return found


def _likely(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose signatures agree often enough for the exact check."""
    id_type = texts.schema["id"].dataType.simpleString()

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = _agreeing(_stacked(batch.column(2), np.uint8), _stacked(batch.column(3), np.uint8))
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(likely))

    signed = pairs.join(texts.select(F.col("id").alias("a"), F.col("brief").alias("x")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("brief").alias("y")), "b"
    )
    return scratch_table(signed.select("a", "b", "x", "y").mapInArrow(agree, f"a {id_type}, b {id_type}"), "likely-pairs")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with only the first document, by id, of each class of near duplicates; columns unchanged.

    Rows that repeat an id, or have none, are judged one by one. Texts without words all stay.
    """
    keyed, key = with_row_keys(docs, id_column)
    dropped = near_duplicates(keyed, key, text_column).where(F.col(key) != F.col("class_id")).select(key)
    return keyed.join(dropped, key, "left_anti").select(*docs.columns)
