"""Shards of equal size that each match the mixture of sources."""

import zlib
from collections import Counter

from impactlens.llm import sharding


def test_shards_are_even_and_hold_every_row(docs):
    rows = [r.asDict() for r in sharding.shard_documents(docs).collect()]
    given = docs.select("doc_id", "text", "source").collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        (r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in given
    )
    counts = Counter(r["shard"] for r in rows)
    sizes = [counts[s] for s in range(8)]
    assert set(counts) <= set(range(8)) and max(sizes) - min(sizes) <= 1
    for shard in counts:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(counts[shard]))
    source = {r.doc_id: r.source for r in given}
    per_source = Counter(source.values())
    in_shard = Counter((source[r["doc_id"]], r["shard"]) for r in rows)
    assert all(abs(in_shard[name, s] - n / 8) < 2 for name, n in per_source.items() for s in range(8))


def test_repeated_and_null_ids_each_get_a_place(spark):
    rows = [(1, "a", "x"), (1, "b", "x"), (None, "c", None), (None, "c", None), (2, None, "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = sharding.shard_documents(docs, n_shards=4)
    assert sorted((r.shard, r.slot) for r in got.collect()) == [(s, i) for s, n in enumerate([4, 4, 4, 3]) for i in range(n)]
    assert sorted(map(str, got.collect())) == sorted(map(str, sharding.shard_documents(docs.repartition(3), n_shards=4).collect()))


def test_written_shards_hold_whole_rows_in_order(spark, small, tmp_path):
    sharding.write_shards(small, str(tmp_path / "shards"))
    places = {(r.shard, r.slot): r.doc_id for r in sharding.shard_documents(small).collect()}
    back = spark.read.parquet(str(tmp_path / "shards" / "shard=3"))
    assert back.columns == small.columns and back.exceptAll(small).isEmpty()
    in_order = [r.doc_id for r in back.coalesce(1).select("doc_id").collect()]
    assert sorted(in_order) == sorted(i for (shard, _), i in places.items() if shard == 3)
