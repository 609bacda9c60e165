"""Incremental loading: two deliveries, a repeated id across them, and a row without an id."""

import pytest
from pyspark.errors import StreamingQueryException

from impactlens.streaming import load_deliveries
from impactlens.streaming.deliveries import merge_batch


def test_deliveries_append_new_ids_only(spark, make_table, tmp_path):
    landing, curated = tmp_path / "landing", tmp_path / "curated"
    quarantine, checkpoint = tmp_path / "quarantine", tmp_path / "checkpoint"
    args = (spark, "grants", str(landing), str(curated), str(quarantine), str(checkpoint))

    # Made-up first delivery, with a repeated row and a row missing its id.
    make_table("grants", [dict(id="g1"), dict(id="g1"), dict(id="g2", active_years=None), dict(id=None)]).write.parquet(
        str(landing / "d1")
    )
    load_deliveries(*args).awaitTermination()
    first = spark.read.parquet(str(curated)).collect()
    assert sorted(r["id"] for r in first) == ["g1", "g2"]
    assert [r["active_years"] for r in first if r["id"] == "g2"] == [[]]

    # Made-up second delivery repeating g2 and adding g3.
    make_table("grants", [dict(id="g2"), dict(id="g3")]).write.parquet(str(landing / "d2"))
    load_deliveries(*args).awaitTermination()
    assert sorted(r["id"] for r in spark.read.parquet(str(curated)).collect()) == ["g1", "g2", "g3"]
    assert [r["reason"] for r in spark.read.parquet(str(quarantine)).collect()] == ["missing id"]


def test_replayed_batch_changes_nothing(spark, make_table, tmp_path):
    # Made-up batch with a row that lacks its id.
    batch = make_table("grants", [dict(id="g1"), dict(id=None), dict(id=" ")])
    for _ in range(2):
        merge_batch(batch, "grants", str(tmp_path / "curated"), str(tmp_path / "quarantine"))
    assert [r["id"] for r in spark.read.parquet(str(tmp_path / "curated")).collect()] == ["g1"]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 2


def test_delivery_without_a_column_stops_the_stream(spark, make_table, tmp_path):
    make_table("grants", [dict(id="g1")]).drop("title").write.parquet(str(tmp_path / "landing" / "d 1+"))
    query = load_deliveries(spark, "grants", *(str(tmp_path / x) for x in ("landing", "curated", "quarantine", "checkpoint")))
    with pytest.raises(StreamingQueryException, match="grants.title"):
        query.awaitTermination()
    assert not (tmp_path / "curated").exists()


def test_one_file_without_a_column_among_good_ones_stops_the_stream(spark, make_table, tmp_path):
    # Made-up deliveries in one folder; the first file by name is complete.
    good, faulty = make_table("grants", [dict(id="g1")]), make_table("grants", [dict(id="g2")]).drop("title")
    (tmp_path / "landing").mkdir()
    for name, rows in (("a", good), ("b", faulty)):
        rows.coalesce(1).write.parquet(str(tmp_path / name))
        next((tmp_path / name).glob("part-*.parquet")).rename(tmp_path / "landing" / f"{name}.parquet")
    query = load_deliveries(spark, "grants", *(str(tmp_path / x) for x in ("landing", "curated", "quarantine", "checkpoint")))
    with pytest.raises(StreamingQueryException, match="grants.title"):
        query.awaitTermination()
    assert not (tmp_path / "curated").exists()
