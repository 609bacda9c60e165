"""Schema checks on read, and the curated load with quarantine."""

import pytest
from pyspark.sql import functions as F

from impactlens.sources import curate
from impactlens.sources.reader import SchemaMismatch, conform, load_corpus, read_table
from impactlens.sources.schemas import GRANTS


def test_missing_column_fails(spark):
    df = spark.createDataFrame([("g1", "t", "o", 1.0)], "id string, title string, funder_org_id string, funding_eur double")
    with pytest.raises(SchemaMismatch, match="active_years"):
        conform(df, GRANTS, "grants")


def test_incompatible_type_fails(spark):
    df = spark.createDataFrame(
        [("g1", "t", "o", ["2020"], 1.0)],
        "id string, title string, funder_org_id string, active_years array<string>, funding_eur double",
    )
    with pytest.raises(SchemaMismatch, match="active_years"):
        conform(df, GRANTS, "grants")


def test_widening_and_extra_columns(spark):
    df = spark.createDataFrame(
        [("g1", "t", "o", [2020], 5, "extra")],
        "id string, title string, funder_org_id string, active_years array<int>, funding_eur int, note string",
    )
    out = conform(df, GRANTS, "grants")
    assert out.schema == GRANTS
    assert out.collect()[0]["active_years"] == [2020]


def test_curated_load(spark, make_table, tmp_path):
    src = tmp_path / "in"
    # Made-up delivery: a repeated row, a NULL id and a blank id.
    make_table(
        "publications",
        [dict(id="a", authors=None), dict(id="a", authors=None), dict(id=None), dict(id="  "), dict(id="b", patent_ids=["x"])],
    ).write.parquet(str(src / "publications.parquet"))
    make_table("grants", [dict(id="g", active_years=None)]).write.parquet(str(src / "grants.parquet"))
    report = curate.corpus_load(
        spark, load_corpus(spark, str(src)), str(tmp_path / "out"), tables=("publications", "grants")
    )
    got = {r["table_name"]: tuple(r)[1:] for r in report.collect()}
    assert got == {"publications": (5, 2, 1, 2), "grants": (1, 0, 0, 1)}
    kept = spark.read.parquet(str(tmp_path / "out" / "curated" / "publications"))
    assert sorted(r["id"] for r in kept.collect()) == ["a", "b"]
    assert kept.filter(F.col("authors").isNull()).count() == 0
    grants = spark.read.parquet(str(tmp_path / "out" / "curated" / "grants")).collect()
    assert grants[0]["active_years"] == []
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert sorted(r["reason"] for r in quarantine) == ["blank id", "missing id"]


def test_curated_corpus_skips_deduplication(spark, make_table, tmp_path):
    src = tmp_path / "in"
    # Made-up delivery with one repeated row.
    make_table("publications", [dict(id="a"), dict(id="a"), dict(id="b")]).write.parquet(str(src / "publications.parquet"))
    curate.corpus_load(spark, load_corpus(spark, str(src)), str(tmp_path / "out"), tables=("publications",))
    corpus = load_corpus(spark, str(tmp_path / "out" / "curated"), curated=True)
    plan = corpus.publications._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert sorted(r["id"] for r in corpus.publications.collect()) == ["a", "b"]


def test_json_needs_every_column(spark, make_table, tmp_path):
    whole = make_table("grants", [dict(id="g", title="t", funder_org_id="o", active_years=[2020], funding_eur=1.5)])
    whole.write.json(str(tmp_path / "whole"))
    assert read_table(spark, str(tmp_path / "whole"), "grants", "json").collect() == whole.collect()
    whole.select("id").write.json(str(tmp_path / "ids"))
    with pytest.raises(SchemaMismatch, match="required field is missing"):
        read_table(spark, str(tmp_path / "ids"), "grants", "json")


def test_rows_that_nothing_repeats_are_curated_where_they_were_read(make_table):
    raw = make_table("grants", [{"id": f"grant.{i}", "title": "t" * i} for i in range(40)]).repartition(3).withColumn("read_in", F.spark_partition_id())
    kept, rejected = curate.curate_table(raw.unionByName(raw.where("id = 'grant.7'")))
    rows = kept.withColumn("now_in", F.spark_partition_id()).collect()
    assert sorted(r.id for r in rows) == sorted(f"grant.{i}" for i in range(40)) and rejected.isEmpty()
    assert all(r.read_in == r.now_in for r in rows if r.id != "grant.7")
