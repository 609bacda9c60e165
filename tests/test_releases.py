"""Where tables are published, parameters of jobs, and analyses of all scored publications."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from impactlens.functions import columns as C
from impactlens.plans import dataset_segments, impact_model, jobs, publication_features
from impactlens.session import output_location
from impactlens.sources.reader import load_corpus


def test_tables_are_published_to_the_given_folder(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    for _ in range(2):  # a second run replaces the first
        written = jobs.patent_retention(spark, root, output_dir=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/patent_retention").count() == written.count() > 0


def test_default_folder_is_the_same_for_every_session(spark, monkeypatch):
    class Context:
        def getConf(self):
            return {"spark.checkpoint.dir": "/shared/"}

    class Session:
        sparkContext = Context()

    assert output_location(Session(), "a") == output_location(Session(), "a") == "/shared/tables/a"


def test_screen_takes_offices_and_year(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    every = jobs.freedom_to_operate(spark, root)
    europe = jobs.freedom_to_operate(spark, root, jurisdictions=["Europe"])
    assert europe.exceptAll(every.where("jurisdiction = 'Europe'")).isEmpty()
    assert europe.count() == every.where("jurisdiction = 'Europe'").count() > 0
    assert jobs.freedom_to_operate(spark, root, jurisdictions=["Europe"], year=2030).count() < europe.count()


def test_exact_fit_with_one_row_more_than_features(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 9.0), (2.0, 1.0, 8.0), (4.0, 4.0, 21.0)], "a double, b double, y double")
    fit = impact_model.fit_least_squares(rows, "y", ["a", "b"])
    assert np.allclose([*fit.coefficients, fit.intercept], np.linalg.solve([[1, 2, 1], [2, 1, 1], [4, 4, 1]], [9, 8, 21]))
    assert impact_model.fit_least_squares(rows.limit(2), "y", ["a", "b"]) is None


def test_diagnostics_of_no_publications_name_every_feature(spark):
    empty = spark.createDataFrame([], "alt_score long, a double, b long")
    assert {tuple(r)[:3] for r in impact_model.feature_summary(empty, ["a", "b"]).collect()} == {("a", 0, 0), ("b", 0, 0)}
    assert {(r.feature, r.n_pairs) for r in impact_model.feature_correlations(empty, ["a", "b"]).collect()} == {("a", 0), ("b", 0)}


def test_a_year_with_a_line_break_is_malformed(spark):
    rows = spark.createDataFrame([("2020",), ("2020\n",)], "d string")
    assert [r[0] for r in rows.select(C.date_form("d")).collect()] == ["year", "malformed"]


def test_missing_links_count_as_zero(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    table = jobs.impact_model_all_scored(spark, root)
    first = table.first()
    scored = jobs._model_input(spark, root)
    assert first.n_rows + first.n_left_out == scored.count()
    features = publication_features.model_feature_names(scored)
    rows = publication_features.missing_links_as_zero(scored).select("alt_score", *features).dropna().toPandas().astype(float)
    design = np.column_stack([np.ones(len(rows)), rows[features]])
    scale = np.abs(design).max(axis=0)
    want = np.linalg.lstsq(design / scale, rows.alt_score, rcond=None)[0] / scale
    got = {r.term: r.coefficient for r in table.collect()}
    fitted = design @ np.array([got["intercept"], *(got[f] for f in features)])
    assert len(rows) == first.n_rows and np.allclose(fitted, design @ want, rtol=1e-4, atol=1e-3)


def test_adoption_queue_order(spark):
    rows = [
        ("a", "Silver star", 90.0, 5, "http://x.org/1"), ("b", "Gold star", 60.0, 5, "http://X.org/2"),
        ("c", "Gold star", 60.0000001, 9, "http://x.org/3"), ("d", "Gold star", 70.0, 1, None), ("e", "Bronze", 99.0, 99, "http://x.org"),
    ]
    scored = spark.createDataFrame(rows, "id string, segment string, relevance double, impact long, repository_url string")
    queue = dataset_segments.adoption_queue(scored.withColumns({"title": F.col("id"), "license_severity": F.lit(1)}))
    assert {(r.host, r.position, r.id) for r in queue.collect()} == {("x.org", 1, "c"), ("x.org", 2, "b"), ("x.org", 3, "a"), (None, 1, "d")}


def test_author_record_deciles_cover_all_scored_publications(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = jobs.author_record_deciles(spark, root).collect()
    assert sum(r.n_publications for r in rows) == jobs._model_input(spark, root).count()
    placed = sorted((r.decile, r.min_record, r.max_record) for r in rows if r.decile)
    assert all(a[2] < b[1] for a, b in zip(placed, placed[1:], strict=False)) and len(placed) > 5


@pytest.mark.parametrize("job", [jobs.journal_leaderboard, jobs.dataset_segment_counts])
def test_jobs_read_a_curated_corpus(spark, data_dir, tmp_path, job):
    root = f"{data_dir}/sf0.001"
    jobs.corpus_load(spark, root, output_dir=str(tmp_path))
    curated = job(spark, f"{tmp_path}/corpus/curated", curated=True)
    assert sorted(map(str, curated.collect())) == sorted(map(str, job(spark, root).collect()))
    if job is jobs.journal_leaderboard:
        assert "Window" not in curated._jdf.queryExecution().optimizedPlan().toString()


def test_features_of_both_tables_come_from_one_written_table(spark, data_dir, tmp_path):
    corpus = load_corpus(spark, f"{data_dir}/sf0.001")
    tables = publication_features.feature_tables(corpus.publications, corpus.grants, corpus.patents, corpus.organisations, f"{tmp_path}/features")
    assert all(path.startswith(f"file://{tmp_path}/features/") for table in tables for path in table.inputFiles())
    assert [table.columns for table in tables] == [publication_features.FEATURE_COLUMNS, publication_features.MODEL_INPUT_COLUMNS]
