"""Forecasts, legal clearance, journal targets and releases, on small tables made up for the tests."""

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from impactlens.functions import rules
from impactlens.functions.windows import rows_before, value_cells
from impactlens.plans import dataset_outlook, impact_forecast, jobs, publication_summaries, releases
from impactlens.sources.reader import load_corpus

TERM = rules.ML_VOCABULARY[0]


def _publications(n, seed=3):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        authors = [draw.choice(["ur.1", "ur.2", "ur.3", "ur.3", None]) for _ in range(draw.randint(0, 4))]
        day = draw.choice([f"20{draw.randint(18, 25)}-0{draw.randint(1, 9)}-11", "2022-05", "2021", None])
        rows.append(
            {
                "id": f"pub.{i}",
                "date": day,
                "journal": (draw.choice(["jour.1", "jour.2", None]), "A"),
                "altmetrics": (draw.choice([None, draw.randint(0, 50)]),),
                "authors": [(a,) for a in authors],
                "researcher_ids": sorted({a for a in authors if a}),
            }
        )
    return rows


def _day(text):
    if text is None or len(text) == 4:
        return None
    return datetime.date.fromisoformat(text if len(text) == 10 else f"{text}-01")


def test_records_and_errors_cover_only_earlier_publications(spark, make_table):
    rows = _publications(120)
    pubs = make_table("publications", rows)
    want = {}
    for row in rows:
        day, score = _day(row["date"]), row["altmetrics"][0]
        if day is None or score is None:
            continue
        earlier = [r for r in rows if _day(r["date"]) and _day(r["date"]) < day]
        journal = [r["altmetrics"][0] or 0 for r in earlier if r["journal"][0] == row["journal"][0]]
        scored = [(a[0], r["altmetrics"][0]) for r in earlier for a in r["authors"] if r["altmetrics"][0] is not None]
        total = sum(s for (a,) in row["authors"] if a for b, s in scored if a == b)
        resolved = len(row["researcher_ids"])
        want[row["id"]] = (day, score, sum(journal) / len(journal) if journal else 0.0, total / resolved if resolved else 0.0)
    got = {r.id: tuple(r)[1:] for r in impact_forecast.earlier_records(pubs).collect()}
    assert got.keys() == want.keys()
    assert all(got[i][:2] == want[i][:2] and got[i][2:] == pytest.approx(want[i][2:]) for i in want)

    errors, coefficients = impact_forecast.impact_forecast(pubs, "2023-01-01")
    train = [v for v in want.values() if v[0] < datetime.date(2023, 1, 1)]
    test = [v for v in want.values() if v[0] >= datetime.date(2023, 1, 1)]
    used = {"mean": [], "journal": [2], "author": [3], "both": [2, 3]}
    for row in errors.collect():
        x, y = (np.array([[1.0, *(v[k] for k in used[row.model])] for v in part]) for part in (train, test))
        beta = np.linalg.lstsq(x, np.array([v[1] for v in train], float), rcond=None)[0]
        miss = np.array([v[1] for v in test]) - y @ beta
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert (row.rmse, row.mean_abs_error) == pytest.approx((np.sqrt((miss**2).mean()), abs(miss).mean()))
    assert {(r.model, r.term) for r in coefficients.collect()} >= {("mean", "intercept"), ("both", "author_record")}


def test_forecast_errors_are_null_without_publications_to_fit_or_test(make_table):
    pubs = make_table("publications", _publications(40))
    for split in ("1990-01-01", "2090-01-01"):
        assert {(r.rmse, r.mean_abs_error) for r in impact_forecast.impact_forecast(pubs, split)[0].collect()} == {(None, None)}


def test_segment_forecast_follows_a_threshold(make_table):
    """Impact is high exactly for datasets with over five grants, made up so."""
    n = 80
    pubs = make_table("publications", [{"id": f"pub.{i}", "altmetrics": (1 if i % 2 else 100,)} for i in range(n)])
    covered = [
        {"id": f"data.{i}", "license": ("CC BY 4.0",), "associated_publication_id": f"pub.{i}", "associated_grant_ids": ["g"] * (1 if i % 2 else 9),
         "concepts": [(TERM, 0.5 + i / 1000)], "date": None if i % 3 else "2020-01-01"}
        for i in range(n)
    ]
    open_ones = [
        {"id": "few", "license": ("CC BY 4.0",), "associated_grant_ids": [], "concepts": [(TERM, 0.99)]},
        {"id": "many", "license": ("CC BY 4.0",), "associated_grant_ids": ["g"] * 12, "associated_publication_id": "pub.none", "concepts": [(TERM, 0.99)]},
        {"id": "unlicensed"},
    ]
    forecast, record = dataset_outlook.segment_forecast(make_table("datasets", covered + open_ones), pubs)
    got = {r.id: (r.predicted_impact, r.segment) for r in forecast.collect()}
    low, high = sorted((got["few"], got["many"]))
    assert got.keys() == {"few", "many"} and got["few"] == low and low[0] < high[0] == 4 and high[1] == "Gold star"
    measured = record.first()
    assert measured.n_covered == n and measured.accuracy == 1.0 > measured.commonest_accuracy

    nothing, _ = dataset_outlook.segment_forecast(make_table("datasets", open_ones), pubs.limit(0))
    assert {(r.id, r.predicted_impact, r.segment) for r in nothing.collect()} == {("few", None, None), ("many", None, None)}


def test_patent_named_from_both_sides_counts_once(spark, make_table):
    dates = {"granted_date": "2015-01-01", "cpc": ["G06N3/08"]}
    patents = make_table(
        "patents",
        [
            {"id": "both", "publication_ids": ["pub.1", "pub.1"], "expiration_date": "2031-01-01", "concepts": [(TERM, 0.9)], **dates},
            {"id": "own", "publication_ids": [], "expiration_date": "2035-01-01", **dates},
            {"id": "ungranted", "publication_ids": ["pub.1"], "expiration_date": "2039-01-01", "cpc": ["G06N3/08"]},
        ],
    )
    pubs = make_table("publications", [{"id": "pub.1", "patent_ids": ["both", "own", "own", "gone"]}, {"id": "pub.2"}])
    starred = spark.createDataFrame([("d1", "a", "Gold star", "pub.1"), ("d2", "b", "Gold star", "pub.2")], "id string, title string, segment string, publication_id string")
    got = {r.id: tuple(r)[3:] for r in dataset_outlook.legal_clearance(starred, pubs, patents).collect()}
    assert got == {"d1": (2, 1, datetime.date(2035, 1, 1)), "d2": (0, 0, None)}


def test_journals_with_equal_scores_share_a_rank(make_table):
    scores = {"j9": 9, "j4": 4, "k4": 4, "none": None}
    rows = [{"id": f"pub.{j}", "journal": (j, j), "altmetrics": (s,), "category_hra": (["Clinical", "Clinical", None],)} for j, s in scores.items()]
    got = publication_summaries.journal_targets_by_area(make_table("publications", rows)).collect()
    assert {(r.category, r.journal_id, r.area_rank, r.n_in_area) for r in got} == {
        (area, j, rank, 1) for area in ("Clinical", "Not specified") for j, rank in zip(scores, (1, 2, 2, 4), strict=True)
    }


def test_places_of_a_hot_key_come_from_many_cells(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["hot", "hot", "hot", "cold", None]), draw.choice([None, draw.random(), 0.5]), i) for i in range(800)]
    df = spark.createDataFrame(rows, "key string, value double, id long")
    df = df.withColumn("cell", value_cells(df, "value", 16))
    assert df.where("key = 'hot'").select("cell").distinct().count() > 8
    got = {r.id: r.before for r in rows_before(df, ["key"], "cell", [F.desc_nulls_last("value"), "id"], "before").collect()}
    for key in ("hot", "cold", None):
        in_order = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        assert [got[r[2]] for r in in_order] == list(range(len(in_order)))


def test_a_release_that_fails_half_way_leaves_the_last_one(spark, data_dir, tmp_path, monkeypatch):
    location = str(tmp_path / "analysis_release")
    with pytest.raises(FileNotFoundError):
        releases.released_tables(spark, location)
    first = jobs.analysis_release(spark, f"{data_dir}/sf0.001", output_dir=str(tmp_path)).collect()
    before = releases.released_tables(spark, location)
    assert {r.table_name: (r.n_rows, r.n_columns) for r in first} == {
        name: (table.count(), len(table.columns)) for name, table in before.items() if name != "manifest"
    }

    def broken(patents):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(releases.PC, "patent_retention", broken)
        with pytest.raises(RuntimeError):
            releases.analysis_release(spark, load_corpus(spark, f"{data_dir}/sf0.01"), location)
    after = releases.released_tables(spark, location)
    assert {n: t.inputFiles() for n, t in after.items()} == {n: t.inputFiles() for n, t in before.items()}

    again = jobs.analysis_release(spark, f"{data_dir}/sf0.001", output_dir=str(tmp_path)).collect()
    assert sorted(again) == sorted(first)
    assert releases.released_tables(spark, location)["manifest"].inputFiles() != before["manifest"].inputFiles()
