"""The lasso on rows made up for the tests, and on a small corpus."""

import numpy as np
import pytest

from impactlens.plans import jobs
from impactlens.plans.predictor_selection import candidate_features, select_predictors
from impactlens.sources.reader import load_corpus


def _check_optimal(x, y, got):
    """At the minimum, a feature's mean product with the residuals is the penalty if it is selected, else no more."""
    deviation = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(deviation > 0, deviation, 1)
    beta = np.array([r.coefficient for r in got])
    pull = np.abs(z.T @ (y - y.mean() - z @ beta)) / len(y)
    assert pull.max() <= got[0].penalty + 1e-6
    assert pull[beta != 0] == pytest.approx(got[0].penalty, abs=1e-6)
    assert [r.selected for r in got] == list(beta != 0)


def test_planted_predictors_are_found(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(400, 8)) * [1, 1e6, 1, 1, 1, 1, 1, 0] + 3
    y = 2 * x[:, 0] - 3e-6 * x[:, 1] + draw.normal(size=400)
    names = [f"x{i}" for i in range(8)]
    rows = [(i, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y, strict=True))] + [(400, None, *[1.0] * 8)]
    df = spark.createDataFrame(rows, ", ".join(["id long", *[f"{n} double" for n in names], "y double"]))
    got = select_predictors(df, "y", names).collect()
    _check_optimal(x, y, got)
    assert [r.feature for r in got] == names and {r.n_rows for r in got} == {400}
    assert got[0].coefficient == pytest.approx(2, abs=0.2) and got[1].coefficient == pytest.approx(-3, abs=0.2)
    assert max(abs(r.coefficient) for r in got[2:]) < 0.2 and not got[7].selected
    assert got[0].cv_rmse == pytest.approx(1, abs=0.15)


def test_too_few_rows_select_nothing(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "id long, x double, y double")
    assert select_predictors(df.limit(0), "y", ["x"]).collect() == []
    assert [tuple(r) for r in select_predictors(df, "y", ["x"]).collect()] == [("x", 0.0, False, 0.0, None, 1)]


def test_selection_over_a_corpus_is_optimal(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    corpus = load_corpus(spark, folder)
    rows, names = candidate_features(corpus.publications, corpus.grants, corpus.patents, corpus.organisations)
    table = rows.toPandas().dropna()
    assert {"journal_record", "author_record"} < set(names) and "journal_impact_score" not in names
    got = jobs.impact_predictor_selection(spark, folder).collect()
    assert [r.feature for r in got] == names and got[0].n_rows == len(table)
    _check_optimal(table[names].to_numpy(float), table["attention"].to_numpy(), got)
