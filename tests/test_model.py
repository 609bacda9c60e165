"""Least-squares model against closed-form and numpy results."""

import numpy as np
import pytest

from impactlens.plans import impact_model as M
from impactlens.sources.reader import dedupe_by_id


def test_recovers_exact_plane(spark):
    rows = [(0.0, 0.0, 1.0), (1.0, 0.0, 3.0), (0.0, 1.0, -2.0), (1.0, 1.0, 0.0), (2.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    fit = M.fit_least_squares(df, "y", ["a", "b"])
    assert fit.intercept == pytest.approx(1.0, abs=1e-9)
    assert fit.coefficients == pytest.approx([2.0, -3.0], abs=1e-9)
    assert fit.r2 == pytest.approx(1.0, abs=1e-9)
    assert fit.n_rows == 5


def test_matches_numpy_lstsq_and_skips_incomplete_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3)) * [1.0, 10.0, 0.1]
    y = 2 + x @ [0.5, -0.2, 3.0] + rng.normal(size=400)
    rows = [tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)]
    rows.append((None, 1.0, 1.0, 5.0))
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    fit = M.fit_least_squares(df, "y", ["a", "b", "c"])
    design = np.column_stack([np.ones(400), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert fit.n_rows == 400
    assert [fit.intercept, *fit.coefficients] == pytest.approx(list(beta), rel=1e-7, abs=1e-9)
    resid = y - design @ beta
    assert fit.rmse == pytest.approx(np.sqrt(np.mean(resid**2)), rel=1e-7)
    assert fit.r2 == pytest.approx(1 - np.sum(resid**2) / np.sum((y - y.mean()) ** 2), rel=1e-7)
    predicted = M.predictions(df.withColumnRenamed("y", "alt_score").selectExpr("uuid() AS id", "*"), fit)
    residuals = [r["residual"] for r in predicted.collect()]
    assert len(residuals) == 400
    assert sum(residuals) == pytest.approx(0.0, abs=1e-6)


def test_singular_or_empty_design_gives_no_model(spark):
    collinear = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 5.0), (3.0, 6.0, 8.0)], "a double, b double, y double")
    assert M.fit_least_squares(collinear, "y", ["a", "b"]) is None
    constant = spark.createDataFrame([(1.0, 3.0), (1.0, 5.0)], "a double, y double")
    assert M.fit_least_squares(constant, "y", ["a"]) is None
    empty = spark.createDataFrame([(None, 1.0)], "a double, y double")
    assert M.fit_least_squares(empty, "y", ["a"]) is None
    assert M.coefficient_table(spark, None).count() == 0


def test_standardised_coefficients_match_a_fit_on_z_scores(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(300, 2)) * [3.0, 0.01] + [5.0, -1.0]
    y = 1 + x @ [2.0, 400.0] + rng.normal(size=300)
    df = spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, y)], "a double, b double, y double")
    fit = M.fit_least_squares(df, "y", ["a", "b"])
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    zy = (y - y.mean()) / y.std()
    beta, *_ = np.linalg.lstsq(z, zy, rcond=None)
    table = {r["term"]: r for r in M.standardised_coefficient_table(spark, fit).collect()}
    assert sorted(table) == ["a", "b"]
    assert [table["a"]["standardised_coefficient"], table["b"]["standardised_coefficient"]] == pytest.approx(list(beta), rel=1e-7)
    assert table["b"]["coefficient"] == pytest.approx(fit.coefficients[1])
    assert table["a"]["feature_stddev"] == pytest.approx(x[:, 0].std(), rel=1e-9)
    assert M.standardised_coefficient_table(spark, None).count() == 0


def _brute_force_deciles(rows):
    """Deciles of journal impact computed directly from the made-up rows, one copy per id."""
    import math

    unique = {r["id"]: r for r in rows}.values()
    points = []
    for r in unique:
        if r["altmetrics"][0] is None:
            continue
        group = r["journal"][0] if r["journal"] else None
        day = r["date"] if r["date"] and len(r["date"]) == 10 else None
        peers = [
            q
            for q in unique
            if (q["journal"][0] if q["journal"] else None) == group
            and ((qd := (q["date"] if q["date"] and len(q["date"]) == 10 else None)) is None or (day is not None and qd <= day))
        ]
        scores = [q["altmetrics"][0] for q in peers if q["altmetrics"][0] is not None]
        points.append((sum(scores) / len(peers), float(r["altmetrics"][0])))
    values = sorted(x for x, _ in points)
    cuts = [values[math.ceil(p * len(values)) - 1] for p in M.DECILE_PROBS]
    out = {}
    for x, y in points:
        d = 1 + sum(x >= c for c in cuts)
        n, lo, hi, total = out.get(d, (0, x, x, 0.0))
        out[d] = (n + 1, min(lo, x), max(hi, x), total + y)
    return {d: (n, lo, hi, total / n) for d, (n, lo, hi, total) in out.items()}


def test_exact_journal_impact_deciles_match_brute_force(make_table):
    rng = np.random.default_rng(3)
    # Made-up publications: seven journals, one holding half the rows, plus journal-less,
    # undated, year-only and unscored rows, and every fifth row delivered twice.
    rows = []
    for i in range(120):
        journal = None if i % 17 == 0 else ((f"j{i % 7}" if i % 2 else "j0"), "J")
        date = [None, "2020", f"2020-{1 + i % 12:02d}-{1 + i % 28:02d}", f"2021-0{1 + i % 9}-15"][i % 4]
        score = None if i % 11 == 0 else int(rng.integers(0, 50))
        row = dict(id=f"p{i}", journal=journal, date=date, altmetrics=(score,))
        rows.extend([row, row] if i % 5 == 0 else [row])
    pubs = dedupe_by_id(make_table("publications", rows))
    got = {r["decile"]: r for r in M.journal_impact_deciles(pubs, exact=True).collect()}
    expect = _brute_force_deciles(rows)
    assert sorted(got) == sorted(expect)
    for d, (n, lo, hi, mean) in expect.items():
        r = got[d]
        assert r["n_publications"] == n
        assert (r["min_journal_impact"], r["max_journal_impact"]) == pytest.approx((lo, hi))
        assert r["mean_alt_score"] == pytest.approx(mean)
    approx = M.journal_impact_deciles(pubs).collect()
    assert sum(r["n_publications"] for r in approx) == sum(n for n, *_ in expect.values())
    assert all(1 <= r["decile"] <= 10 for r in approx)
