"""Quantile cuts against a brute-force rank computation."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from impactlens.functions import quantiles as Q

PROBS = (0.25, 0.5, 0.75)


def brute(values, p):
    s = sorted(values)
    return float(s[math.ceil(p * len(s)) - 1]) if s else None


def _frame(spark, values):
    return spark.createDataFrame([(float(v) if v is not None else None,) for v in values], "x double")


def test_exact_cuts_match_brute_force_with_ties_and_nulls(spark):
    rng = np.random.default_rng(7)
    values = list(rng.integers(0, 40, size=3000)) + [None] * 50
    cuts = Q.exact_cuts(_frame(spark, values), {"x": F.col("x")}).collect()[0]
    present = [v for v in values if v is not None]
    assert cuts["n"] == len(present)
    for p in PROBS:
        assert cuts[Q.cut_name(p)] == brute(present, p)


def test_exact_cuts_fall_back_when_bracket_is_too_narrow(spark):
    rng = np.random.default_rng(3)
    values = list(rng.normal(size=5000))
    # An accuracy of 1 makes the sketch brackets useless, forcing the wide pass.
    cuts = Q.exact_cuts(_frame(spark, values), {"x": F.col("x")}, accuracy=1).collect()[0]
    for p in PROBS:
        assert cuts[Q.cut_name(p)] == pytest.approx(brute(values, p))


def test_exact_cuts_widen_a_bracket_that_missed(spark, monkeypatch):
    rng = np.random.default_rng(9)
    values = list(rng.integers(0, 1000, size=4000))
    real = Q._brackets
    margins = []

    def first_pass_misses(values_df, probs, margin, accuracy, only):
        margins.append(margin)
        out = real(values_df, probs, margin, accuracy, only)
        if len(margins) == 1:
            # Brackets above every cut, as a sketch beyond its error bound would give.
            top = lambda b: {f"{side}{i}": b["vmax"] for side in ("lo", "hi") for i in range(len(probs))}
            out = [dict(b.asDict(), **top(b)) for b in out]
        return out

    monkeypatch.setattr(Q, "_brackets", first_pass_misses)
    cuts = Q.exact_cuts(_frame(spark, values), {"x": F.col("x")}).collect()[0]
    assert len(margins) == 2 and margins[1] == pytest.approx(10 * margins[0])
    for p in PROBS:
        assert cuts[Q.cut_name(p)] == brute(values, p)


def test_exact_cuts_of_empty_measure(spark):
    cuts = Q.exact_cuts(_frame(spark, [1.0, 2.0]), {"x": F.when(F.col("x") > 5, F.col("x"))}).collect()[0]
    assert cuts["n"] == 0 and cuts["q25"] is None


def test_approx_cuts_within_one_percent_of_rank(spark):
    rng = np.random.default_rng(11)
    values = list(rng.exponential(size=20000))
    cuts = Q.approx_cuts(_frame(spark, values), {"x": F.col("x")}).collect()[0]
    s = sorted(values)
    n = len(s)
    for p in PROBS:
        v = cuts[Q.cut_name(p)]
        assert v in s
        rank = s.index(v) + 1
        assert abs(rank - math.ceil(p * n)) <= 0.01 * n
    assert cuts["q25"] <= cuts["q50"] <= cuts["q75"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=60))
def test_exact_cuts_property(spark, values):
    cuts = Q.exact_cuts(_frame(spark, values), {"x": F.col("x")}).collect()[0]
    for p in PROBS:
        assert cuts[Q.cut_name(p)] == brute(values, p)
