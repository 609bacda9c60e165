"""Least-squares impact model and feature diagnostics.

The model is ordinary least squares with an intercept. Its sufficient
statistics (feature means and variances, and the correlation of every pair
of columns) are gathered by MLlib's distributed summarisers over assembled
vectors, merged from per-partition partial results. Only that k x k summary
reaches the driver, where a small linear system is solved; its size depends
on the number of features, not on the data.

The journal and author history features include each row's own score (the
running totals count same-date rows), so the fit is optimistic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impactlens.functions.quantiles import approx_cuts, cut_name, exact_cuts
from impactlens.operators.publications import author_track_record, journal_impact
from impactlens.session import checkpoint_root

COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
    ]
)

# Smallest eigenvalue of the feature correlation matrix, relative to the
# largest, below which the design is treated as singular.
SINGULAR_TOLERANCE = 1e-10


@dataclass
class LinearFit:
    features: list[str]
    coefficients: list[float]
    intercept: float
    r2: float | None
    rmse: float
    n_rows: int
    feature_stddev: list[float]
    label_stddev: float


def complete_rows(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Rows with no NULL in the label or any feature."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.filter(cond)


def fit_least_squares(df: DataFrame, label: str, features: Sequence[str]) -> LinearFit | None:
    """OLS of ``label`` on ``features`` over complete rows; None when empty or singular.

    One pass gathers count, means and variances (``Summarizer``) and one the
    Pearson correlation matrix (``Correlation``), both tree-aggregated in the
    JVM over assembled vectors. The covariance matrix they give is k x k, and
    the normal equations are solved on the driver.
    """
    features = list(features)
    k = len(features)
    columns = [*features, label]
    rows = complete_rows(df, label, features).select(
        *[F.col(c).cast("double").alias(c) for c in columns]
    )
    if rows.isEmpty():
        return None
    vectors = VectorAssembler(inputCols=columns, outputCol="_v").transform(rows).select("_v")
    stats = vectors.select(
        Summarizer.metrics("count", "mean", "variance").summary(F.col("_v")).alias("s")
    ).first()["s"]
    n = int(stats["count"])
    if n < k + 1:
        return None
    means = stats["mean"].toArray()
    variance = stats["variance"].toArray() * (n - 1) / n
    if k and np.any(variance[:k] <= 0):
        return None
    corr = Correlation.corr(vectors, "_v").first()[0].toArray()
    scale = np.sqrt(variance)
    cov = corr * np.outer(scale, scale)
    if variance[k] <= 0:
        cov[k, :] = cov[:, k] = 0.0
    sxx, sxy, syy = cov[:k, :k], cov[:k, k], float(variance[k])
    if k:
        eig = np.linalg.eigvalsh(corr[:k, :k])
        if not np.all(np.isfinite(eig)) or eig.min() <= SINGULAR_TOLERANCE * eig.max():
            return None
        beta = np.linalg.solve(sxx, sxy)
    else:
        beta = np.zeros(0)
    intercept = float(means[k] - beta @ means[:k])
    residual = max(syy - float(beta @ sxy), 0.0)
    r2 = None if syy <= 0 else 1.0 - residual / syy
    return LinearFit(
        features,
        [float(b) for b in beta],
        intercept,
        r2,
        math.sqrt(residual),
        n,
        [float(v) for v in scale[:k]],
        math.sqrt(syy),
    )


def model_record(df: DataFrame, label: str, features: Sequence[str], fit: LinearFit | None) -> DataFrame:
    """What a model was fitted on: its features, the rows used and left out, and whether there is a fit."""
    n_scored = df.filter(F.col(label).isNotNull()).count()
    n_rows = fit.n_rows if fit else complete_rows(df, label, features).count()
    return df.sparkSession.createDataFrame(
        [(list(features), n_rows, n_scored - n_rows, fit is not None)],
        "features array<string>, n_rows long, n_left_out long, fitted boolean",
    )


def coefficient_table(spark, fit: LinearFit | None) -> DataFrame:
    """One row per term (``intercept`` first) with the fit statistics; empty without a fit."""
    if fit is None:
        return spark.createDataFrame([], COEFFICIENT_SCHEMA)
    terms = [("intercept", fit.intercept)] + list(zip(fit.features, fit.coefficients))
    return spark.createDataFrame(
        [(t, float(c), fit.r2, fit.rmse, fit.n_rows) for t, c in terms], COEFFICIENT_SCHEMA
    )


STANDARDISED_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("standardised_coefficient", T.DoubleType()),
        T.StructField("feature_stddev", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("n_rows", T.LongType()),
    ]
)


def standardised_coefficient_table(spark, fit: LinearFit | None) -> DataFrame:
    """One row per feature with its coefficient in standard deviations of the label per standard deviation of the feature.

    This is the coefficient of the same least-squares fit on z-scored
    features and label (population standard deviations of the complete
    rows), so features measured in counts, euros and scores compare
    directly. NULL when the label does not vary; empty without a fit.
    """
    if fit is None:
        return spark.createDataFrame([], STANDARDISED_SCHEMA)
    rows = [
        (
            name,
            float(c),
            float(c) * sd / fit.label_stddev if fit.label_stddev > 0 else None,
            float(sd),
            fit.r2,
            fit.n_rows,
        )
        for name, c, sd in zip(fit.features, fit.coefficients, fit.feature_stddev)
    ]
    return spark.createDataFrame(rows, STANDARDISED_SCHEMA)


def prediction(fit: LinearFit) -> Column:
    """The fitted value as a Column expression over the feature columns."""
    expr = F.lit(fit.intercept)
    for name, coef in zip(fit.features, fit.coefficients):
        expr = expr + F.lit(coef) * F.col(name).cast("double")
    return expr


def predictions(model_input: DataFrame, fit: LinearFit | None, label: str = "alt_score") -> DataFrame:
    """Fitted value and residual per complete row; empty without a fit."""
    if fit is None:
        return model_input.filter(F.lit(False)).select(
            "id", label, F.lit(None).cast("double").alias("predicted"), F.lit(None).cast("double").alias("residual")
        )
    fitted = prediction(fit)
    return complete_rows(model_input, label, fit.features).select(
        "id", label, fitted.alias("predicted"), (F.col(label).cast("double") - fitted).alias("residual")
    )


def _scored_journal_impact(pubs: DataFrame) -> DataFrame:
    """Scored publications with a journal impact score: ``id``, score ``y``, journal impact score ``x``."""
    return journal_impact(pubs, with_score=True).filter(
        F.col("score").isNotNull() & F.col("journal_impact_score").isNotNull()
    ).select("id", F.col("score").cast("double").alias("y"), F.col("journal_impact_score").alias("x"))


def journal_impact_fit(pubs: DataFrame) -> DataFrame:
    """Slope, intercept and R squared of score on journal impact score, over scored publications."""
    rows = _scored_journal_impact(pubs)
    defined = (F.count(F.lit(1)) >= 2) & (F.var_pop("x") > 0)
    return rows.agg(
        F.when(defined, F.regr_slope("y", "x")).alias("slope"),
        F.when(defined, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(defined & (F.var_pop("y") > 0), F.pow(F.corr("y", "x"), 2)).alias("r2"),
        F.count(F.lit(1)).alias("n_rows"),
    )


DECILE_PROBS = tuple(i / 10 for i in range(1, 10))


def journal_impact_deciles(pubs: DataFrame, exact: bool = False) -> DataFrame:
    """Scored publications per decile of their journal impact score, with their attention.

    The nine cuts are taken over every scored publication with a journal
    impact score: sketch values by default, or exact values (the value of
    rank ``ceil(p * n)``) with ``exact``. Decile ``d`` holds the scores from
    cut ``d - 1`` up to but not including cut ``d``, so a score equal to a cut
    goes to the higher decile, as the dataset quartiles do; a decile that ties
    leave empty has no row. The nine cuts are fetched once and applied as
    literals, so bucketing is a projection and the grouping has at most ten
    keys, each partially aggregated before its shuffle. The scored rows are
    checkpointed once, since the cuts and the grouping both read them.
    """
    checkpoint_root(pubs.sparkSession)
    rows = _scored_journal_impact(pubs).checkpoint(eager=True)
    measures = {"journal_impact": F.col("x")}
    decile = _decile((exact_cuts if exact else approx_cuts)(rows, measures, DECILE_PROBS).first())
    return (
        rows.groupBy(decile.alias("decile"))
        .agg(
            F.count(F.lit(1)).alias("n_publications"),
            F.min("x").alias("min_journal_impact"),
            F.max("x").alias("max_journal_impact"),
            F.avg("y").alias("mean_alt_score"),
        )
    )


def _decile(cuts) -> Column:
    """1 plus the number of ``cuts`` at or below ``x``; NULL where ``x`` is."""
    if cuts is None or cuts["n"] == 0:
        return F.lit(None).cast("int")
    reached = [F.when(F.col("x") >= F.lit(cuts[cut_name(p)]).cast("double"), 1).otherwise(0) for p in DECILE_PROBS]
    return F.when(F.col("x").isNotNull(), sum(reached, F.lit(1)))


def author_record_deciles(pubs: DataFrame) -> DataFrame:
    """Scored publications per decile of their authors' attention per resolved author, with their attention.

    The record includes the publication's own score. Publications without one
    form a group with a NULL decile. Cuts are sketched, and applied as in
    :func:`journal_impact_deciles`.
    """
    checkpoint_root(pubs.sparkSession)
    record = author_track_record(pubs).select("id", F.col("prev_altmetrics_per_auths").alias("x"))
    scored = pubs.filter(F.col("altmetrics.score").isNotNull()).select("id", F.col("altmetrics.score").alias("y"))
    rows = scored.join(record, "id", "left").checkpoint(eager=True)
    decile = _decile(approx_cuts(rows, {"record": F.col("x")}, DECILE_PROBS).first())
    return rows.groupBy(decile.cast("long").alias("decile")).agg(
        F.count(F.lit(1)).alias("n_publications"),
        F.min("x").alias("min_record"),
        F.max("x").alias("max_record"),
        F.avg("y").alias("mean_score"),
    )


def _every(spark, names: Sequence[str], key: str, counted: DataFrame, zero: Sequence[str]) -> DataFrame:
    """``counted`` with a row for each of ``names``, also those without any input; columns in ``zero`` are then 0."""
    named = spark.createDataFrame([(name,) for name in names], f"{key} string")
    return named.join(counted, key, "left").fillna(0, subset=list(zero))


def _long_features(model_input: DataFrame, columns: Sequence[str], label: str | None) -> DataFrame:
    """One row per (input row, column): ``feature``, value ``x`` and, with a label, ``y``."""
    ids = [F.col(label).cast("double").alias("y")] if label else []
    wide = model_input.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot(["y"] if label else [], list(columns), "feature", "x")


def feature_correlations(model_input: DataFrame, features: Sequence[str], label: str = "alt_score") -> DataFrame:
    """Per feature: complete pairs with the label, Pearson correlation, and NULL count.

    The table is unpivoted to (feature, value, label) and grouped by feature,
    so every feature is one small partially aggregated group.
    """
    long = _long_features(model_input, features, label)
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    xp, yp = F.when(both, F.col("x")), F.when(both, F.col("y"))
    n_pairs = F.count_if(both)
    defined = (n_pairs >= 2) & (F.var_pop(xp) > 0) & (F.var_pop(yp) > 0)
    counted = long.groupBy("feature").agg(
        n_pairs.cast("long").alias("n_pairs"),
        F.when(defined, F.corr(xp, yp)).alias("pearson"),
        F.count_if(F.col("x").isNull()).cast("long").alias("n_null"),
    )
    return _every(model_input.sparkSession, features, "feature", counted, ["n_pairs", "n_null"])


def feature_summary(model_input: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-NULL count, NULL count, mean, sample standard deviation, minimum and maximum."""
    long = _long_features(model_input, columns, None)
    n = F.count("x")
    counted = long.groupBy("feature").agg(
        n.alias("n"),
        F.count_if(F.col("x").isNull()).cast("long").alias("n_null"),
        F.avg("x").alias("mean"),
        F.when(n >= 2, F.stddev_samp("x")).alias("stddev"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    return _every(model_input.sparkSession, columns, "feature", counted, ["n", "n_null"])
