"""Which features help to predict a publication's attention: a lasso whose penalty is chosen by cross-validation.

The rows are read once for the features' scale and once for the mean product
of every two columns in each fold. All penalties and folds are then fitted from
these matrices, whose size depends on the number of features alone.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.functions import columns as C
from impactlens.plans.impact_forecast import earlier_records
from impactlens.plans.impact_model import complete_rows
from impactlens.plans.publication_features import missing_links_as_zero, model_feature_names, regression_features
from impactlens.session import checkpoint_root

FOLDS = 10

#: Penalties tried, as shares of the smallest one that drops every feature.
PENALTIES = np.geomspace(1, 1e-3, 60)

#: Journal and author history up to and including the publication itself.
OWN_SCORE_INCLUDED = (
    "num_prev_pubs_by_journal",
    "total_journal_altmetric",
    "journal_impact_score",
    "total_prev_pubs",
    "total_prev_altmetrics",
    "prev_pubs_per_auths",
    "prev_altmetrics_per_auths",
)


def candidate_features(
    pubs: DataFrame, grants: DataFrame, patents: DataFrame, organisations: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Scored and dated publications with all candidate features and ``attention``, and the features' names.

    Candidates are the numeric columns of the model input, with the records of
    journal and authors before the publication in place of those that include
    it, and a 0/1 column per publication type. ``attention`` is ln(1 + score).
    """
    records = earlier_records(pubs).select("id", "journal_record", "author_record")
    features = missing_links_as_zero(regression_features(pubs, grants, patents, organisations))
    rows = features.drop(*OWN_SCORE_INCLUDED).join(records, "id")
    covered = pubs.where(F.col("altmetrics.score").isNotNull() & C.partial_date("date").isNotNull() & F.col("type").isNotNull())
    types = sorted(r[0] for r in covered.select("type").distinct().collect())
    kinds = {f"type_{t}": F.coalesce((F.col("publication_type") == t).cast("int"), F.lit(0)) for t in types}
    names = model_feature_names(rows)
    attention = F.log1p(F.greatest(F.col("alt_score"), F.lit(0)))
    return rows.select("id", *names, *[c.alias(n) for n, c in kinds.items()], attention.alias("attention")), [*names, *kinds]


def _lasso(products: np.ndarray, with_label: np.ndarray, penalty: float, start: np.ndarray) -> np.ndarray:
    """Coefficients of several problems at once, by coordinate descent from ``start``.

    ``products`` holds each problem's covariances between features, and
    ``with_label`` those with the label.
    """
    beta = start.copy()
    left = with_label - np.einsum("fij,fj->fi", products, beta)
    size = np.einsum("fii->fi", products)
    for _ in range(2_000):
        largest = 0.0
        for j in range(beta.shape[1]):
            pull = left[:, j] + size[:, j] * beta[:, j]
            new = np.sign(pull) * np.maximum(np.abs(pull) - penalty, 0) / np.where(size[:, j] > 1e-12, size[:, j], np.inf)
            step = new - beta[:, j]
            if step.any():
                left -= products[:, j] * step[:, None]
                beta[:, j] = new
                largest = max(largest, np.abs(step).max())
        if largest < 1e-9:
            break
    return beta


def select_predictors(rows: DataFrame, label: str, features: Sequence[str], key: str = "id") -> DataFrame:
    """Per feature: its coefficient at the best penalty, in standard deviations, and whether it is of use at all.

    Rows with a NULL are left out, and constant features get 0. Folds go by
    the hash of ``key``, so the same rows give the same result. Without rows the
    result is empty; ``cv_rmse`` is NULL if a fold leaves none to fit on.
    """
    spark, features = rows.sparkSession, list(features)
    schema = "feature string, coefficient double, selected boolean, penalty double, cv_rmse double, n_rows long"
    checkpoint_root(spark)
    columns = [*features, label]
    fold = F.pmod(F.xxhash64(key), F.lit(FOLDS)).alias("fold")
    complete = complete_rows(rows, label, features).select(fold, F.array(*[F.col(f"`{c}`").cast("double") for c in columns]).alias("values"))
    complete = complete.checkpoint()
    if complete.isEmpty():
        return spark.createDataFrame([], schema)
    scale = complete.select(Summarizer.metrics("count", "mean", "variance").summary(array_to_vector("values")).alias("s")).first()["s"]
    n = int(scale["count"])
    mean, deviation = scale["mean"].toArray(), np.sqrt(scale["variance"].toArray() * (n - 1) / n)
    varies = deviation > 1e-12 * np.maximum(np.abs(mean), 1e-300)
    deviation[-1], varies[-1] = 1.0, True  # the label keeps its unit

    # Each row as 1, the scaled features and the centred label, then all products of two of these.
    used = [i for i in range(len(columns)) if varies[i]]
    scaled = [(F.get("values", F.lit(i)) - float(mean[i])) / float(deviation[i]) for i in used]
    row = complete.select("fold", F.array(F.lit(1.0), *scaled).alias("z"))
    pairs = F.flatten(F.transform("z", lambda a: F.transform("z", lambda b: a * b)))
    per_fold = row.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), Summarizer.mean(array_to_vector(pairs)).alias("products")).collect()
    width = len(used) + 1
    sums = np.zeros((FOLDS + 1, width, width))  # the last one is empty: nothing is held out of the final fit
    for r in per_fold:
        sums[r["fold"]] = r["products"].toArray().reshape(width, width) * r["n"]
    fitted = sums.sum(axis=0) - sums
    counts = fitted[:, 0, 0].round()
    moments = fitted / np.maximum(counts, 1)[:, None, None]
    centred = moments - moments[:, :, :1] * moments[:, :1, :]
    products, with_label = centred[:, 1:-1, 1:-1], centred[:, 1:-1, -1]

    beta, best = np.zeros(with_label.shape), None
    for penalty in np.abs(with_label[-1]).max(initial=0.0) * PENALTIES:
        beta = _lasso(products, with_label, penalty, beta)
        intercept = moments[:, 0, -1] - np.einsum("fi,fi->f", moments[:, 0, 1:-1], beta)
        miss = np.column_stack([-intercept, -beta, np.ones(len(beta))])
        error = np.sqrt(max(np.einsum("fi,fij,fj->", miss, sums, miss), 0.0) / n)
        if best is None or error < best[0]:
            best = error, penalty, beta[-1].copy()
    error, penalty, chosen = best
    coefficients = dict(zip([features[i] for i in used[:-1]], chosen, strict=True))
    measured = float(error) if counts.min() > 0 else None
    return spark.createDataFrame(
        [(f, c := float(coefficients.get(f, 0.0)) + 0.0, c != 0, float(penalty), measured, n) for f in features], schema
    )


def impact_predictor_selection(
    pubs: DataFrame, grants: DataFrame, patents: DataFrame, organisations: DataFrame
) -> DataFrame:
    """:func:`select_predictors` among the :func:`candidate_features` of publications' attention."""
    rows, features = candidate_features(pubs, grants, patents, organisations)
    return select_predictors(rows, "attention", features)
