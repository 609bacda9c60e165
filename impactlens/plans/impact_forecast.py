"""Forecast of publications' attention from the earlier record of their journal and authors.

Both records cover only what was published before, so nothing that became
known later, and no publication's own score, enters a forecast. Models are
fitted on publications before a date and tested on those from it on.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.functions import columns as C
from impactlens.operators import publications as P
from impactlens.plans.impact_model import fit_least_squares
from impactlens.session import checkpoint_root

#: Publications before this date are for fitting, the others for testing.
SPLIT_DATE = "2023-01-01"

#: What each model forecasts from, besides an intercept.
MODELS = {
    "mean": [],
    "journal": ["journal_record"],
    "author": ["author_record"],
    "both": ["journal_record", "author_record"],
}


def earlier_records(pubs: DataFrame) -> DataFrame:
    """Per scored and dated publication: its date, score and the record of its journal and authors before that date.

    ``journal_record`` is the journal's score total per publication, and
    ``author_record`` the authors' score total per resolved researcher; 0
    where there is nothing earlier. Publications without a journal form one
    group, as in :func:`impactlens.operators.publications.journal_impact`.
    """
    journals = P.journal_impact(pubs, with_score=True, earlier_only=True).filter(F.col("score").isNotNull())
    own = pubs.select("id", C.partial_date("date").alias("publication_date"), C.size_or_zero("researcher_ids").alias("_resolved"))
    authors = P.author_totals(pubs, earlier_only=True).select("id", "total_prev_altmetrics")
    return (
        journals.join(own, "id")
        .join(authors, "id", "left")
        .select(
            "id",
            "publication_date",
            "score",
            F.coalesce("journal_impact_score", F.lit(0.0)).alias("journal_record"),
            F.coalesce(C.divide("total_prev_altmetrics", "_resolved"), F.lit(0.0)).alias("author_record"),
        )
    )


def impact_forecast(pubs: DataFrame, split_date: str = SPLIT_DATE) -> tuple[DataFrame, DataFrame]:
    """Errors of each model on publications from ``split_date`` on, and the models' coefficients.

    The errors are NULL where either part has no publications, or where the
    earlier ones don't determine the model. The records are checkpointed, as
    every fit reads them.
    """
    spark = pubs.sparkSession
    checkpoint_root(spark)
    records = earlier_records(pubs).checkpoint()
    is_test = F.col("publication_date") >= F.lit(split_date).cast("date")
    train, test = records.where(~is_test), records.where(is_test)
    fits = {name: fit_least_squares(train, "score", features) for name, features in MODELS.items()}

    misses = {}
    for name, fit in fits.items():
        forecast = F.lit(fit.intercept if fit else None).cast("double")
        for feature, weight in zip(fit.features, fit.coefficients) if fit else []:
            forecast = forecast + F.lit(weight) * F.col(feature)
        misses[name] = F.col("score") - forecast
    measured = [F.avg(m * m).alias(f"{name}_square") for name, m in misses.items()]
    measured += [F.avg(F.abs(m)).alias(f"{name}_abs") for name, m in misses.items()]
    found = test.agg(F.count(F.lit(1)).alias("n"), *measured).first()
    n_train = train.count()
    errors = []
    for name in MODELS:
        square = found[f"{name}_square"]
        errors.append((name, n_train, found["n"], None if square is None else math.sqrt(square), found[f"{name}_abs"]))
    coefficients = [
        (name, term, float(value))
        for name, fit in fits.items()
        if fit
        for term, value in [("intercept", fit.intercept), *zip(fit.features, fit.coefficients)]
    ]
    return (
        spark.createDataFrame(errors, "model string, n_train long, n_test long, rmse double, mean_abs_error double"),
        spark.createDataFrame(coefficients, "model string, term string, coefficient double"),
    )
