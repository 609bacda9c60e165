"""Per-dataset operators: ML relevance, dates, licence rank and eligible features.

Relevance, dates and licence rank are projections of the dataset row. The
eligible features join each dataset to its publication on the publication
id; the publication side is the deduplicated corpus, already partitioned on
that id, so only the dataset side moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.functions import columns as C
from impactlens.functions import rules

FEATURE_COLUMNS = [
    "id",
    "title",
    "relevance",
    "impact",
    "license_severity",
    "num_associated_clinical_trials",
    "num_associated_grants",
    "org_countries",
    "dataset_date",
    "repository_url",
]


def ml_relevance_datasets(datasets: DataFrame, vocabulary: Sequence[str] = rules.ML_VOCABULARY) -> DataFrame:
    """Datasets with at least one vocabulary concept, and the mean relevance of those concepts (unscaled)."""
    return datasets.filter(C.has_vocabulary_concept("concepts", vocabulary)).select(
        "id", C.concept_relevance("concepts", vocabulary).alias("ML_relevance")
    )


def dataset_dates(datasets: DataFrame) -> DataFrame:
    """Each dataset's date string converted to a date."""
    return datasets.select("id", C.lenient_date("date").alias("dataset_date"))


def license_severity(datasets: DataFrame) -> DataFrame:
    """Each dataset's licence text, its severity rank and accessibility score."""
    severity = C.licence_severity("license.name")
    return datasets.select(
        "id",
        F.col("license.name").alias("license_name"),
        severity.alias("license_severity"),
        C.accessibility(severity).alias("accessibility"),
    )


def licensed_datasets(datasets: DataFrame, vocabulary: Sequence[str] = rules.ML_VOCABULARY) -> DataFrame:
    """The features that a dataset with a licence name has by itself, and its ``publication_id``."""
    return datasets.filter(F.col("license.name").isNotNull()).select(
        "id",
        "title",
        F.coalesce(C.concept_relevance("concepts", vocabulary) * F.lit(100.0), F.lit(0.0)).alias("relevance"),
        C.licence_severity("license.name").alias("license_severity"),
        C.size_or_zero("associated_grant_ids").alias("num_associated_grants"),
        C.size_or_zero("research_org_countries").alias("org_countries"),
        C.lenient_date("date").alias("dataset_date"),
        "repository_url",
        F.col("associated_publication_id").alias("publication_id"),
    )


def eligible_datasets(
    datasets: DataFrame,
    pubs: DataFrame,
    vocabulary: Sequence[str] = rules.ML_VOCABULARY,
) -> DataFrame:
    """Datasets with a licence name whose publication exists and is scored.

    Returns the feature columns plus ``publication_id`` and ``categories``
    (the publication's health research areas, still an array).
    """
    scored = pubs.filter(F.col("altmetrics.score").isNotNull()).select(
        F.col("id").alias("publication_id"),
        F.col("altmetrics.score").alias("impact"),
        C.size_or_zero("clinical_trial_ids").alias("num_associated_clinical_trials"),
        F.col("category_hra.values").alias("categories"),
    )
    return licensed_datasets(datasets, vocabulary).join(scored, "publication_id").select(*FEATURE_COLUMNS, "publication_id", "categories")


def dataset_features(datasets: DataFrame, pubs: DataFrame) -> DataFrame:
    """Eligible datasets with relevance (x100), impact, licence rank and counts, before scoring."""
    return eligible_datasets(datasets, pubs).select(*FEATURE_COLUMNS)


def license_summary(datasets: DataFrame) -> DataFrame:
    """Per licence text as deposited: its rank, accessibility, datasets and those naming a publication."""
    severity = C.licence_severity("license.name")
    return datasets.groupBy(
        F.col("license.name").alias("license_name"),
        severity.alias("license_severity"),
        C.accessibility(severity).alias("accessibility"),
    ).agg(
        F.count(F.lit(1)).alias("n_datasets"),
        F.count("associated_publication_id").alias("n_with_publication"),
    )


def repository_hosts(datasets: DataFrame) -> DataFrame:
    """Per repository host (case-folded): datasets, open-licence ones and unrecognised licences."""
    severity = C.licence_severity("license.name")
    return datasets.groupBy(C.url_host("repository_url").alias("host")).agg(
        F.count(F.lit(1)).alias("n_datasets"),
        F.count_if(severity.isin(1, 2)).cast("long").alias("n_open"),
        F.count_if(severity == rules.UNRECOGNISED_LICENCE).cast("long").alias("n_unrecognised"),
    )


def datasets_per_publication(datasets: DataFrame, pubs: DataFrame) -> DataFrame:
    """Per publication id named by datasets: datasets, best licence rank, whether it exists, its score."""
    per_pub = (
        datasets.filter(F.col("associated_publication_id").isNotNull())
        .groupBy(F.col("associated_publication_id").alias("publication_id"))
        .agg(
            F.count(F.lit(1)).alias("n_datasets"),
            F.min(C.licence_severity("license.name")).alias("best_severity"),
        )
    )
    known = pubs.select(
        F.col("id").alias("publication_id"),
        F.lit(True).alias("_found"),
        F.col("altmetrics.score").alias("score"),
    )
    return per_pub.join(known, "publication_id", "left").select(
        "publication_id",
        "n_datasets",
        "best_severity",
        F.coalesce("_found", F.lit(False)).alias("publication_found"),
        "score",
    )
