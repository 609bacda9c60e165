"""Per-patent operators.

Each of these is a projection over the patents table: concept relevance,
date conversion and the majority classification letter are computed from
the patent's own arrays with higher-order functions, so none of them
shuffles. Aggregating jobs build on :func:`patent_attributes`, which holds
every per-patent value once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.functions import columns as C
from impactlens.functions import rules


def ml_relevance_patents(patents: DataFrame, vocabulary: Sequence[str] = rules.ML_VOCABULARY) -> DataFrame:
    """Per patent: mean relevance of its ML concepts (0 when none) and whether it has ML content."""
    rel = C.concept_relevance("concepts", vocabulary)
    return patents.select(
        "id",
        F.coalesce(rel, F.lit(0.0)).alias("ML_score"),
        rel.isNotNull().alias("contains_ML"),
    )


def patent_dates(patents: DataFrame) -> DataFrame:
    """Per patent: converted grant and expiry dates and the length in calendar years."""
    granted = C.lenient_date("granted_date")
    expires = C.lenient_date("expiration_date")
    return patents.select(
        "id",
        granted.alias("granted"),
        expires.alias("expires"),
        C.year_diff(expires, granted).alias("length_years"),
    )


def patent_majority_section(patents: DataFrame) -> DataFrame:
    """Per patent with a classification code: its most frequent section letter and subject."""
    best = C.majority_letter("cpc")
    return (
        patents.select("id", best.alias("_best"))
        .filter(F.col("_best").isNotNull())
        .select(
            "id",
            F.col("_best.type_code").alias("type_code"),
            F.col("_best.n_codes").alias("n_codes"),
            C.cpc_section_name(F.col("_best.type_code")).alias("section_name"),
        )
    )


def patent_attributes(
    patents: DataFrame,
    years: Sequence[int] = rules.COHORT_YEARS,
    vocabulary: Sequence[str] = rules.ML_VOCABULARY,
) -> DataFrame:
    """Every per-patent derived value, for all patents (no eligibility filter).

    Columns: the raw fields used downstream plus ``granted``, ``expires``,
    ``length_years``, ``ML_score``, ``contains_ML``, ``jurisdiction_group``,
    ``status_group``, ``type_code``, ``patent_type`` and ``active_Y``.
    """
    rel = C.concept_relevance("concepts", vocabulary)
    best = C.majority_letter("cpc")
    granted = C.lenient_date("granted_date")
    expires = C.lenient_date("expiration_date")
    return patents.select(
        "id",
        "title",
        "legal_status",
        "jurisdiction",
        "granted_date",
        "expiration_date",
        "claims_amount",
        "inventor_names",
        "current_assignee",
        "funder_orgs",
        "publication_ids",
        granted.alias("granted"),
        expires.alias("expires"),
        C.year_diff(expires, granted).alias("length_years"),
        F.coalesce(rel, F.lit(0.0)).alias("ML_score"),
        rel.isNotNull().alias("contains_ML"),
        C.jurisdiction_group("jurisdiction").alias("jurisdiction_group"),
        C.status_group("legal_status").alias("status_group"),
        best.getField("type_code").alias("type_code"),
        C.cpc_section_name(best.getField("type_code")).alias("patent_type"),
        *[c.alias(n) for n, c in C.active_flags(granted, expires, years).items()],
    )
