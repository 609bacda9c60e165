"""Publication impact features and the model-input table.

One row per publication: its own fields, grant, patent and organisation
features, and the journal and author histories. Every feature table is keyed
by publication id, and the ones built from the publication's own arrays
keep the id partitioning of the deduplicated publications, so the left
joins that assemble the row mostly need no further shuffle.

Missing features stay NULL; only citations and ML relevance default to 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impactlens.functions import columns as C
from impactlens.functions import rules
from impactlens.operators import publications as P
from impactlens.session import write_table

ORG_COLUMNS = ["num_org_countries"] + [f"num_{t.lower()}_orgs" for t in rules.ORGANISATION_TYPES]

FEATURE_COLUMNS = [
    "id",
    "pub_title",
    "journal_title",
    "publisher_name",
    "category",
    "alt_score",
    "num_countries_involved",
    "num_research_orgs",
    "num_patents",
    "num_times_cited",
    "num_researchers",
    "recent_citations",
    "ML_relevance",
    "publication_type",
    "publication_date",
    "num_clinical_trials",
    "num_associated_grants",
    "years_active",
    "total_grant_amount",
    "num_active_patents",
    "num_pending_patents",
    *ORG_COLUMNS,
    "num_prev_pubs_by_journal",
    "total_journal_altmetric",
    "journal_impact_score",
    "total_prev_pubs",
    "total_prev_altmetrics",
    "prev_pubs_per_auths",
    "prev_altmetrics_per_auths",
]

MODEL_INPUT_COLUMNS = [
    c
    for c in FEATURE_COLUMNS
    if c not in ("pub_title", "journal_title", "publisher_name", "category", "num_countries_involved")
]
MODEL_INPUT_COLUMNS[MODEL_INPUT_COLUMNS.index("publication_date")] = "date"


def own_fields(pubs: DataFrame) -> DataFrame:
    """The features that a publication has by itself, and its raw ``date``."""
    return pubs.select(
        "id",
        F.col("title.preferred").alias("pub_title"),
        F.col("journal.title").alias("journal_title"),
        F.col("publisher.name").alias("publisher_name"),
        F.col("category_hra.values").alias("category"),
        C.zero_to_null("funder_countries").alias("num_countries_involved"),
        C.size_or_zero("research_orgs").alias("num_research_orgs"),
        C.size_or_zero("patent_ids").alias("num_patents"),
        F.coalesce("citations_count", F.lit(0).cast("long")).alias("num_times_cited"),
        C.size_or_zero("researcher_ids").alias("num_researchers"),
        F.col("metrics.recent_citations").alias("recent_citations"),
        F.coalesce(C.concept_relevance("concepts"), F.lit(0.0)).alias("ML_relevance"),
        F.col("type").alias("publication_type"),
        C.partial_date("date").alias("publication_date"),
        "date",
        C.size_or_zero("clinical_trial_ids").alias("num_clinical_trials"),
    )


def _feature_frame(
    pubs: DataFrame,
    grants: DataFrame,
    patents: DataFrame,
    organisations: DataFrame,
    strict: bool = False,
    own: DataFrame | None = None,
) -> DataFrame:
    """All feature columns plus the raw ``date``, one row per publication.

    ``own`` is the result of :func:`own_fields`, if the caller has it from before
    repeated publications were removed.
    """
    own = own_fields(pubs) if own is None else own
    grant_features = P.grant_rollup(pubs, grants)
    patent_features = (
        P.patent_link_counts(patents)
        .filter(F.col("publication_id").isNotNull())
        .select(F.col("publication_id").alias("id"), "num_active_patents", "num_pending_patents")
    )
    org_features = P.organisation_mix(pubs, organisations)
    # Every publication has exactly one journal-history row (journal-less ones
    # form a group of their own), so its score comes with that row: the
    # history's totals and the rows they are attached to then read the same
    # columns and share one shuffle of the publications.
    journal_features = P.journal_impact(pubs, with_score=True).select(
        "id",
        F.col("score").alias("alt_score"),
        F.col("num_publications").alias("num_prev_pubs_by_journal"),
        F.col("total_score").alias("total_journal_altmetric"),
        "journal_impact_score",
    )
    author_features = P.author_totals(pubs).drop("num_distinct_researchers")
    out = own
    for features in (grant_features, patent_features, org_features, journal_features, author_features):
        out = out.join(features, "id", "left")
    # The ratios divide by num_researchers, the size of researcher_ids already in the row.
    return out.select("*", *P.per_author_ratios("num_researchers", strict))


def publication_features(
    pubs: DataFrame,
    grants: DataFrame,
    patents: DataFrame,
    organisations: DataFrame,
    strict: bool = False,
    own: DataFrame | None = None,
) -> DataFrame:
    """One feature row per publication, in the published column order."""
    return _feature_frame(pubs, grants, patents, organisations, strict, own).select(*FEATURE_COLUMNS)


def regression_features(
    pubs: DataFrame,
    grants: DataFrame,
    patents: DataFrame,
    organisations: DataFrame,
    strict: bool = False,
    own: DataFrame | None = None,
) -> DataFrame:
    """Model input: features of scored publications, with the raw date string.

    The score filter applies after the features are computed, so unscored
    publications still count in the journal history of later rows.
    """
    return (
        _feature_frame(pubs, grants, patents, organisations, strict, own)
        .filter(F.col("alt_score").isNotNull())
        .select(*MODEL_INPUT_COLUMNS)
    )


def feature_tables(
    pubs: DataFrame, grants: DataFrame, patents: DataFrame, organisations: DataFrame, location: str, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """:func:`publication_features` and :func:`regression_features` from features that are computed once and written to ``location``."""
    frame = write_table(_feature_frame(pubs, grants, patents, organisations, strict), location)
    return frame.select(*FEATURE_COLUMNS), frame.filter(F.col("alt_score").isNotNull()).select(*MODEL_INPUT_COLUMNS)


def missing_links_as_zero(model_input: DataFrame) -> DataFrame:
    """The model input with 0 for the features of publications without grants, patents or matched organisations.

    The years and the amount of a publication's grants are 0 only where it has
    none; where its grants do not state them they stay unknown.
    """
    no_grants = F.col("num_associated_grants").isNull()
    zero = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("num_active_patents", "num_pending_patents", *ORG_COLUMNS)}
    zero |= {c: F.when(no_grants, 0).otherwise(F.col(c)) for c in ("num_associated_grants", "years_active", "total_grant_amount")}
    return model_input.select(*[zero[c].alias(c) if c in zero else F.col(c) for c in model_input.columns])


def model_feature_names(model_input: DataFrame, label: str = "alt_score") -> list[str]:
    """Every numeric column of the model input except ``id`` and the label, in column order."""
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    return [
        f.name
        for f in model_input.schema.fields
        if f.name not in ("id", label) and isinstance(f.dataType, numeric)
    ]
