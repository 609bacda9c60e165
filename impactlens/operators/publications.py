"""Per-publication operators.

All of them take publications with repeated deliveries already removed
(:attr:`impactlens.sources.Corpus.publications`), which is hash-partitioned
on ``id``. Operators that explode a publication's own arrays, look the
elements up in a size-checked broadcast table and regroup by ``id`` keep
that partitioning and add no shuffle. Running journal and author totals go
through :mod:`impactlens.functions.windows`, which keeps hot journals and
prolific researchers from landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.functions import columns as C
from impactlens.functions import rules
from impactlens.functions.windows import attach_running_totals


def ml_relevance_publications(pubs: DataFrame, vocabulary: Sequence[str] = rules.ML_VOCABULARY) -> DataFrame:
    """Publications with at least one vocabulary concept, and the mean relevance of those concepts."""
    return pubs.filter(C.has_vocabulary_concept("concepts", vocabulary)).select(
        "id", C.concept_relevance("concepts", vocabulary).alias("ML_relevance")
    )


def publication_dates(pubs: DataFrame) -> DataFrame:
    """Each publication's raw date string, its normalised date and the precision it resolved to."""
    return pubs.select(
        "id",
        F.col("date").alias("raw_date"),
        C.partial_date("date").alias("publication_date"),
        C.date_precision("date").alias("precision"),
    )


def grant_rollup(pubs: DataFrame, grants: DataFrame) -> DataFrame:
    """Per funded publication: matched grant links, longest activity list and summed funding.

    A grant listed twice links twice and each publication gets a grant's
    full amount; ids matching no grant are ignored.
    """
    links = pubs.select("id", F.explode("supporting_grant_ids").alias("grant_id"))
    lookup = grants.select(
        F.col("id").alias("grant_id"),
        C.array_length("active_years").alias("_years"),
        "funding_eur",
    )
    return (
        links.join(lookup, "grant_id")
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("num_associated_grants"),
            F.max("_years").alias("years_active"),
            F.sum("funding_eur").alias("total_grant_amount"),
        )
    )


def patent_link_counts(patents: DataFrame) -> DataFrame:
    """Per publication id named by patents: active, pending and all linking patents.

    Every element of a patent's ``publication_ids`` is a link; repeats count
    again and NULL elements form their own group.
    """
    links = patents.select(
        F.explode("publication_ids").alias("publication_id"),
        C.status_group("legal_status").alias("_status"),
    )
    return links.groupBy("publication_id").agg(
        F.count_if(F.col("_status") == "Active").cast("long").alias("num_active_patents"),
        F.count_if(F.col("_status") == "Pending").cast("long").alias("num_pending_patents"),
        F.count(F.lit(1)).alias("num_total_patents"),
    )


def _equals(value: str):
    return lambda x: x == value


def _type_column(t: str) -> str:
    return f"num_{t.lower()}_orgs"


def organisation_mix(
    pubs: DataFrame,
    organisations: DataFrame,
    types: Sequence[str] = rules.ORGANISATION_TYPES,
) -> DataFrame:
    """Per publication: its organisation-country count and matched organisations per type.

    Each matched organisation contributes one pair per element of its
    ``types``; only exact type names count. Publications whose matched
    organisations carry no types get no row.
    """
    links = pubs.select(
        "id",
        C.size_or_zero("research_org_countries").alias("_countries"),
        F.explode("research_orgs").alias("org_id"),
    )
    lookup = organisations.select(F.col("id").alias("org_id"), "types")
    per_link = links.join(lookup, "org_id").select(
        "id",
        "_countries",
        C.size_or_zero("types").alias("_pairs"),
        *[F.size(F.filter("types", _equals(t))).alias(_type_column(t)) for t in types],
    )
    return (
        per_link.groupBy("id")
        .agg(
            F.max("_countries").alias("num_org_countries"),
            F.sum("_pairs").alias("_pairs"),
            *[F.sum(_type_column(t)).cast("long").alias(_type_column(t)) for t in types],
        )
        .filter(F.col("_pairs") > 0)
        .drop("_pairs")
    )


def journal_impact(
    pubs: DataFrame, only: DataFrame | None = None, with_score: bool = False, earlier_only: bool = False
) -> DataFrame:
    """Per publication: its journal's running publication count, score total and their ratio.

    Counts run up to the publication's normalised date with same-date rows
    and all undated rows included; unscored publications count as
    publications but add nothing to the total. Publications without a
    journal id form one group. With ``only`` (a frame of ``id``), totals
    still run over every publication but are attached to those ids alone.
    With ``with_score`` each row also carries the publication's own
    ``score``; the totals and the rows they are attached to then read the
    same columns, so callers that need the score share one shuffle of the
    publications instead of joining a second projection on ``id``.
    With ``earlier_only`` the totals cover only publications dated strictly
    before, and undated publications have no row.
    """
    # Publications without an id cannot be told apart and are left out; stating
    # it here also gives the totals and the rows they attach to the same scan filter.
    rows = pubs.filter(F.col("id").isNotNull()).select(
        "id",
        F.col("journal.id").alias("journal_id"),
        C.partial_date("date").alias("_day"),
        F.col("altmetrics.score").alias("_score"),
    )
    targets = rows if only is None else rows.join(only, "id", "left_semi")
    with_totals = attach_running_totals(
        rows, ["journal_id"], "_day", "_score", "num_publications", "total_score", targets=targets, earlier_only=earlier_only
    )
    return with_totals.select(
        "id",
        "journal_id",
        "num_publications",
        "total_score",
        C.divide("total_score", "num_publications").alias("journal_impact_score"),
        *([F.col("_score").alias("score")] if with_score else []),
    )


def author_totals(pubs: DataFrame, earlier_only: bool = False) -> DataFrame:
    """Per scored publication with resolved authors: its authors' running output, summed.

    Each author entry (a researcher listed twice counts twice) gets the
    count and score sum of its researcher's scored entries up to the
    publication's date, same date included. Returns ``id``,
    ``num_distinct_researchers``, ``total_prev_pubs`` and
    ``total_prev_altmetrics``. The per-(researcher, date) totals and the
    entries they are attached to are built from the same columns, so both
    sides share one deduplicated scan of the publications. With
    ``earlier_only`` only output dated strictly before counts, and undated
    publications have no row.
    """
    # Publications without an id cannot be told apart and are left out; stating
    # it here also gives both sides below the same scan filter.
    entries = (
        pubs.filter(F.col("id").isNotNull() & F.col("altmetrics.score").isNotNull())
        .select(
            "id",
            C.partial_date("date").alias("_day"),
            F.col("altmetrics.score").alias("_score"),
            F.explode("authors.researcher_id").alias("researcher_id"),
        )
        .filter(F.col("researcher_id").isNotNull())
    )
    # One row per (publication, researcher) with its multiplicity; grouping on
    # id reuses the partitioning of the deduplicated publications.
    per_author = entries.groupBy("id", "researcher_id").agg(
        F.count(F.lit(1)).alias("_times"),
        F.first("_day").alias("_day"),
        F.first("_score").alias("_score"),
    )
    with_totals = attach_running_totals(
        per_author, ["researcher_id"], "_day", "_score", "_prev_pubs", "_prev_score", weight="_times", earlier_only=earlier_only
    )
    return with_totals.groupBy("id").agg(
        F.count(F.lit(1)).alias("num_distinct_researchers"),
        F.sum(F.col("_prev_pubs") * F.col("_times")).cast("long").alias("total_prev_pubs"),
        F.sum(F.col("_prev_score") * F.col("_times")).cast("long").alias("total_prev_altmetrics"),
    )


def per_author_ratios(resolved: str = "num_researchers", strict: bool = False) -> list[Column]:
    """The two per-author ratios of :func:`author_totals` over the size of ``researcher_ids``.

    ``resolved`` names the column holding that size; the ratios are NULL
    when it is 0 (or raise when ``strict``).
    """
    return [
        C.divide("total_prev_pubs", resolved, strict).alias("prev_pubs_per_auths"),
        C.divide("total_prev_altmetrics", resolved, strict).alias("prev_altmetrics_per_auths"),
    ]


def author_track_record(pubs: DataFrame, strict: bool = False) -> DataFrame:
    """Per scored publication with resolved authors: :func:`author_totals` and the per-author ratios.

    The ratios divide by the size of ``researcher_ids`` (NULL when that is
    0, or an error when ``strict``), read from a narrow (id, size) projection
    that joins on the shared id partitioning.
    """
    resolved = pubs.select("id", C.size_or_zero("researcher_ids").alias("_resolved"))
    return author_totals(pubs).join(resolved, "id").select(
        "id",
        "num_distinct_researchers",
        "total_prev_pubs",
        "total_prev_altmetrics",
        *per_author_ratios("_resolved", strict),
    )
