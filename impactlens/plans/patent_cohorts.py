"""Patent portfolio, in-force cohorts and the freedom-to-operate screen.

The portfolio is a pure projection and filter of the patents table (no
shuffle). Cohort totals aggregate it to at most ten subject types with
partial aggregation, so the only exchange carries a handful of rows per
task. The summaries group by small dimensions or by names, each with
map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from impactlens.functions import columns as C
from impactlens.functions import rules
from impactlens.operators.patents import patent_attributes


def _eligible(attrs: DataFrame) -> DataFrame:
    return attrs.filter(
        F.col("granted_date").isNotNull()
        & F.col("expiration_date").isNotNull()
        & F.col("type_code").isNotNull()
    )


def patent_portfolio(patents: DataFrame, years: Sequence[int] = rules.COHORT_YEARS) -> DataFrame:
    """One row per patent with both dates and a classification letter.

    Names are joined in array order, the expiry date is converted, ML content
    comes from the concept vocabulary, the office is grouped and ``active_Y``
    tells whether the patent is in force at the end of year Y.
    """
    attrs = patent_attributes(patents, years)
    return _eligible(attrs).select(
        "id",
        "legal_status",
        "title",
        C.join_names("inventor_names").alias("inventors"),
        C.join_names(F.col("current_assignee.name")).alias("current_assignees"),
        C.size_or_zero("funder_orgs").alias("num_funder_orgs"),
        "granted_date",
        F.col("expires").alias("expiration_date"),
        F.col("length_years").alias("patent_length_years"),
        "ML_score",
        "contains_ML",
        F.col("jurisdiction_group").alias("jurisdiction"),
        "patent_type",
        F.col("claims_amount").alias("num_patent_claims"),
        *[f"active_{y}" for y in years],
    )


def cohort_totals(portfolio: DataFrame, years: Sequence[int] = rules.COHORT_YEARS, by: str = "patent_type") -> DataFrame:
    """``total_Y``: patents in force at each year end, per group (NULL is a group)."""
    return portfolio.groupBy(by).agg(
        *[F.sum(f"active_{y}").cast("long").alias(f"total_{y}") for y in years]
    )


def retention_rates(totals: DataFrame, years: Sequence[int] = rules.COHORT_YEARS, strict: bool = False) -> DataFrame:
    """``retention_Y = 1 - (base - total_Y) / base`` with ``base`` the first year's total.

    Not clamped: patents granted after the first year join later totals, so
    a rate can exceed 1. NULL when the base is 0, or an error when ``strict``.
    """
    base = F.col(f"total_{years[0]}")
    return totals.withColumns(
        {
            f"retention_{y}": F.lit(1.0) - C.divide(base - F.col(f"total_{y}"), base, strict)
            for y in years
        }
    )


def patent_retention(patents: DataFrame, years: Sequence[int] = rules.COHORT_YEARS, strict: bool = False) -> DataFrame:
    """Per subject type: patents in force at each year end and their ratio to the first year."""
    return retention_rates(cohort_totals(patent_portfolio(patents, years), years), years, strict)


def patent_retention_by_office(
    patents: DataFrame, years: Sequence[int] = rules.COHORT_YEARS, strict: bool = False
) -> DataFrame:
    """Per office group: patents in force at each year end and their ratio to the first year.

    The same cohort view as :func:`patent_retention`, grouped by where the
    patents hold rather than by subject, to see how long protection lasts in
    each office a freedom-to-operate screen covers.
    """
    portfolio = patent_portfolio(patents, years)
    return retention_rates(cohort_totals(portfolio, years, by="jurisdiction"), years, strict)


def patent_survival(portfolio: DataFrame, years: Sequence[int] = rules.COHORT_YEARS) -> DataFrame:
    """Per (subject type, age): patents at risk of lapsing, those that lapse, and the share that survives the age.

    A patent in force at the end of one year is at risk in the next, at the
    age it reaches then. So patents join at the age they have in the first
    year observed, and later grants add to those at risk instead of raising
    the share, which is the product-limit estimate and never rises with age.
    """
    observed = F.array(
        *[
            F.struct(
                (F.col(f"active_{before}") == 1).alias("at_risk"),
                (F.lit(year) - F.year(C.lenient_date("granted_date"))).cast("long").alias("age"),
                (F.col(f"active_{year}") == 0).alias("lapses"),
            )
            for before, year in zip(years, years[1:])
        ]
    )
    per_age = (
        portfolio.select("patent_type", F.inline(F.filter(observed, lambda y: y["at_risk"])))
        .groupBy("patent_type", "age")
        .agg(F.count(F.lit(1)).alias("n_at_risk"), F.count_if("lapses").cast("long").alias("n_lapsed"))
    )
    upto = Window.partitionBy("patent_type").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_age.withColumn("survival", F.product(1 - F.col("n_lapsed") / F.col("n_at_risk")).over(upto))


def freedom_to_operate(
    portfolio: DataFrame,
    jurisdictions: Iterable[str] = rules.ALL_JURISDICTION_GROUPS,
    year: int | None = None,
) -> DataFrame:
    """Patents with ML content in the given office groups, optionally in force at ``year``'s end.

    ``Europe`` is the European Patent Office alone; national European
    offices fall in ``Other``.
    """
    cond = F.col("contains_ML") & F.col("jurisdiction").isin(list(jurisdictions))
    if year is not None:
        if f"active_{year}" not in portfolio.columns:
            raise ValueError(f"no in-force flag for {year}")
        cond = cond & (F.col(f"active_{year}") == 1)
    return portfolio.filter(cond).select(
        "id",
        "title",
        "legal_status",
        "jurisdiction",
        "patent_type",
        "ML_score",
        "current_assignees",
        "inventors",
        "granted_date",
        "expiration_date",
    )


def patent_office_summary(portfolio: DataFrame) -> DataFrame:
    """Per (office group, subject type): patents, ML patents, mean ML score and length, in force in 2023."""
    return portfolio.groupBy("jurisdiction", "patent_type").agg(
        F.count(F.lit(1)).alias("n_patents"),
        F.count_if("contains_ML").cast("long").alias("n_ml"),
        F.avg(F.when(F.col("contains_ML"), F.col("ML_score"))).alias("mean_ml_score"),
        F.avg("patent_length_years").alias("mean_length_years"),
        F.sum("active_2023").cast("long").alias("n_in_force_2023"),
    )


def patents_expiring_by_year(portfolio: DataFrame) -> DataFrame:
    """Per (expiry year, office group): lapsing patents, ML ones, and expiries before grant."""
    return portfolio.groupBy(
        F.year("expiration_date").alias("expiry_year"), "jurisdiction"
    ).agg(
        F.count(F.lit(1)).alias("n_expiring"),
        F.count_if("contains_ML").cast("long").alias("n_ml"),
        F.count_if(F.col("patent_length_years") < 0).cast("long").alias("n_expiry_before_grant"),
    )


def claims_quantiles_by_type(portfolio: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of claim counts per subject type (sketch per group, merged)."""
    return (
        portfolio.filter(F.col("num_patent_claims").isNotNull())
        .groupBy("patent_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("num_patent_claims", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        )
        .select(
            "patent_type",
            "n",
            F.col("_q")[0].cast("long").alias("q25"),
            F.col("_q")[1].cast("long").alias("q50"),
            F.col("_q")[2].cast("long").alias("q75"),
        )
    )


def patent_status_summary(patents: DataFrame) -> DataFrame:
    """Per (raw legal status, office group): status group, patents and total claims."""
    return patents.groupBy(
        "legal_status",
        C.jurisdiction_group("jurisdiction").alias("jurisdiction"),
        C.status_group("legal_status").alias("status_group"),
    ).agg(
        F.count(F.lit(1)).alias("n_patents"),
        F.sum("claims_amount").cast("long").alias("total_claims"),
    )


def patents_by_grant_year(patents: DataFrame) -> DataFrame:
    """Per (grant year, subject type), over all patents: granted, ML patents, mean claims."""
    attrs = patent_attributes(patents)
    return attrs.groupBy(F.year("granted").alias("grant_year"), "patent_type").agg(
        F.count(F.lit(1)).alias("n_patents"),
        F.count_if("contains_ML").cast("long").alias("n_ml"),
        F.avg("claims_amount").alias("mean_claims"),
    )


def assignee_patent_counts(patents: DataFrame) -> DataFrame:
    """Per assignee name: patents, ML patents, distinct offices and first grant date."""
    attrs = patent_attributes(patents)
    names = F.array_distinct(F.filter(F.col("current_assignee.name"), lambda n: n.isNotNull()))
    pairs = attrs.select(F.explode(names).alias("assignee"), "contains_ML", "jurisdiction", "granted")
    return pairs.groupBy("assignee").agg(
        F.count(F.lit(1)).alias("n_patents"),
        F.count_if("contains_ML").cast("long").alias("n_ml"),
        F.count_distinct("jurisdiction").alias("n_jurisdictions"),
        F.min("granted").alias("first_grant"),
    )


def inventor_patent_counts(patents: DataFrame) -> DataFrame:
    """Per inventor name: patents, ML patents and distinct assignees across them.

    Counted as two partial aggregations joined on the name, so no group is
    ever collected into a list.
    """
    attrs = patent_attributes(patents)
    inventors = F.array_distinct(F.filter("inventor_names", lambda n: n.isNotNull()))
    assignees = F.array_distinct(F.filter(F.col("current_assignee.name"), lambda n: n.isNotNull()))
    pairs = attrs.select("id", F.explode(inventors).alias("inventor"), "contains_ML", assignees.alias("_a"))
    counts = pairs.groupBy("inventor").agg(
        F.count(F.lit(1)).alias("n_patents"),
        F.count_if("contains_ML").cast("long").alias("n_ml"),
    )
    partners = (
        pairs.select("inventor", F.explode("_a").alias("assignee"))
        .distinct()
        .groupBy("inventor")
        .agg(F.count(F.lit(1)).alias("n_assignees"))
    )
    return counts.join(partners, "inventor", "left").select(
        "inventor", "n_patents", "n_ml", F.coalesce("n_assignees", F.lit(0)).cast("long").alias("n_assignees")
    )


def patent_publication_pairs(patents: DataFrame, publication_ids: DataFrame) -> DataFrame:
    """Every patent-to-publication link (repeats kept), its status group, and whether the publication exists.

    ``publication_ids`` holds one row per known publication id, column ``id``.
    """
    links = patents.select(
        F.col("id").alias("patent_id"),
        F.explode("publication_ids").alias("publication_id"),
        C.status_group("legal_status").alias("status_group"),
    ).filter(F.col("publication_id").isNotNull())
    known = publication_ids.select(F.col("id").alias("publication_id"), F.lit(True).alias("_found"))
    return links.join(known, "publication_id", "left").select(
        "patent_id",
        "publication_id",
        "status_group",
        F.coalesce("_found", F.lit(False)).alias("publication_found"),
    )


def funder_patent_counts(patents: DataFrame, organisations: DataFrame) -> DataFrame:
    """Per funding organisation: patents it funded, ML ones and those in force at the end of 2023."""
    attrs = patent_attributes(patents)
    eligible = (
        F.col("granted_date").isNotNull() & F.col("expiration_date").isNotNull() & F.col("type_code").isNotNull()
    )
    pairs = attrs.select(
        F.explode(F.array_distinct(F.filter("funder_orgs", lambda o: o.isNotNull()))).alias("org_id"),
        "contains_ML",
        F.when(eligible, F.col("active_2023")).otherwise(0).alias("_active"),
    )
    counts = pairs.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("n_patents"),
        F.count_if("contains_ML").cast("long").alias("n_ml"),
        F.sum("_active").cast("long").alias("n_active_2023"),
    )
    orgs = organisations.select(F.col("id").alias("org_id"), "name")
    return counts.join(orgs, "org_id").select("org_id", "name", "n_patents", "n_ml", "n_active_2023")
