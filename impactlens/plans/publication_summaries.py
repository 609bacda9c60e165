"""Summaries of the publication corpus: journals, researchers, categories, links.

All take deduplicated publications. Group-bys use partial (map-side)
aggregation, so a hot journal or researcher costs one partial row per task
rather than all its rows in one task. Top-1 per group uses ``row_number``
with a filter, which Spark turns into a group limit applied before the
shuffle as well as after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from impactlens.functions import columns as C
from impactlens.functions.windows import rows_before, value_cells
from impactlens.functions import rules
from impactlens.session import checkpoint_root


def _score() -> F.Column:
    return F.col("altmetrics.score")


def _citations_or_zero() -> F.Column:
    return F.coalesce(F.col("citations_count"), F.lit(0).cast("long"))


def journal_leaderboard(pubs: DataFrame) -> DataFrame:
    """Per journal id: most frequent title, volume, scored volume, score totals and citations."""
    return pubs.groupBy(F.col("journal.id").alias("journal_id")).agg(
        F.mode(F.col("journal.title"), deterministic=True).alias("journal_title"),
        F.count(F.lit(1)).alias("n_publications"),
        F.count(_score()).alias("n_scored"),
        F.sum(_score()).cast("long").alias("total_score"),
        F.avg(_score()).alias("mean_score"),
        F.sum(_citations_or_zero()).cast("long").alias("total_citations"),
    )


def journal_targets_by_area(pubs: DataFrame) -> DataFrame:
    """Per (health research area, journal): publications there and anywhere, impact score and ``area_rank`` by it.

    Journals with equal scores share a rank, and those without a scored
    publication share the last one. The ranks come from counts of journals
    per score, so an area with very many journals is never sorted in one task.
    """
    journals = (
        journal_leaderboard(pubs.filter(F.col("journal.id").isNotNull()))
        .select("journal_id", "journal_title", "n_publications", C.divide("total_score", "n_publications").alias("journal_impact_score"))
    )
    areas = pubs.filter(F.col("journal.id").isNotNull()).select(
        F.col("journal.id").alias("journal_id"),
        F.explode(F.array_distinct(F.transform("category_hra.values", lambda x: F.coalesce(x, F.lit(rules.UNSPECIFIED_CATEGORY))))).alias("category"),
    )
    targets = areas.groupBy("category", "journal_id").agg(F.count(F.lit(1)).alias("n_in_area")).join(journals, "journal_id")
    per_score = targets.groupBy("category", F.col("journal_impact_score").alias("score")).agg(F.count(F.lit(1)).alias("n_journals"))
    per_score = per_score.withColumn("cell", value_cells(journals, "journal_impact_score", of="score"))
    ranked = rows_before(per_score, ["category"], "cell", [F.desc_nulls_last("score")], "higher", weight="n_journals")
    ranks = ranked.select(F.col("category").alias("_area"), "score", (F.col("higher") + 1).alias("area_rank"))
    return targets.join(ranks, (F.col("category") == F.col("_area")) & F.col("journal_impact_score").eqNullSafe(F.col("score"))).select(
        "category", "journal_id", "journal_title", "n_in_area", "n_publications", "journal_impact_score", "area_rank"
    )


def journal_impact_adjusted(pubs: DataFrame) -> DataFrame:
    """Per journal: publications, impact score, and the attention to expect of it once chance is allowed for.

    Attention is taken as ln(1 + score), without a score as 0. A journal's
    mean is drawn towards the mean of all publications, the more so the fewer
    publications it has and the less journals differ beyond chance (one-way
    random effects, variances estimated by moments). NULL where the variances
    can't be estimated: with a single journal, or one publication each.
    """
    attention = F.log1p(F.greatest(F.coalesce(_score(), F.lit(0)), F.lit(0)))
    checkpoint_root(pubs.sparkSession)
    journals = (
        pubs.filter(F.col("journal.id").isNotNull())
        .groupBy(F.col("journal.id").alias("journal_id"))
        .agg(
            F.count(F.lit(1)).alias("n_publications"),
            C.divide(F.sum(_score()), F.count(F.lit(1))).alias("journal_impact_score"),
            F.avg(attention).alias("_mean"),
            F.var_pop(attention).alias("_variance"),
        )
        .checkpoint()
    )
    n = F.col("n_publications").cast("double")
    total = journals.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(n).alias("n"),
        F.sum(n * n).alias("squares"),
        F.sum(n * F.col("_mean")).alias("attention"),
        F.sum(n * F.col("_variance")).alias("within"),
    ).first()
    if total["k"] < 2 or total["n"] == total["k"]:
        adjusted = F.lit(None).cast("double")
    else:
        mean = total["attention"] / total["n"]
        spread = journals.agg(F.sum(n * (F.col("_mean") - mean) ** 2)).first()[0]
        within = total["within"] / (total["n"] - total["k"])
        typical_size = (total["n"] - total["squares"] / total["n"]) / (total["k"] - 1)
        between = max(spread / (total["k"] - 1) - within, 0.0) / typical_size
        weight = between / (between + within / n) if between else F.lit(0.0)
        adjusted = F.expm1(mean + (F.col("_mean") - mean) * weight)
    return journals.select("journal_id", "n_publications", "journal_impact_score", adjusted.alias("adjusted_impact"))


def journal_yearly_impact(pubs: DataFrame) -> DataFrame:
    """Per (journal, publication year): volume, score, and the journal's running totals to that year.

    The window runs over one row per journal and year, so its size is set
    by the calendar; undated rows (year NULL) count towards every year.
    """
    per_year = pubs.groupBy(
        F.col("journal.id").alias("journal_id"),
        F.year(C.partial_date("date")).alias("year"),
    ).agg(
        F.count(F.lit(1)).alias("n_publications"),
        F.sum(_score()).cast("long").alias("total_score"),
    )
    upto = (
        Window.partitionBy("journal_id")
        .orderBy(F.col("year").asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cum_pubs = F.sum("n_publications").over(upto).cast("long")
    cum_score = F.sum("total_score").over(upto).cast("long")
    return per_year.select(
        "journal_id",
        "year",
        "n_publications",
        "total_score",
        cum_pubs.alias("cum_publications"),
        cum_score.alias("cum_score"),
        C.divide(cum_score, cum_pubs).alias("cum_impact"),
    )


def _distinct_researchers() -> F.Column:
    return F.array_distinct(F.filter(F.col("authors.researcher_id"), lambda r: r.isNotNull()))


def researcher_profiles(pubs: DataFrame) -> DataFrame:
    """Per researcher: publications, scored ones, score total, first and last dates, journals."""
    entries = pubs.select(
        F.explode(_distinct_researchers()).alias("researcher_id"),
        _score().alias("score"),
        C.partial_date("date").alias("day"),
        F.col("journal.id").alias("journal_id"),
    )
    return entries.groupBy("researcher_id").agg(
        F.count(F.lit(1)).alias("n_publications"),
        F.count("score").alias("n_scored"),
        F.sum("score").cast("long").alias("total_score"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count_distinct("journal_id").alias("n_journals"),
    )


def _top_one(rows: DataFrame, key: str) -> DataFrame:
    """The highest-scored row per ``key``; ties go to the lowest ``id``."""
    best = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col("id").asc())
    return rows.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") == 1).drop("_rank")


def top_publication_per_journal(pubs: DataFrame) -> DataFrame:
    """Per journal id with a scored publication: the top-scored one and how many are scored."""
    scored = pubs.filter(_score().isNotNull()).select(
        F.col("journal.id").alias("journal_id"), "id", _score().alias("score")
    )
    counts = scored.groupBy("journal_id").agg(F.count(F.lit(1)).alias("n_scored"))
    top = _top_one(scored, "journal_id")
    return top.join(counts, top["journal_id"].eqNullSafe(counts["journal_id"])).select(
        top["journal_id"], "id", "score", "n_scored"
    )


def top_publication_per_researcher(pubs: DataFrame) -> DataFrame:
    """Per researcher with a scored publication: the top-scored one."""
    pairs = pubs.filter(_score().isNotNull()).select(
        F.explode(_distinct_researchers()).alias("researcher_id"), "id", _score().alias("score")
    )
    return _top_one(pairs, "researcher_id").select("researcher_id", "id", "score")


def category_impact(pubs: DataFrame) -> DataFrame:
    """Per health research area: publication pairs, scored ones, mean score and mean citations."""
    pairs = pubs.select(
        F.explode("category_hra.values").alias("category"),
        _score().alias("score"),
        _citations_or_zero().alias("citations"),
    ).withColumn("category", F.coalesce("category", F.lit(rules.UNSPECIFIED_CATEGORY)))
    return pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_publications"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("mean_score"),
        F.avg("citations").alias("mean_citations"),
    )


def publication_type_summary(pubs: DataFrame) -> DataFrame:
    """Per publication type: volume, scored volume, score mean and maximum, mean citations and researchers."""
    return pubs.groupBy(F.col("type").alias("publication_type")).agg(
        F.count(F.lit(1)).alias("n_publications"),
        F.count(_score()).alias("n_scored"),
        F.avg(_score()).alias("mean_score"),
        F.max(_score()).alias("max_score"),
        F.avg(_citations_or_zero()).alias("mean_citations"),
        F.avg(C.size_or_zero("researcher_ids")).alias("mean_researchers"),
    )


def ml_share_by_year(pubs: DataFrame, vocabulary: Sequence[str] = rules.ML_VOCABULARY) -> DataFrame:
    """Per publication year: publications, those with ML concepts, their share and mean ML relevance."""
    has_ml = C.has_vocabulary_concept("concepts", vocabulary)
    rel = C.concept_relevance("concepts", vocabulary)
    return pubs.groupBy(F.year(C.partial_date("date")).alias("year")).agg(
        F.count(F.lit(1)).alias("n_publications"),
        F.count_if(has_ml).cast("long").alias("n_ml"),
        (F.count_if(has_ml) / F.count(F.lit(1))).alias("ml_share"),
        F.avg(F.when(has_ml, rel)).alias("mean_ml_relevance"),
    )


def concept_frequency(pubs: DataFrame, vocabulary: Sequence[str] = rules.ML_VOCABULARY) -> DataFrame:
    """Per concept term (exact text): occurrences, publications, mean relevance, whether it is an ML term.

    A publication is one row, so it counts for a concept where its list names that first.
    """
    listed = pubs.select("id", F.col("concepts.concept").alias("names"), F.posexplode("concepts").alias("at", "of"))
    first = F.col("id").isNotNull() & (F.array_position("names", F.col("of.concept")) == F.col("at") + 1)
    occurrences = listed.select("of.concept", "of.relevance", first.alias("first")).filter(F.col("concept").isNotNull())
    return occurrences.groupBy(
        "concept", F.col("concept").isin(list(vocabulary)).alias("in_vocabulary")
    ).agg(
        F.count(F.lit(1)).alias("n_occurrences"),
        F.count_if("first").alias("n_publications"),
        F.avg("relevance").alias("mean_relevance"),
    ).select("concept", "n_occurrences", "n_publications", "mean_relevance", "in_vocabulary")


def grant_publication_counts(pubs: DataFrame, grants: DataFrame) -> DataFrame:
    """Per grant (all of them): distinct supported publications, scored ones, their score total, funding."""
    links = pubs.select(
        F.explode(F.array_distinct("supporting_grant_ids")).alias("grant_id"), _score().alias("score")
    )
    per_grant = links.groupBy("grant_id").agg(
        F.count(F.lit(1)).alias("n_publications"),
        F.count("score").alias("n_scored"),
        F.sum("score").cast("long").alias("total_score"),
    )
    return (
        grants.select(F.col("id").alias("grant_id"), "funding_eur")
        .join(per_grant, "grant_id", "left")
        .select(
            "grant_id",
            F.coalesce("n_publications", F.lit(0).cast("long")).alias("n_publications"),
            F.coalesce("n_scored", F.lit(0).cast("long")).alias("n_scored"),
            "total_score",
            "funding_eur",
        )
    )


def organisation_publication_counts(pubs: DataFrame, organisations: DataFrame) -> DataFrame:
    """Per organisation (all of them): distinct publications, scored ones, score and citation totals."""
    links = pubs.select(
        F.explode(F.array_distinct("research_orgs")).alias("org_id"),
        _score().alias("score"),
        _citations_or_zero().alias("citations"),
    )
    per_org = links.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("n_publications"),
        F.count("score").alias("n_scored"),
        F.sum("score").cast("long").alias("total_score"),
        F.sum("citations").cast("long").alias("total_citations"),
    )
    zero = F.lit(0).cast("long")
    return (
        organisations.select(F.col("id").alias("org_id"), "name", "country_code")
        .join(per_org, "org_id", "left")
        .select(
            "org_id",
            "name",
            "country_code",
            F.coalesce("n_publications", zero).alias("n_publications"),
            F.coalesce("n_scored", zero).alias("n_scored"),
            "total_score",
            F.coalesce("total_citations", zero).alias("total_citations"),
        )
    )


def funder_country_counts(pubs: DataFrame) -> DataFrame:
    """Per funder country: publications funded, internationally funded ones, mean score."""
    countries = F.array_distinct(F.filter("funder_countries", lambda c: c.isNotNull()))
    pairs = pubs.select(
        F.explode(countries).alias("country"),
        F.size(countries).alias("_n_countries"),
        _score().alias("score"),
    )
    return pairs.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_publications"),
        F.count_if(F.col("_n_countries") >= 2).cast("long").alias("n_international"),
        F.avg("score").alias("mean_score"),
    )


def score_quantiles_by_type(pubs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate score quartiles and 90th percentile per publication type."""
    probs = [0.25, 0.5, 0.75, 0.9]
    return (
        pubs.filter(_score().isNotNull())
        .groupBy(F.col("type").alias("publication_type"))
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(_score(), probs, accuracy).alias("_q"))
        .select(
            "publication_type",
            "n",
            *[F.col("_q")[i].cast("long").alias(f"q{round(p * 100)}") for i, p in enumerate(probs)],
        )
    )


def grant_funding_by_year(grants: DataFrame) -> DataFrame:
    """Per calendar year: grants active in it, their summed funding, and unfunded ones."""
    years = F.array_distinct(F.filter("active_years", lambda y: y.isNotNull()))
    pairs = grants.select(F.explode(years).alias("year"), "funding_eur")
    return pairs.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_grants"),
        F.sum("funding_eur").alias("total_funding"),
        F.count_if(F.col("funding_eur").isNull() | (F.col("funding_eur") == 0)).cast("long").alias("n_unfunded"),
    )


def funder_portfolio(
    grants: DataFrame, organisations: DataFrame, pubs: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Per funding organisation named by grants: its grants, funding, and supported publications and datasets."""
    funded = grants.filter(F.col("funder_org_id").isNotNull())
    per_funder = funded.groupBy("funder_org_id").agg(
        F.count(F.lit(1)).alias("n_grants"),
        F.sum("funding_eur").alias("total_funding"),
    )
    grant_funder = funded.select(F.col("id").alias("grant_id"), "funder_org_id")

    def supported(links: DataFrame, name: str) -> DataFrame:
        return (
            links.join(grant_funder, "grant_id")
            .select("funder_org_id", "source_id")
            .distinct()
            .groupBy("funder_org_id")
            .agg(F.count(F.lit(1)).alias(name))
        )

    pub_links = pubs.select(F.col("id").alias("source_id"), F.explode("supporting_grant_ids").alias("grant_id"))
    ds_links = datasets.select(F.col("id").alias("source_id"), F.explode("associated_grant_ids").alias("grant_id"))
    names = organisations.select(F.col("id").alias("funder_org_id"), "name")
    zero = F.lit(0).cast("long")
    return (
        per_funder.join(names, "funder_org_id", "left")
        .join(supported(pub_links, "n_publications"), "funder_org_id", "left")
        .join(supported(ds_links, "n_datasets"), "funder_org_id", "left")
        .select(
            "funder_org_id",
            "name",
            "n_grants",
            "total_funding",
            F.coalesce("n_publications", zero).alias("n_publications"),
            F.coalesce("n_datasets", zero).alias("n_datasets"),
        )
    )
