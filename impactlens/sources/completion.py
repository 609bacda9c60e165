"""Filling gaps in the publications' lists with what the other tables know."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.sources.reader import drop_repeats

COMPLETED_LISTS = ["researcher_ids", "patent_ids", "research_org_countries", "funder_countries"]


def complete_publications(pubs: DataFrame, grants: DataFrame, patents: DataFrame, organisations: DataFrame) -> DataFrame:
    """``pubs``, repeated rows once, with four lists completed and ``gaps_filled``: how many held nothing before and do now.

    Researchers come from the author list, patents from those that name the
    publication, countries from its organisations and from the funders of its
    grants. Each value stands once, in ascending order, without NULLs; a list is
    empty if nothing is known. All other columns are as they were, and
    completing the result again changes no list.

    Whole publications are shuffled once and never sorted: repeated ones are found
    by their ids alone, and what is known of each is looked up in a hash table.
    """
    countries = organisations.select(F.col("id").alias("org"), F.col("country_code").alias("value")).where("value is not null")
    by_org = pubs.select("id", F.explode("research_orgs").alias("org")).join(countries, "org")
    funded = grants.select(F.col("id").alias("grant"), F.col("funder_org_id").alias("org")).join(countries, "org")
    by_grant = pubs.select("id", F.explode("supporting_grant_ids").alias("grant")).join(funded, "grant")
    by_patent = patents.select(F.explode("publication_ids").alias("id"), F.col("id").alias("value")).where("id is not null")
    known = {"patent_ids": by_patent, "research_org_countries": by_org, "funder_countries": by_grant}
    facts = reduce(DataFrame.unionByName, [rows.select("id", F.lit(name).alias("list"), "value") for name, rows in known.items()])
    # One shuffle by id for the facts of all lists.
    found = facts.groupBy("id").agg(*[F.collect_set(F.when(F.col("list") == name, F.col("value"))).alias(f"_{name}") for name in known])
    joined = drop_repeats(pubs).join(found.hint("shuffle_hash"), "id", "left").withColumn("_researcher_ids", F.col("authors.researcher_id"))

    def values(column: str) -> F.Column:
        return F.array_compact(F.coalesce(column, F.array().cast("array<string>")))

    completed = {name: F.array_sort(F.array_distinct(F.concat(values(name), values(f"_{name}")))) for name in COMPLETED_LISTS}
    filled = [((F.size(values(name)) == 0) & (F.size(completed[name]) > 0)).cast("long") for name in COMPLETED_LISTS]
    return joined.select(
        *[completed[c].alias(c) if c in completed else F.col(c) for c in pubs.columns if c != "gaps_filled"],
        reduce(lambda a, b: a + b, filled).alias("gaps_filled"),
    )
