"""Data-quality views: repeated deliveries, dangling links, date forms, link agreement.

Every check is a distributed aggregate or join; nothing is collected per
group. Link checks explode the referencing arrays and match them against
the target ids with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impactlens.functions import columns as C
from impactlens.functions import rules
from impactlens.operators.patents import patent_attributes
from impactlens.sources.reader import Corpus


def repeated_publications(raw_pubs: DataFrame) -> DataFrame:
    """Publication ids delivered more than once, their copy count and whether the copies are identical.

    Only the ids seen twice are compared in full: a narrow count on ``id``
    finds them, and a semi-join brings back just their rows.
    """
    repeated = raw_pubs.groupBy("id").agg(F.count(F.lit(1)).alias("n_copies")).filter(F.col("n_copies") >= 2)
    copies = raw_pubs.join(repeated.select("id"), "id", "left_semi")
    whole_row = F.struct(*[F.col(f"`{c}`") for c in raw_pubs.columns])
    variants = copies.groupBy("id").agg(F.count_distinct(whole_row).alias("_variants"))
    return repeated.join(variants, "id").select(
        "id", "n_copies", (F.col("_variants") == 1).alias("identical")
    )


#: Each kind of link: the table and column that hold the ids, and the table they refer to.
LINKS = {
    "publication_grant": ("publications", "supporting_grant_ids", "grants"),
    "publication_org": ("publications", "research_orgs", "organisations"),
    "publication_patent": ("publications", "patent_ids", "patents"),
    "patent_publication": ("patents", "publication_ids", "publications"),
    "patent_funder": ("patents", "funder_orgs", "organisations"),
    "dataset_publication": ("datasets", "associated_publication_id", "publications"),
    "dataset_grant": ("datasets", "associated_grant_ids", "grants"),
    "grant_funder": ("grants", "funder_org_id", "organisations"),
}


def _tagged(kind: str, target: str) -> Callable[[Column], Column]:
    return lambda ref: F.struct(F.lit(kind).alias("link_type"), F.lit(target).alias("target"), ref.alias("ref"))


def _links_from(df: DataFrame, source: str) -> DataFrame:
    """All links that the rows of one table hold, from a single pass over it."""
    kinds = []
    for kind, (table, column, target) in LINKS.items():
        if table == source:
            refs = F.col(column) if isinstance(df.schema[column].dataType, T.ArrayType) else F.array(column)
            known = F.filter(F.coalesce(refs, F.array().cast("array<string>")), lambda ref: ref.isNotNull())
            kinds.append(F.transform(known, _tagged(kind, target)))
    return df.select(F.col("id").alias("source_id"), F.inline(F.concat(*kinds)))


def dangling_links(corpus: Corpus) -> DataFrame:
    """Per link type: referenced ids, those matching no target row, and source rows affected.

    The links of all tables meet the ids of all tables in one join.
    """
    links = reduce(DataFrame.unionByName, [_links_from(getattr(corpus, s), s) for s in sorted({s for s, _, _ in LINKS.values()})])
    ids = reduce(
        DataFrame.unionByName,
        [corpus.table(t).select(F.lit(t).alias("target"), F.col("id").alias("ref")) for t in sorted({t for _, _, t in LINKS.values()})],
    ).distinct()
    dangling = F.col("_hit").isNull()
    counted = (
        links.join(ids.withColumn("_hit", F.lit(True)), ["target", "ref"], "left")
        .groupBy("link_type")
        .agg(
            F.count(F.lit(1)).alias("n_links"),
            F.count_if(dangling).cast("long").alias("n_dangling"),
            F.count_distinct(F.when(dangling, F.col("source_id"))).alias("n_sources_affected"),
        )
    )
    named = corpus.spark.createDataFrame([(kind,) for kind in LINKS], "link_type string")
    return named.join(counted, "link_type", "left").fillna(0)


def date_quality(corpus: Corpus) -> DataFrame:
    """Per date column: full dates, months, years, NULLs and malformed values (padding included)."""
    columns = [
        ("publications.date", corpus.publications, "date"),
        ("patents.granted_date", corpus.patents, "granted_date"),
        ("patents.expiration_date", corpus.patents, "expiration_date"),
        ("datasets.date", corpus.datasets, "date"),
    ]
    values = None
    for name, df, col in columns:
        part = df.select(F.lit(name).alias("date_column"), C.date_form(col).alias("form"))
        values = part if values is None else values.unionByName(part)
    forms = ("day", "month", "year", "null", "malformed")
    counted = values.groupBy("date_column").agg(
        *[F.count_if(F.col("form") == form).cast("long").alias(f"n_{form}") for form in forms]
    )
    named = corpus.spark.createDataFrame([(name,) for name, _, _ in columns], "date_column string")
    return named.join(counted, "date_column", "left").fillna(0)


def patent_link_disagreements(pubs: DataFrame, patents: DataFrame) -> DataFrame:
    """Publications whose own patent list differs from the set of patents naming them."""
    own = pubs.select(
        F.col("id").alias("publication_id"),
        F.explode(F.array_distinct(F.filter("patent_ids", lambda p: p.isNotNull()))).alias("patent_id"),
    ).withColumn("_own", F.lit(True))
    cited = (
        patents.select(
            F.col("id").alias("patent_id"),
            F.explode(F.array_distinct(F.filter("publication_ids", lambda p: p.isNotNull()))).alias("publication_id"),
        )
        .join(pubs.select(F.col("id").alias("publication_id")), "publication_id", "left_semi")
        .withColumn("_cited", F.lit(True))
    )
    known = patents.select(F.col("id").alias("patent_id"), F.lit(True).alias("_exists"))
    pairs = own.join(cited, ["publication_id", "patent_id"], "full").join(known, "patent_id", "left")
    is_own = F.col("_own").isNotNull()
    is_cited = F.col("_cited").isNotNull()
    counts = pairs.groupBy("publication_id").agg(
        F.count_if(is_own).cast("long").alias("n_own"),
        F.count_if(is_cited).cast("long").alias("n_cited"),
        F.count_if(is_own & is_cited).cast("long").alias("n_common"),
        F.count_if(is_own & F.col("_exists").isNull()).cast("long").alias("n_own_missing"),
    )
    differ = (F.col("n_own") != F.col("n_common")) | (F.col("n_cited") != F.col("n_common"))
    return counts.filter(differ).select(
        F.col("publication_id").alias("id"), "n_own", "n_cited", "n_common", "n_own_missing"
    )


def ml_activity_by_year(corpus: Corpus, vocabulary: Sequence[str] = rules.ML_VOCABULARY) -> DataFrame:
    """Per year: ML publications, ML patents granted and ML datasets, side by side."""
    pubs = corpus.publications.filter(C.has_vocabulary_concept("concepts", vocabulary)).select(
        F.year(C.partial_date("date")).alias("year"), F.lit(1).alias("p"), F.lit(0).alias("t"), F.lit(0).alias("d")
    )
    pats = patent_attributes(corpus.patents, vocabulary=vocabulary).filter("contains_ML").select(
        F.year("granted").alias("year"), F.lit(0).alias("p"), F.lit(1).alias("t"), F.lit(0).alias("d")
    )
    sets = corpus.datasets.filter(C.has_vocabulary_concept("concepts", vocabulary)).select(
        F.year(C.lenient_date("date")).alias("year"), F.lit(0).alias("p"), F.lit(0).alias("t"), F.lit(1).alias("d")
    )
    return (
        pubs.unionByName(pats)
        .unionByName(sets)
        .filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.sum("p").cast("long").alias("n_ml_publications"),
            F.sum("t").cast("long").alias("n_ml_patents"),
            F.sum("d").cast("long").alias("n_ml_datasets"),
        )
    )
