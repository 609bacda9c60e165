"""Curated load: validate a delivery, quarantine bad rows, drop repeats, write clean tables.

Each table is read by its declared schema (a missing or incompatible
column fails the load before any task runs). Rows whose id is NULL or blank
go to a quarantine table with the table name and the reason; rows that
repeat an id already kept are dropped; kept rows are written with NULL
top-level arrays turned into empty arrays and every other value unchanged.
Outputs are replaced whole on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impactlens.sources.reader import Corpus, drop_repeats
from impactlens.sources.schemas import TABLE_NAMES, TABLE_SCHEMAS

LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("rows_duplicate", T.LongType()),
        T.StructField("rows_kept", T.LongType()),
    ]
)


def _rejection_reason() -> F.Column:
    return F.when(F.col("id").isNull(), F.lit("missing id")).when(
        F.trim(F.col("id")) == "", F.lit("blank id")
    )


def empty_arrays_for_nulls(df: DataFrame) -> DataFrame:
    """Replace NULL top-level arrays with empty arrays of the same type."""
    return df.select(
        *[
            F.coalesce(F.col(f"`{f.name}`"), F.array().cast(f.dataType)).alias(f.name)
            if isinstance(f.dataType, T.ArrayType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def curate_table(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, rejected rows with ``reason``) for one raw table."""
    reason = _rejection_reason()
    rejected = raw.filter(reason.isNotNull()).withColumn("reason", reason)
    kept = empty_arrays_for_nulls(drop_repeats(raw.filter(reason.isNull())))
    return kept, rejected


def corpus_load(
    spark: SparkSession,
    corpus: Corpus,
    output_dir: str,
    tables: Sequence[str] = TABLE_NAMES,
) -> DataFrame:
    """Curate ``tables`` of ``corpus`` into ``output_dir`` and report counts per table.

    Writes ``<output_dir>/curated/<table>`` and one quarantine table
    ``<output_dir>/quarantine`` (table name, reason, the row as JSON).
    """
    base = output_dir.rstrip("/")
    counts: dict[str, tuple[int, int]] = {}
    rejections: dict[str, int] = {}
    quarantined = None
    for name in tables:
        raw = corpus.table(name)
        kept, rejected = curate_table(raw)
        kept.write.mode("overwrite").parquet(f"{base}/curated/{name}")
        # Parquet answers both counts from its footers.
        counts[name] = raw.count(), spark.read.parquet(f"{base}/curated/{name}").count()
        record = rejected.select(
            F.lit(name).alias("table_name"),
            "reason",
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in TABLE_SCHEMAS[name].fieldNames()])).alias("record"),
        )
        quarantined = record if quarantined is None else quarantined.unionByName(record)
    if quarantined is not None:
        quarantined.write.mode("overwrite").parquet(f"{base}/quarantine")
        rejections = dict(spark.read.parquet(f"{base}/quarantine").groupBy("table_name").count().collect())
    report = [
        (name, n_read, n := rejections.get(name, 0), n_read - n - n_kept, n_kept) for name, (n_read, n_kept) in counts.items()
    ]
    return spark.createDataFrame(report, LOAD_REPORT_SCHEMA)
