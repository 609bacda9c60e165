"""Running totals of journals and authors, kept current as publications arrive.

Each delivery is reduced to what it adds per journal or author and date. Only
the histories it names are then brought up to date, from their stored totals,
so neither the publications seen before nor other histories are read again.
Every delivery stores its histories whole in a folder of its own, and the
latest one counts. A delivery that broke off is repeated under the same
number and replaces what it left behind.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from impactlens.functions import columns as C
from impactlens.session import write_table
from impactlens.sources.schemas import TABLE_SCHEMAS

_TOTALS = "history string, entity_id string, date date, n_entries long, score long, total_entries long, total_score long"


def history_entries(pubs: DataFrame) -> DataFrame:
    """What publications add per (history, entity, date): ``n_entries`` and the sum of their scores.

    Every publication is an entry of its journal, or of the NULL journal. A
    scored one is also an entry of each resolved author, once per mention.
    """
    entry = "array<struct<history: string, entity_id: string>>"
    journal = F.array(F.struct(F.lit("journal"), F.col("journal.id"))).cast(entry)
    resolved = F.filter("authors.researcher_id", lambda a: a.isNotNull() & F.col("altmetrics.score").isNotNull())
    authors = F.transform(resolved, lambda a: F.struct(F.lit("author"), a)).cast(entry)
    entries = pubs.select(
        C.partial_date("date").alias("date"),
        F.col("altmetrics.score").alias("score"),
        F.inline(F.concat(journal, F.coalesce(authors, F.array().cast(entry)))),
    )
    return entries.groupBy("history", "entity_id", "date").agg(
        F.count(F.lit(1)).alias("n_entries"), F.sum("score").alias("score")
    )


def _same_history(one: str, other: str) -> Column:
    return (F.col(f"{one}.history") == F.col(f"{other}.history")) & F.col(f"{one}.entity_id").eqNullSafe(F.col(f"{other}.entity_id"))


def stored_totals(spark: SparkSession, location: str, before: int | None = None) -> DataFrame:
    """The current totals of every history at ``location``, or those ``before`` the delivery of that number.

    One row per history, entity and date with an entry: entries and scores of
    that date, and of it and all dates before; undated entries come first.
    """
    try:
        stored = spark.read.schema(f"{_TOTALS}, delivery long").parquet(f"{location}/totals")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _TOTALS)
    if before is not None:
        stored = stored.where(F.col("delivery") < before)
    latest = stored.groupBy("history", "entity_id").agg(F.max("delivery").alias("delivery")).alias("latest")
    current = stored.alias("stored").join(
        latest,
        _same_history("stored", "latest") & (F.col("stored.delivery") == F.col("latest.delivery")),
        "left_semi",
    )
    return current.drop("delivery")


def update_totals(added: DataFrame, location: str, delivery: int) -> None:
    """Bring the histories that ``added`` names up to date and store them as those of ``delivery``."""
    before = stored_totals(added.sparkSession, location, before=delivery).alias("before")
    named = added.select("history", "entity_id").distinct().alias("named")
    touched = before.join(named, _same_history("before", "named"), "left_semi")
    per_date = (
        touched.select(added.columns)
        .unionByName(added)
        .groupBy("history", "entity_id", "date")
        .agg(F.sum("n_entries").alias("n_entries"), F.sum("score").alias("score"))
    )
    # One row per date, so the calendar bounds what a single history holds.
    upto = (
        Window.partitionBy("history", "entity_id")
        .orderBy(F.col("date").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = per_date.withColumns(
        {"total_entries": F.sum("n_entries").over(upto), "total_score": F.sum("score").over(upto)}
    )
    write_table(totals, f"{location}/totals/delivery={delivery}")


def refresh_histories(
    spark: SparkSession, publications: str, location: str, files_per_delivery: int | None = None
) -> DataFrame:
    """Add the publications that are new at ``publications`` to the histories at ``location``; returns the totals.

    The folder is read as a stream whose checkpoint, also below ``location``,
    knows the files and the ids it has seen, so a publication that arrives
    again changes nothing. With very many ids, set the session to Spark's
    RocksDB state store, which keeps them on disk. Large backlogs can be split
    with ``files_per_delivery``.
    """
    location = location.rstrip("/")

    def add(batch: DataFrame, delivery: int) -> None:
        # Stored first, as the batch may be evaluated only once: it updates the ids seen.
        update_totals(write_table(history_entries(batch), f"{location}/added/delivery={delivery}"), location, delivery)

    reader = spark.readStream.schema(TABLE_SCHEMAS["publications"])
    if files_per_delivery:
        reader = reader.option("maxFilesPerTrigger", files_per_delivery)
    query = (
        reader.parquet(publications)
        .where(F.col("id").isNotNull())
        .dropDuplicates(["id"])
        .writeStream.foreachBatch(add)
        .option("checkpointLocation", f"{location}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored_totals(spark, location)
