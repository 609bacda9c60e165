"""Load new deliveries of a corpus table as they land, with Structured Streaming.

New Parquet files dropped into a landing folder (or any folder below it) are
read as a stream with the table's declared schema. Each micro-batch is
curated like a full load (rows without an id go to quarantine with the
reason, repeated ids are dropped, NULL top-level arrays become empty) and
only ids not yet in the curated table are appended. A delivery that lacks a
declared column stops the stream before any of its batch is written.

The stream's checkpoint records which files were processed. A retried batch
skips ids already written, and replaces its own part of the quarantine, so
re-running a batch after a failure never duplicates rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from impactlens.sources.curate import curate_table
from impactlens.sources.reader import check_schema
from impactlens.sources.schemas import TABLE_SCHEMAS

#: Files whose schemas are read at the same time, each by a small Spark job.
SCHEMAS_AT_ONCE = 16


def _existing_ids(spark: SparkSession, curated: str) -> DataFrame | None:
    """The ids in the curated table, or None before its first batch."""
    try:
        return spark.read.schema("id string").parquet(curated)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _check_deliveries(batch: DataFrame, table: str) -> None:
    """Compare the stored schema of each file in the batch with the declared one."""
    path = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
    files = [row["file"] for row in batch.select(path.alias("file")).distinct().collect()]
    with ThreadPoolExecutor(SCHEMAS_AT_ONCE) as pool:
        for schema in pool.map(lambda file: batch.sparkSession.read.parquet(file).schema, files):
            check_schema(schema, TABLE_SCHEMAS[table], table)


def merge_batch(batch: DataFrame, table: str, curated: str, quarantine: str) -> None:
    """Append the batch's new ids to ``curated`` and write its rejected rows to ``quarantine``, replacing what is there."""
    kept, rejected = curate_table(batch)
    existing = _existing_ids(batch.sparkSession, curated)
    fresh = kept if existing is None else kept.join(existing, "id", "left_anti")
    fresh.write.mode("append").parquet(curated)
    rejected.select(
        F.lit(table).alias("table_name"),
        "reason",
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in TABLE_SCHEMAS[table].fieldNames()])).alias("record"),
    ).write.mode("overwrite").parquet(quarantine)


def load_deliveries(
    spark: SparkSession,
    table: str,
    landing: str,
    curated: str,
    quarantine: str,
    checkpoint_location: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream from ``landing`` into the curated table at ``curated``.

    With ``available_now`` the stream processes every file present and stops
    (a scheduled incremental load); otherwise it keeps watching the folder.
    The quarantine is partitioned by ``stream`` (the id that the checkpoint
    keeps for it) and ``batch``.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        _check_deliveries(batch, table)
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        merge_batch(batch.drop("_file"), table, curated, f"{quarantine.rstrip('/')}/stream={stream}/batch={epoch_id}")

    writer = (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("recursiveFileLookup", "true")
        .parquet(landing)
        .withColumn("_file", F.col("_metadata.file_path"))
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
