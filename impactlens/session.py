"""Session settings and where jobs write their tables.

Jobs that publish a table write it under the folder that
``spark.checkpoint.dir`` names, the shared location a cluster keeps for
durable data, unless the caller passes an explicit folder. The place is the
same for every session with that setting.
Writing with ``mode("overwrite")`` replaces an earlier run whole, and reading
the written table back cuts the lineage, so a lost executor never forces
the whole pipeline to be recomputed.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution and UTC dates; the web UI stays off."""
    builder = (
        SparkSession.builder.master(master)
        .appName("impactlens")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from the running context or ``spark.checkpoint.dir``. Only a local
    session with neither gets a fresh temporary folder of its own; a cluster
    session without one is an error, since executors need a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="impactlens-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def output_location(spark: SparkSession, name: str, output_dir: str | None = None) -> str:
    """Folder for table ``name``: under ``output_dir`` if given, else under the configured checkpoint folder.

    Checkpoints go to a folder of each session's own below the configured one;
    tables do not, so a later session replaces what an earlier one published.
    """
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    base = output_dir if output_dir else f"{shared.rstrip('/')}/tables"
    return f"{base.rstrip('/')}/{name}"


def write_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``location``, replacing any earlier run whole, and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return df.sparkSession.read.parquet(location)
