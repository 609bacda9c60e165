"""Intermediate tables in the folder that the cluster shares for checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from impactlens.session import checkpoint_root

#: Parquet holds a row group in memory while it is written or read. By default its size is looked at only every
#: hundred rows, which is far too late where a row is a whole block of texts.
ROW_GROUPS = {"parquet.block.size": 32 << 20, "parquet.page.size.row.check.min": 1}


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint folder and read it back.

    The result no longer depends on the executors that computed it, and work
    that several later steps share is done once. The files stay until the
    checkpoint folder is cleaned, as the returned table reads them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.options(compression="zstd", **ROW_GROUPS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame, id_column: str) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that tells its rows apart, in the order of their ids.

    That is the id itself where every row has one of its own. Otherwise the rows
    are written with a number each, null ids last, in an added column ``__row``.
    """
    shared = docs.groupBy(F.col(id_column).alias("id")).count().where("id is null or count > 1")
    if shared.isEmpty():
        return docs, id_column
    in_order = docs.orderBy(F.col(id_column).asc_nulls_last())
    return scratch_table(in_order.withColumn("__row", F.monotonically_increasing_id()), "rows-with-keys"), "__row"
