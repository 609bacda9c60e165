"""Intermediate tables."""

from pathlib import Path

import pyarrow.parquet as pq

from impactlens.llm.scratch import scratch_table


def test_large_rows_fall_into_small_row_groups(spark):
    """150 rows of 1 MB in one file: no row group, which readers hold in memory, has more than a few of them."""
    rows = spark.range(0, 150, numPartitions=1).selectExpr(
        "id", "array_join(transform(sequence(1, 16384), i -> sha2(cast(id * 16384 + i AS string), 256)), '') AS block"
    )
    written = scratch_table(rows, "large-rows")
    (path,) = written.inputFiles()
    file = pq.ParquetFile(Path(path.removeprefix("file:")))
    groups = [file.metadata.row_group(i).num_rows for i in range(file.metadata.num_row_groups)]
    assert sum(groups) == 150 and max(groups) <= 64
    assert written.selectExpr("sum(length(block))").first()[0] == 150 << 20
