import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from impactlens.sources.schemas import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("impactlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="impactlens-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def table(spark, name, rows):
    """A corpus table with the declared schema; fields a row leaves out are NULL."""
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame(
        [tuple(r.get(f.name) for f in schema.fields) for r in rows], schema
    )


@pytest.fixture
def make_table(spark):
    return lambda name, rows: table(spark, name, rows)
