"""Releases: the result tables of all analyses of one delivery, published together.

Every release is written to a new folder of its own. Only when all of its
tables and its manifest are there does one row go to the log of published
releases, and readers follow the latest row. That row is a file of its own,
which appears whole or not at all, so a reader finds the tables of one delivery
and never a mix, also after a run that failed half-way.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impactlens.plans import dataset_segments as DS
from impactlens.plans import patent_cohorts as PC
from impactlens.plans import publication_features as PF
from impactlens.sources.curate import corpus_load
from impactlens.sources.reader import Corpus, load_corpus

RESULT_TABLES = ["publication_features", "regression_features", "dataset_segments", "patent_portfolio", "patent_retention"]

_LOG = "number long, release string"
_MANIFEST = "table_name string, n_rows long, n_columns long"


def _latest(spark: SparkSession, location: str) -> tuple[int, str | None]:
    """Number and folder name of the latest published release; (0, None) before the first."""
    try:
        log = spark.read.schema(_LOG).parquet(f"{location}/published")
        found = log.orderBy(F.desc("number"), F.desc("release")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    return (found["number"], found["release"]) if found else (0, None)


def _result_tables(clean: Corpus, folder: str) -> dict[str, DataFrame]:
    features, model_input = PF.feature_tables(clean.publications, clean.grants, clean.patents, clean.organisations, f"{folder}/features")
    return {
        "publication_features": features,
        "regression_features": model_input,
        "dataset_segments": DS.dataset_segments(clean.datasets, clean.publications),
        "patent_portfolio": PC.patent_portfolio(clean.patents),
        "patent_retention": PC.patent_retention(clean.patents),
    }


def analysis_release(spark: SparkSession, corpus: Corpus, location: str) -> DataFrame:
    """Curate ``corpus`` once, build every result table from it and publish them below ``location``; returns the manifest.

    Earlier releases stay in their folders for readers that are still at work
    on them. Releases are published one after the other: of two runs at the
    same time, either may end up as the latest, but always whole.
    """
    release = uuid.uuid4().hex
    folder = f"{location}/releases/{release}"
    corpus_load(spark, corpus, folder)
    manifest = []
    for name, table in _result_tables(load_corpus(spark, f"{folder}/curated", curated=True), folder).items():
        table.write.parquet(f"{folder}/tables/{name}")
        manifest.append((name, spark.read.parquet(f"{folder}/tables/{name}").count(), len(table.columns)))
    spark.createDataFrame(manifest, _MANIFEST).coalesce(1).write.parquet(f"{folder}/manifest")
    number, _ = _latest(spark, location)
    spark.createDataFrame([(number + 1, release)], _LOG).coalesce(1).write.mode("append").parquet(f"{location}/published")
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def released_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """The result tables and the ``manifest`` of the latest release below ``location``, all of one delivery."""
    _, release = _latest(spark, location)
    if release is None:
        raise FileNotFoundError(f"no release has been published below {location}")
    folder = f"{location}/releases/{release}"
    tables = {name: spark.read.parquet(f"{folder}/tables/{name}") for name in RESULT_TABLES}
    return tables | {"manifest": spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")}
