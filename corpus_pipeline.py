"""From raw documents to packed training sequences, one table per stage.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame,
which is written and read again before the next stage sees it. All but the
last keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from impactlens.llm.exact_dedup import drop_exact_duplicates
from impactlens.llm.language_crf import drop_unidentified
from impactlens.llm.mixing import mixed_documents
from impactlens.llm.near_dedup import drop_near_duplicates
from impactlens.llm.packing import pack_documents
from impactlens.llm.scratch import scratch_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are in no language."""
    return drop_unidentified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1,024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("identify language", identify_language),
    ("remove exact copies", remove_exact_copies),
    ("remove near copies", remove_near_copies),
    ("mix by weight", mix_by_weight),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the result places every piece in a sequence."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
