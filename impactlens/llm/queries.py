"""Each operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from impactlens.llm import (
    alignment,
    exact_dedup,
    language_crf,
    line_quality,
    mixing,
    near_dedup,
    packing,
    phrases,
    sharding,
    suffix_dedup,
    token_counts,
    token_files,
    url_filter,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicate texts that every document belongs to."""
    return near_dedup.near_duplicates(_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_filter.judge_urls(_table(spark, root, "pages"))


def passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    return suffix_dedup.remove_repeated_passages(_table(spark, root, "documents")).drop("kept")


def token_file_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's ids, as read back from token files."""
    return token_files.token_file_digests(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_dir))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document as its words tell it."""
    return language_crf.identify_languages(_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document and whether it stays."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document's words, symbols and repeats, and whether it is kept."""
    return line_quality.quality_rules(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, with the same mixture of sources in each shard."""
    return sharding.shard_documents(_table(spark, root, "documents"))


def token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common the linked pairs are."""
    a, b = (_tokenizer(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align_tokens(_table(spark, root, "documents"), a, b)


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return phrases.phrase_collocations(_table(spark, root, "documents"))
