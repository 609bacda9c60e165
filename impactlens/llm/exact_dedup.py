"""Exact duplicates among texts, with a Bloom filter that spares unique rows the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impactlens.llm.scratch import scratch_table, with_row_keys

#: White space that normalisation folds into one space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Bits of the Bloom filter. Its table has one row per 64 bits, so at most
#: 262,144 rows reach each executor, however large the corpus is.
FILTER_BITS = 1 << 24
FILTER_HASHES = 3


def normalised_sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text with white space runs folded into one space; null counts as empty."""
    folded = F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")
    return F.sha2(folded.cast("binary"), 256)


def _slot(hash_column: str, k: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(F.col(hash_column), F.lit(k)), F.lit(bits))


def possibly_repeated(hashes: DataFrame, hash_column: str, bits: int = FILTER_BITS, n_hashes: int = FILTER_HASHES) -> DataFrame:
    """``hashes`` with a boolean ``possibly_repeated``, false only for values that occur once.

    The first pass hashes every value to ``n_hashes`` slots and keeps, as 64-bit
    words, the slots that were hit more than once. The second pass probes them:
    a repeated value finds all of its slots there. Other values do so rarely,
    more often the fuller the filter is, and then merely take the longer way.
    """
    words = (
        hashes.select(F.explode(F.array(*[_slot(hash_column, k, bits) for k in range(n_hashes)])).alias("slot"))
        .groupBy("slot")
        .count()
        .where("count > 1")
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    )
    probed, hits = hashes, []
    for k in range(n_hashes):
        slot, bits_k = _slot(hash_column, k, bits), f"__bits_{k}"
        table = F.broadcast(words.select(F.col("word").alias(f"__word_{k}"), F.col("bits").alias(bits_k)))
        probed = probed.join(table, F.shiftright(slot, 6) == F.col(f"__word_{k}"), "left")
        hits.append(F.coalesce(F.getbit(F.col(bits_k), slot.bitwiseAND(F.lit(63)).cast("int")) == 1, F.lit(False)))
    every = hits[0]
    for hit in hits[1:]:
        every = every & hit
    return probed.select(*hashes.columns, every.alias("possibly_repeated"))


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", filter_bits: int = FILTER_BITS
) -> DataFrame:
    """One row per document: its group of equal texts and whether it is the one that stays.

    Texts are equal when they are identical after folding each run of white
    space into one space. Columns: the id, ``keep_id`` (smallest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``. A null text counts as
    empty; a row with a null id joins its group but stays only if no row of
    the group has an id. Rows that repeat an id and its text are each
    reported, and each kept if the id is. Other columns are not read. An
    empty table gives an empty result.

    The text is read once and leaves the scan as a hash. Only hashes that the
    Bloom filter holds for repeated are shuffled and grouped.
    """
    hashes = scratch_table(
        docs.select(F.col(id_column).alias("id"), normalised_sha256(F.col(text_column)).alias("text_sha256")),
        "text-hashes",
    )
    flagged = possibly_repeated(hashes, "text_sha256", filter_bits)
    single = flagged.where("not possibly_repeated").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    repeated = flagged.where("possibly_repeated").select("id", "text_sha256", F.xxhash64("text_sha256").alias("part"))
    groups = (
        repeated.groupBy("text_sha256")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .withColumn("part", F.xxhash64("text_sha256"))
    )
    # The second key makes the join shuffle both sides anew, so that adaptive
    # execution can split the partition of a text with very many copies.
    grouped = repeated.join(groups, ["text_sha256", "part"]).select("id", "keep_id", "group_size", "text_sha256")
    return single.unionByName(grouped).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with only the first row, by id, of those whose texts are equal; columns unchanged.

    Rows that repeat an id, or have none, are judged one by one.
    """
    keyed, key = with_row_keys(docs, id_column)
    dropped = exact_duplicates(keyed, key, text_column).where("not kept").select(key)
    return keyed.join(dropped, key, "left_anti").select(*docs.columns)
