"""Mixing sources to target weights along a low-discrepancy schedule.

The mix is a row of slots, each a block of equally many words. The van der
Corput sequence visits the slots' places in an order that is even at every
scale, and mapping its points through the cumulative block counts of the
sources says whose turn it is. So any stretch of the mix has the sources in
nearly their target shares. A source fills its slots in turn from its own
documents in shuffled order, and starts over when they run out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impactlens.llm.scratch import scratch_table, with_row_keys

WORD = r"[^\x20\x09-\x0D]+"

#: Weights of the sources in order of their name, repeating.
WEIGHTS = (5, 2, 1)

#: Words in a block.
BLOCK_WORDS = 1_000

#: Slots numbered by one generated row, so that no row holds a large source's whole schedule.
SLOTS_PER_ROW = 1 << 14


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """One row per source: ``place`` (in order of name by code point, null last), ``source_size`` and ``target``.

    The targets share ``share`` times all words by weight. None exceeds
    ``max_repeats`` times its source; what it would have had beyond that goes
    to the others by weight. A source meets its cap exactly when its words per
    weight are below the level at which the others settle, so one pass over
    the sources in that order finds the targets. There is one row per source,
    so the windows over all of them stay small.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("cap", (max_repeats * F.col("source_size")).cast("double"))
    )
    everywhere = Window.partitionBy()
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    total = share * F.sum("source_size").over(everywhere)
    capped = (
        sources.withColumn("total", total)
        .withColumn("left", F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("capped", F.col("cap") * F.sum("weight").over(after) <= F.col("left") * F.col("weight"))
    )
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everywhere)
    open_words = F.col("total") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everywhere), F.lit(0.0))
    return capped.select(
        "source",
        "place",
        "source_size",
        F.when(F.col("capped"), F.col("cap")).otherwise(open_words * F.col("weight") / open_weight).alias("target"),
    )


def _reversed_bits(number: Column, n_bits: Column) -> Column:
    return F.conv(F.reverse(F.lpad(F.bin(number), n_bits, F.lit("0"))), 2, 10).cast("long")


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``position`` (its order), ``place`` of the source, ``turn`` (its slots before) and ``words``.

    With as many points as a power of two, each source gets exactly the slots
    its target needs; its last one may be shorter. Points beyond the last
    source leave gaps in the positions.
    """
    in_order = Window.orderBy("place")
    everywhere = Window.partitionBy()
    counted = (
        targets.withColumn("whole", F.round("target").cast("long"))
        .withColumn("slots", F.ceil(F.col("whole") / block_words))
        .withColumn("first", F.sum("slots").over(in_order) - F.col("slots"))
        .withColumn("n_bits", F.greatest(F.length(F.bin(F.sum("slots").over(everywhere))), F.lit(13)))
        .where("slots > 0")
    )
    rows = F.explode(F.expr(f"sequence(0L, (slots - 1) div {SLOTS_PER_ROW})"))
    slots = (
        counted.select("*", rows.alias("row"))
        .repartition("place", "row")
        .select("*", F.explode(F.expr(f"sequence(row * {SLOTS_PER_ROW}, least(slots, (row + 1) * {SLOTS_PER_ROW}) - 1)")).alias("n"))
        .select("place", "whole", _reversed_bits(F.col("first") + F.col("n"), F.col("n_bits")).alias("position"))
        .withColumn("stretch", F.shiftright("position", 12))
    )
    # Turns are counted within stretches of the mix first, so that a large source is not ranked in one task.
    before = slots.groupBy("place", "stretch").count().select(
        "place",
        "stretch",
        (F.sum("count").over(Window.partitionBy("place").orderBy("stretch")) - F.col("count")).alias("before"),
    )
    within = Window.partitionBy("place", "stretch").orderBy("position")
    return (
        slots.withColumn("turn", F.row_number().over(within) - 1)
        .join(before, ["place", "stretch"])
        .withColumn("turn", F.col("turn") + F.col("before"))
        .select("position", "place", "turn", F.least(F.lit(block_words), F.col("whole") - F.col("turn") * block_words).alias("words"))
    )


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """One row per document: how many of its words the mix takes, and where it comes first.

    Columns: the id, ``size`` (its words), ``source_size``, ``target`` (words
    asked of its source), ``taken`` (words the mix takes, repeats counted) and
    ``position`` (of the first slot that takes any, else null). A null text has
    no words. A null source is a source of its own. Rows that repeat an id count
    as documents of their own, and the same input gives the same mix.
    """
    mix = _mix(docs, id_column, text_column, source_column, weights, share, max_repeats, block_words, seed)
    return mix.select(id_column, "size", "source_size", "target", "taken", F.array_min("positions").alias("position"))


def _mix(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    source_column: str,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """The columns of ``mix_sources``, but with the ``positions`` of a document's first slot each time that its source is gone through."""
    sizes = scratch_table(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("id"),
            F.col(source_column).cast("string").alias("source"),
            F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        ),
        "document-sizes",
    )
    targets = scratch_table(source_targets(sizes, weights, share, max_repeats), "source-targets")
    shuffled = (
        sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("source", "of")
        .withColumn("order", F.xxhash64("id", F.lit(seed)))
        .withColumn("cell", F.shiftright("order", 44))
    )
    # The words before a document: those of earlier cells of the shuffled order, then those within its own.
    cells = shuffled.groupBy("place", "cell").agg(F.sum("size").alias("words")).select(
        "place", "cell", (F.sum("words").over(Window.partitionBy("place").orderBy("cell")) - F.col("words")).alias("before")
    )
    within = Window.partitionBy("place", "cell").orderBy("order", "id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        shuffled.withColumn("upto", F.sum("size").over(within))
        .join(cells, ["place", "cell"])
        .withColumn("begin", F.col("before") + F.col("upto") - F.col("size"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("pass"))
        .withColumn("begin", F.col("begin") + F.col("pass") * F.col("source_size"))
        .withColumn("end", F.col("begin") + F.col("size"))
    )
    turns = F.explode_outer(F.expr(f"case when size > 0 then sequence(begin div {block_words}, (end - 1) div {block_words}) end"))
    in_block = F.greatest(
        F.least(F.col("end"), F.col("turn") * block_words + F.col("words"))
        - F.greatest(F.col("begin"), F.col("turn") * block_words),
        F.lit(0),
    )
    return (
        placed.select("*", turns.alias("turn"))
        .join(schedule(targets, block_words), ["place", "turn"], "left")
        .withColumn("part", F.when(F.col("words").isNotNull(), in_block).otherwise(0))
        .groupBy("row", "id", "size", "source_size", "target")
        .agg(
            F.sum("part").alias("taken"),
            F.array(*[F.min(F.when((F.col("part") > 0) & (F.col("pass") == n), F.col("position"))) for n in range(max_repeats)]).alias("positions"),
        )
        .select(F.col("id").alias(id_column), "size", "source_size", "target", "taken", "positions")
    )


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **settings) -> DataFrame:
    """``docs`` in the order of the mix, each row as often as that takes it, to the nearest whole; columns unchanged.

    Only the last document that a source gives can be taken in part, so a source
    ends up within half a document of its target. Rows that repeat an id, or have
    none, are documents of their own.
    """
    keyed, key = with_row_keys(docs, id_column)
    mix = _mix(keyed, key, text_column, source_column, **settings)
    copies = mix.where("taken > 0").select(key, "positions", F.expr("cast(round(try_divide(taken, size)) as int)").alias("copies"))
    turns = F.expr("transform(sequence(1, copies), n -> coalesce(get(positions, n - 1), array_min(positions)))")
    places = scratch_table(copies.where("copies > 0").select(key, F.explode(turns).alias("__position")), "mixed-places")
    in_order = keyed.join(places, key).repartitionByRange("__position").sortWithinPartitions("__position")
    return in_order.select(*docs.columns)
