"""Records that are close in subject, by the weight of the concepts they share.

A concept weighs ``ln(n / h)``: ``n`` records in all, ``h`` of them holding it.
The similarity of two records is the weight of the concepts that both hold by
the weight of those that either holds.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impactlens.session import checkpoint_root

#: Records that meet in one task, about: those to find others for, and those to be found.
SEEKING = 2_500
SOUGHT = 200_000

#: Of the latter, those that a record is compared with at a time.
SLICE_RECORDS = 50_000


def weighted_subjects(*tables: DataFrame) -> list[DataFrame]:
    """For each table with ``id`` and ``concepts``: ``id``, ``subjects`` and their total ``weight``.

    ``subjects`` are the distinct concepts, as numbers, with their weights, the
    weightiest first. Weights count the records of all tables together. Concepts that
    every record holds weigh nothing and are left out, and so are records
    without any other.
    """
    checkpoint_root(tables[0].sparkSession)
    held = [t.select("id", F.explode(F.array_distinct("concepts.concept")).alias("concept")).where("concept is not null") for t in tables]
    n = sum(t.count() for t in tables)
    weights = (
        reduce(DataFrame.unionByName, [h.select("concept") for h in held])
        .groupBy("concept")
        .agg(F.log(F.lit(n) / F.count(F.lit(1))).alias("weight"))
        .where("weight > 0")
        .withColumn("number", F.monotonically_increasing_id())
        .checkpoint()
    )
    subject = F.struct((-F.col("weight")).alias("minus"), F.col("number").alias("concept"))
    return [
        h.join(weights, "concept")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(subject)).alias("subjects"))
        .withColumn("weight", _weight_of("subjects"))
        .checkpoint()
        for h in held
    ]


def _weight_of(subjects: str | Column) -> Column:
    return F.aggregate(subjects, F.lit(0.0), lambda total, s: total - s["minus"])


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in a row, and where each list starts (and the last ends)."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))


def _closest_together(seeking: pa.Table, sought: pa.Table, k: int) -> pa.Table:
    """The ``k`` records in ``sought`` closest to each in ``seeking``, by lists of those that hold a concept."""
    sought = sought.sort_by("other_id")  # of equally close ones the first stay
    weight, (minus, _), (own, own_at) = seeking["weight"].to_numpy(), _lists(seeking["minus"]), _lists(seeking["concepts"])
    other_weight, (held, held_at) = sought["other_weight"].to_numpy(), _lists(sought["concepts"])
    # Number, similarity in millionths and similarity of the closest so far.
    closest = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))] * len(seeking)
    for begin in range(0, len(sought), SLICE_RECORDS):
        weights = other_weight[begin : begin + SLICE_RECORDS]
        bounds = held_at[begin : begin + len(weights) + 1]
        concepts = held[bounds[0] : bounds[-1]]
        order = np.argsort(concepts, kind="stable")
        holders = np.repeat(np.arange(len(weights)), np.diff(bounds))[order]
        first, last = (np.searchsorted(concepts[order], own, side) for side in ("left", "right"))
        for i, (at, millionths, exact) in enumerate(closest):
            mine = slice(own_at[i], own_at[i + 1])
            lists = [holders[a:b] for a, b in zip(first[mine], last[mine], strict=True)]
            both = np.bincount(np.concatenate(lists), np.repeat(-minus[mine], last[mine] - first[mine]), len(weights))
            similarity = both / (weight[i] + weights - both)
            # Those of later slices have larger ids, so they must be closer than the last of k.
            new = np.flatnonzero(similarity >= (millionths[-1] + 0.5) / 1e6 - 1e-12 if len(at) == k else both > 0)
            if len(new):
                rounded = np.floor(similarity[new] * 1e6 + 0.5)
                if len(new) > k:
                    near = rounded >= np.partition(rounded, -k)[-k]
                    new, rounded = new[near], rounded[near]
                at, millionths, exact = np.append(at, new + begin), np.append(millionths, rounded), np.append(exact, similarity[new])
                best = np.lexsort((at, -millionths))[:k]
                closest[i] = at[best], millionths[best], exact[best]
    found = np.repeat(np.arange(len(seeking)), [len(at) for at, _, _ in closest])
    at, _, similarity = (np.concatenate(x) for x in zip(*closest, strict=True))
    return pa.table({"id": seeking["id"].take(found), "other_id": sought["other_id"].take(at), "similarity": similarity})


def closest_in_subject(left: DataFrame, right: DataFrame, k: int) -> DataFrame:
    """``id``, ``position``, ``other_id`` and ``similarity`` of the ``k`` records in ``right`` closest to each in ``left``.

    Both come from :func:`weighted_subjects`. Similarities are compared to six
    decimals, ties go to the smaller id, and records that share nothing are not
    listed.

    Common concepts pair nearly everything with everything, so pairs are never
    rows. Both sides are dealt into groups, each group of one side meets each of
    the other in a task, and only the ``k`` closest of each record leave it.
    """
    n_left, n_right = left.count() // SEEKING + 1, right.count() // SOUGHT + 1

    def group(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    concepts = F.col("subjects.concept").alias("concepts")
    seeking = left.select("id", "weight", F.col("subjects.minus").alias("minus"), concepts, group(n_left).alias("_left"), every(n_right).alias("_right"))
    sought = right.select(F.col("id").alias("other_id"), F.col("weight").alias("other_weight"), concepts, group(n_right).alias("_right"), every(n_left).alias("_left"))

    def meet(seeking: pa.Table, sought: pa.Table) -> pa.Table:
        if not len(seeking) or not len(sought):
            return pa.table({"id": seeking["id"][:0], "other_id": sought["other_id"][:0], "similarity": pa.array([], pa.float64())})
        return _closest_together(seeking, sought, k)

    types = [df.schema["id"].dataType.simpleString() for df in (left, right)]
    found = (
        seeking.groupBy("_left", "_right")
        .cogroup(sought.groupBy("_left", "_right"))
        .applyInArrow(meet, f"id {types[0]}, other_id {types[1]}, similarity double")
    )
    order = Window.partitionBy("id").orderBy(F.desc(F.round("similarity", 6)), "other_id")
    return found.withColumn("position", F.row_number().over(order).cast("long")).where(F.col("position") <= k).select("id", "position", "other_id", "similarity")
