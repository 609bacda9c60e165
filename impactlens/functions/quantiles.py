"""Quantile cuts: approximate by sketch, or exact without a single-task sort.

Both return one row per measure: ``measure``, ``n`` and one double column per
requested probability (``q25`` for 0.25). A cut is a value present in the
data: the exact cut at ``p`` is the smallest value with at least ``p * n``
values at or below it (1-based rank ``ceil(p * n)``).

Approximate cuts use Spark's ``percentile_approx`` sketch, merged from
per-partition partial aggregates, so no task holds more than the sketch.

Exact cuts refine the sketch instead of sorting everything in one task: a
sketch at ``p - d`` and ``p + d`` brackets the exact cut by rank, one pass
counts the values below the bracket, and only the distinct values inside it
(a few per hundred thousand of the data) are ranked. If the sketch ever
misses its error bound the bracket is widened tenfold and the measure
sketched again, until the bracket holds the cut (at the latest when it spans
the whole range), so the answer is exact in every case.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SKETCH_ACCURACY = 10_000
BRACKET_ACCURACY = 100_000


def cut_name(p: float) -> str:
    return f"q{round(p * 100)}"


def _schema(probs: Sequence[float]) -> T.StructType:
    return T.StructType(
        [T.StructField("measure", T.StringType()), T.StructField("n", T.LongType())]
        + [T.StructField(cut_name(p), T.DoubleType()) for p in probs]
    )


def approx_cuts(
    df: DataFrame,
    measures: Mapping[str, Column],
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Approximate cuts; each measure's Column is NULL for rows it excludes."""
    aggs = []
    for name, value in measures.items():
        v = value.cast("double")
        aggs.append(F.count(v).alias(f"{name}__n"))
        aggs.append(F.percentile_approx(v, list(probs), accuracy).alias(f"{name}__q"))
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("measure"),
                F.col(f"{name}__n").cast("long").alias("n"),
                *[F.col(f"{name}__q")[i].cast("double").alias(cut_name(p)) for i, p in enumerate(probs)],
            )
            for name in measures
        ]
    )
    return stats.select(F.inline(rows))


def _long_values(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """(measure, v) pairs for the non-NULL values of every measure."""
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("measure"), value.cast("double").alias("v"))
            for name, value in measures.items()
        ]
    )
    return (
        df.select(F.inline(pairs))
        .filter(F.col("v").isNotNull())
    )


def _bracketed_cuts(values: DataFrame, brackets: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Exact cuts inside the given brackets, with a flag telling whether each bracket held its cut."""
    k = range(len(probs))
    joined = values.join(F.broadcast(brackets), "measure")
    below = joined.groupBy("measure").agg(
        *[F.count_if(F.col("v") < F.col(f"lo{i}")).alias(f"below{i}") for i in k]
    )
    in_any = None
    for i in k:
        inside = (F.col("v") >= F.col(f"lo{i}")) & (F.col("v") <= F.col(f"hi{i}"))
        in_any = inside if in_any is None else in_any | inside
    band = joined.filter(in_any).groupBy("measure", "v").agg(F.count(F.lit(1)).alias("cnt"))
    band = band.join(F.broadcast(brackets), "measure").join(F.broadcast(below), "measure")
    upto = Window.partitionBy("measure").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = band.select(
        "measure",
        "v",
        "n",
        *[
            (
                F.col(f"below{i}")
                + F.sum(
                    F.when((F.col("v") >= F.col(f"lo{i}")) & (F.col("v") <= F.col(f"hi{i}")), F.col("cnt"))
                    .otherwise(0)
                ).over(upto)
            ).alias(f"cum{i}")
            for i in k
        ],
        *[F.col(f"lo{i}") for i in k],
        *[F.col(f"hi{i}") for i in k],
        *[F.col(f"below{i}") for i in k],
    )
    target = {i: F.ceil(F.lit(probs[i]) * F.col("n")) for i in k}
    return ranked.groupBy("measure").agg(
        F.first("n").alias("n"),
        *[
            F.min(
                F.when(
                    (F.col("v") >= F.col(f"lo{i}")) & (F.col("v") <= F.col(f"hi{i}")) & (F.col(f"cum{i}") >= target[i]),
                    F.col("v"),
                )
            ).alias(cut_name(probs[i]))
            for i in k
        ],
        *[(F.max(F.col(f"below{i}")) < F.max(target[i])).alias(f"ok{i}") for i in k],
    )


def _brackets(values: DataFrame, probs: Sequence[float], margin: float, accuracy: int, only: list[str] | None):
    """Per measure: count, extremes and the sketch values at ``p - margin`` and ``p + margin``."""
    lows = [max(p - margin, 0.0) for p in probs]
    highs = [min(p + margin, 1.0) for p in probs]
    source = values if only is None else values.filter(F.col("measure").isin(only))
    sketch = source.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", lows, accuracy).alias("lo"),
        F.percentile_approx("v", highs, accuracy).alias("hi"),
        F.min("v").alias("vmin"),
        F.max("v").alias("vmax"),
    )
    k = range(len(probs))
    return sketch.select(
        "measure", "n", "vmin", "vmax",
        *[F.when(F.lit(lows[i] > 0.0), F.col("lo")[i]).otherwise(F.col("vmin")).alias(f"lo{i}") for i in k],
        *[F.when(F.lit(highs[i] < 1.0), F.col("hi")[i]).otherwise(F.col("vmax")).alias(f"hi{i}") for i in k],
    ).collect()


def exact_cuts(
    df: DataFrame,
    measures: Mapping[str, Column],
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = BRACKET_ACCURACY,
) -> DataFrame:
    """Exact cuts (rank ``ceil(p * n)``); each measure's Column is NULL for rows it excludes.

    The result is a handful of numbers; it is computed, checked on the
    driver and returned as a small local DataFrame, which also keeps the
    cut computation from being repeated by every consumer. A measure whose
    bracket missed its cut is sketched again with a bracket ten times wider,
    so the ranked band only grows as far as the sketch's actual error.
    """
    spark: SparkSession = df.sparkSession
    values = _long_values(df, measures)
    k = range(len(probs))
    rows = {}
    margin = 3.0 / accuracy
    pending = None
    while True:
        brackets = _brackets(values, probs, margin, accuracy, pending)
        if not brackets:
            break
        narrow = spark.createDataFrame(
            [(b["measure"], b["n"], *[b[f"lo{i}"] for i in k], *[b[f"hi{i}"] for i in k]) for b in brackets],
            _bracket_schema(len(probs)),
        )
        for r in _bracketed_cuts(values, narrow, probs).collect():
            rows[r["measure"]] = r
        pending = [
            b["measure"]
            for b in brackets
            if not all(rows[b["measure"]][f"ok{i}"] and rows[b["measure"]][cut_name(probs[i])] is not None for i in k)
        ]
        if not pending or margin >= 1.0:
            break
        margin *= 10
    out = []
    for name in measures:
        r = rows.get(name)
        if r is None:
            out.append((name, 0, *[None] * len(probs)))
        else:
            out.append((name, int(r["n"]), *[_as_float(r[cut_name(p)]) for p in probs]))
    return spark.createDataFrame(out, _schema(probs))


def _as_float(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)


def _bracket_schema(m: int) -> T.StructType:
    return T.StructType(
        [T.StructField("measure", T.StringType()), T.StructField("n", T.LongType())]
        + [T.StructField(f"lo{i}", T.DoubleType()) for i in range(m)]
        + [T.StructField(f"hi{i}", T.DoubleType()) for i in range(m)]
    )


def cuts_row(cuts: DataFrame, prefix_by_measure: Mapping[str, str], probs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Pivot long cuts (one row per measure) into a single row of named cut columns."""
    return cuts.agg(
        *[
            F.max(F.when(F.col("measure") == m, F.col(cut_name(p)))).alias(f"{prefix}_{cut_name(p)}")
            for m, prefix in prefix_by_measure.items()
            for p in probs
        ]
    )
