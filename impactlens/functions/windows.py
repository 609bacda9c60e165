"""Skew-safe running totals.

A running count or sum "up to this row's date, same-date rows included"
depends only on the (key, date) pair, never on the row itself. So instead of
a window over every row of a key (which sends a hot key, such as a journal
holding a tenth of the corpus or all undated rows, to a single task), rows
are first aggregated per (key, date) with partial aggregation, the window
runs over that compact table (one row per date, bounded by the calendar, not
by the data), and the totals are joined back on (key, date). The join back
hashes on both columns, so a hot key spreads over its dates, and adaptive
execution splits any remaining skewed partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals_by_date(
    rows: DataFrame,
    keys: Sequence[str],
    date: str,
    value: str,
    count_name: str,
    sum_name: str,
    weight: str | None = None,
    earlier_only: bool = False,
) -> DataFrame:
    """Per (keys, date): rows and summed ``value`` at or before that date.

    NULL dates sort first, so they are peers of each other and count towards
    every dated row of the key. NULL values count as rows but not in the
    sum, which is NULL until some value is present. With ``weight`` each row
    stands for that many identical rows. With ``earlier_only`` only rows
    dated strictly before the date count, and undated rows not at all. Returns
    one row per distinct (keys, date) with ``count_name`` and ``sum_name``.
    """
    if earlier_only:
        rows = rows.where(F.col(date).isNotNull())
    w = F.col(weight) if weight else F.lit(1)
    per_date = rows.groupBy(*keys, date).agg(
        F.sum(w).alias("_rows"), F.sum(F.col(value) * w).alias("_total")
    )
    in_order = Window.partitionBy(*keys).orderBy(F.col(date).asc_nulls_first())
    if earlier_only:  # one row per date, so the row before ends the days before
        upto = in_order.rowsBetween(Window.unboundedPreceding, -1)
    else:
        upto = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return per_date.select(
        *keys,
        date,
        F.sum("_rows").over(upto).cast("long").alias(count_name),
        F.sum("_total").over(upto).cast("long").alias(sum_name),
    )


def _null_safe_on(cols: Sequence[str], prefix: str) -> Column:
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(prefix + c))
        cond = eq if cond is None else cond & eq
    return cond


def attach_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    date: str,
    value: str,
    count_name: str,
    sum_name: str,
    weight: str | None = None,
    targets: DataFrame | None = None,
    earlier_only: bool = False,
) -> DataFrame:
    """``rows`` (or ``targets``, a subset of them) with the running totals of their (keys, date).

    Keys and dates match NULL to NULL, so undated rows and rows without a
    key get the totals of their own group; with ``earlier_only`` undated rows
    are left out.
    """
    totals = running_totals_by_date(rows, keys, date, value, count_name, sum_name, weight, earlier_only)
    prefix = "_t_"
    on = [*keys, date]
    renamed = totals.select(*[F.col(c).alias(prefix + c) for c in on], count_name, sum_name)
    base = rows if targets is None else targets
    return base.join(renamed, _null_safe_on(on, prefix), "inner").drop(*[prefix + c for c in on])


def value_cells(rows: DataFrame, value: str, n_cells: int = 256, of: str | None = None) -> Column:
    """A number from 0 that never falls as the column ``of`` falls, for cutting it into cells of about equally many rows.

    The borders are approximate quantiles of ``value`` in all ``rows``, a fixed
    number of literals. NULL gets the last cell. ``of`` is ``value`` itself by default.
    """
    probabilities = [i / n_cells for i in range(1, n_cells)]
    found = rows.agg(F.percentile_approx(F.col(value).cast("double"), probabilities, 10_000)).first()[0]
    borders = F.array(*[F.lit(x) for x in sorted(set(found or []))]).cast("array<double>")
    at = F.col(of or value).cast("double")
    return F.when(at.isNull(), F.lit(n_cells)).otherwise(F.size(F.filter(borders, lambda x: x > at)))


def rows_before(
    rows: DataFrame, keys: Sequence[str], cell: str, order: Sequence[Column | str], name: str, weight: str | None = None
) -> DataFrame:
    """``rows`` with ``name``: how many rows of the same ``keys`` come before each in ``order``.

    ``cell`` must not fall along the order. Rows are counted per cell first
    and put in order within a cell only, so that a hot key is spread over its
    cells. With ``weight`` each row stands for that many. NULL keys match.
    """
    w = F.col(weight) if weight else F.lit(1)
    earlier = Window.unboundedPreceding, -1
    cells = rows.groupBy(*keys, cell).agg(F.sum(w).alias("_rows"))
    cells = cells.select(
        *[F.col(c).alias(f"_c_{c}") for c in [*keys, cell]],
        F.coalesce(F.sum("_rows").over(Window.partitionBy(*keys).orderBy(cell).rowsBetween(*earlier)), F.lit(0)).alias("_earlier"),
    )
    within = Window.partitionBy(*keys, cell).orderBy(*order).rowsBetween(*earlier)
    return (
        rows.withColumn("_within", F.coalesce(F.sum(w).over(within), F.lit(0)))
        .join(cells, _null_safe_on([*keys, cell], "_c_"))
        .select(*rows.columns, (F.col("_earlier") + F.col("_within")).cast("long").alias(name))
    )
