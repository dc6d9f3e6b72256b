"""Calendar, panel and return operators over long ``(symbol, date, value)`` tables.

Every per-symbol series is ordered explicitly with a window partitioned by
symbol; the month-end grid has one row per symbol and period, so those
partitions are bounded by the calendar however large the raw feed grows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.prices import simple_return
from .relational import mean_if_complete


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def period_ends(calendar: DataFrame, start: str | dt.date | None = None,
                end: str | dt.date | None = None) -> DataFrame:
    """Month-end trading days of ``calendar`` (``trading = 1 and eom = 1``) in
    ``[start, end]``, with ``period`` 0, 1, ... in date order.

    The calendar has one row per day, so the result is bounded by the
    calendar's length; numbering it in one ordered window is safe.
    """
    cond = (F.col("trading") == 1) & (F.col("eom") == 1)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(as_date(end)))
    ends = calendar.where(cond).select("date").distinct()
    return ends.withColumn("period", (F.row_number().over(Window.orderBy("date")) - 1).cast("int"))


def completeness(series: DataFrame, n_periods: Column, threshold: float = 0.99,
                 count: str = "n_rows", key: str = "symbol") -> DataFrame:
    """``n_rows``, ``score = n_rows / n_periods`` and ``kept = score >= threshold`` per key.

    ``count`` names the column of ``series`` (one row per key) that holds the
    number of rows to score.  ``n_periods`` is usually a scalar subquery.
    """
    score = F.try_divide(F.col("n_rows").cast("double"), n_periods.cast("double"))
    return series.select(key, F.col(count).cast("bigint").alias("n_rows")).withColumn("score", score) \
        .withColumn("kept", F.coalesce(F.col("score") >= F.lit(threshold), F.lit(False)))


def dedupe_mean(prices: DataFrame, key: Sequence[str] = ("symbol", "date"),
                value: str = "adj_close") -> DataFrame:
    """One row per key: ``n_values`` rows and their mean, null if any is null.

    On window prices this runs after the distinct over ``(symbol, date,
    price)``.  That first shuffle spreads one hot symbol-day over many tasks
    by price (a natural salt); this aggregate's shuffle then carries only
    partial counts and sums, so no task receives a hot day's rows.
    """
    return prices.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_values"),
        mean_if_complete(value).alias(value),
    )


def period_series(prices: DataFrame, ends: DataFrame, key: str = "symbol", value: str = "adj_close",
                  count: str = "n_values") -> DataFrame:
    """One row per key: its rows in all, its rows on period ends, and its prices on those.

    ``prices`` has one row per key and date, standing for ``count`` rows.  The
    ends are bounded by the calendar, and so are the prices kept for a key; each
    task keeps them apart before the shuffle, so daily prices never travel.
    """
    at_end = F.col("_end").isNotNull()
    marked = prices.join(F.broadcast(ends.select(F.col("date").alias("_end"))), F.col("date") == F.col("_end"), "left")
    return marked.groupBy(key).agg(
        F.sum(count).alias("n_rows"), F.coalesce(F.sum(F.when(at_end, F.col(count))), F.lit(0)).alias("n_end_rows"),
        F.collect_list(F.when(at_end, F.struct("date", F.col(value).alias("value")))).alias("prices"))


def align_calendar(series: DataFrame, ends: DataFrame, key: str = "symbol", value: str = "adj_close") -> DataFrame:
    """One row per key and period end, with the price of exactly that date.

    ``series`` comes from :func:`period_series`.  The period ends are folded
    into a single array by a scalar subquery and looked up per key: a generator,
    not a join.  An earlier or later price is never used.
    """
    grid_dates = ends.agg(F.array_sort(F.collect_list(F.struct("date", "period")))).scalar()
    known = series.select(key, F.map_from_entries("prices").alias("_prices"), F.inline(grid_dates))
    return known.select(key, "date", "period", F.try_element_at("_prices", F.col("date")).alias(value))


def fill_forward(df: DataFrame, maxgap: int, key: str = "symbol", order: str = "date",
                 value: str = "adj_close", flag: str | None = "filled") -> DataFrame:
    """Carry the last value over runs of at most ``maxgap`` consecutive nulls.

    A run longer than ``maxgap`` stays wholly null, and so does a run at the
    start; a short run at the end is filled.  Each run is tied to the value
    before it by a running count of non-null values; a second window over
    that group measures the run, on the same partitioning by ``key``.
    """
    run = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    grouped = df.withColumn("_grp", F.count(value).over(run))
    group = Window.partitionBy(key, "_grp")
    run_nulls = F.count(F.lit(1)).over(group) - F.lit(1)
    fill = (F.col(value).isNull() & (F.col("_grp") > 0) & (run_nulls <= F.lit(maxgap)))
    out = grouped.withColumn("_fill", fill) \
        .withColumn(value, F.when(F.col("_fill"), F.max(value).over(group)).otherwise(F.col(value)))
    if flag:
        out = out.withColumn(flag, F.col("_fill"))
    return out.drop("_grp", "_fill")


def gap_profile(df: DataFrame, key: str = "symbol", order: str = "date",
                value: str = "adj_close") -> DataFrame:
    """Per key: ``missing`` nulls and ``longest_gap``, the longest run of consecutive nulls."""
    run = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    grouped = df.withColumn("_grp", F.count(value).over(run))
    runs = grouped.groupBy(key, "_grp").agg(
        (F.count(F.lit(1)) - F.count(value)).alias("_nulls"))
    return runs.groupBy(key).agg(
        F.sum("_nulls").cast("bigint").alias("missing"),
        F.max("_nulls").cast("bigint").alias("longest_gap"))


def period_returns(df: DataFrame, key: str = "symbol", order: str = "date",
                   value: str = "adj_close", out: str = "ret") -> DataFrame:
    """Simple return against the previous row of the same key in ``order``."""
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn(out, simple_return(F.col(value), F.lag(value).over(w)))


def max_by_key(df: DataFrame, value: str = "ret", key: str = "symbol",
               bound: float = 1.0) -> DataFrame:
    """Largest non-null ``value`` per key and whether it exceeds ``bound``."""
    return df.groupBy(key).agg(F.max(value).alias("max_ret")).withColumn(
        "extreme", F.coalesce(F.col("max_ret") > F.lit(bound), F.lit(False)))


def screen_extremes(df: DataFrame, value: str = "ret", key: str = "symbol",
                    bound: float = 1.0) -> DataFrame:
    """Drop every row of keys whose largest value exceeds ``bound``; an all-null key stays."""
    w = Window.partitionBy(key)
    return df.withColumn("_max", F.max(value).over(w)) \
        .where(F.col("_max").isNull() | (F.col("_max") <= F.lit(bound))).drop("_max")


def pivot_wide(df: DataFrame, columns: Sequence[str], row: str = "date", key: str = "symbol",
               value: str = "adj_close") -> DataFrame:
    """Long to wide: one row per ``row``, one column per ``columns`` value.

    Duplicate cells are averaged, and a cell is null if any duplicate is null
    or it has none.  The column list is passed explicitly so the schema is
    known before the data is read.
    """
    return df.groupBy(row).pivot(key, list(columns)).agg(mean_if_complete(value)).orderBy(row)
