"""Relational building blocks: anti-joins, membership tests, unions, ties, ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import Workspace


def distinct_values(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """The distinct values of one column (map-side deduplicated before the shuffle)."""
    return df.select(F.col(column).alias(alias or column)).distinct()


def anti_join(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` whose value has no equal in ``right`` (nulls never match).

    The right side is reduced to distinct values first, so the join's build
    side stays small even when ``right`` is a large fact table.
    """
    keys = distinct_values(right, right_col, "_anti_key")
    return left.join(keys, F.col(left_col) == F.col("_anti_key"), "left_anti")


def not_in(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """SQL ``left_col NOT IN (SELECT right_col FROM right)`` under three-valued logic.

    * empty ``right``: every row of ``left`` qualifies, a null value included;
    * a null in ``right``: no row qualifies;
    * otherwise: rows with a non-null value that ``right`` does not contain.

    Written as a plain anti-join gated by one scalar subquery over ``right``,
    which scales with any size of ``right``; the planner's own null-aware
    anti-join needs the subquery side to be broadcast.
    """
    stats = right.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(right_col).isNull()).alias("n_null"),
    )
    is_empty = stats.select(F.col("n") == 0).scalar()
    has_null = stats.select(F.col("n_null") > 0).scalar()
    matched = anti_join(left.where(F.col(left_col).isNotNull()), left_col, right, right_col)
    return matched.where(~has_null & ~is_empty).unionByName(left.where(is_empty))


def distinct_union(*parts: DataFrame) -> DataFrame:
    """``SELECT ... UNION SELECT ...``: stack by position, then deduplicate."""
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.distinct()


def rows_at_extreme(df: DataFrame, column: str, largest: bool = False) -> DataFrame:
    """Rows whose ``column`` equals its overall minimum (or maximum), ties kept.

    The extreme is a scalar subquery, planned once and fed to the filter, so
    the filter can reach the Parquet scan.
    """
    agg = F.max(column) if largest else F.min(column)
    return df.where(F.col(column) == df.agg(agg).scalar())


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add consecutive positions 1..n in the total order ``order``, without one task.

    Rows are range-partitioned and sorted on ``order``; the id Spark assigns
    within each sorted partition gives the local rank, and a prefix sum of the
    per-partition counts (one row per partition) gives each partition's
    offset.  The sorted rows are stored first: range borders come from a sample,
    so counts and rows must stem from one and the same partitioning.
    ``order`` must be a total order for positions to be unique.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranked = Workspace(spark).write(ranked, "ranked")
    ranked = ranked.withColumn("_part", F.shiftright(F.col("_mid"), 33)) \
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    out = ranked.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1)) \
        .drop("_mid", "_part", "_local", "_offset")


def first_rows(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with positions 1..n (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def last_rows(df: DataFrame, descending: Sequence[Column], n: int) -> DataFrame:
    """The last ``n`` rows of a total order, given as that order reversed (a top-k)."""
    return df.orderBy(*descending).limit(n)


def align_series(*series: DataFrame, on: str = "date") -> DataFrame:
    """Combine wide series on their ``on`` column, keeping every date of any of them."""
    out = series[0]
    for s in series[1:]:
        out = out.join(s, on, "full")
    return out


def drop_last_rows(df: DataFrame, descending: Sequence[Column], n: int = 1) -> DataFrame:
    """All rows but one copy of each of the last ``n`` rows of a total order.

    ``descending`` is that order reversed.  The last rows are a top-k of at
    most ``n`` rows.  Rows equal to one of them are set aside, and the copies
    beyond those to drop are put back; the other rows aren't shuffled.
    """
    names = df.columns
    last = df.orderBy(*descending).limit(n).groupBy(*names).agg(F.count(F.lit(1)).alias("_drop"))
    last = F.broadcast(last.toDF(*[f"_last_{c}" for c in names], "_drop"))
    # The hash makes it a hash join; the null-safe comparison decides.
    equal = F.xxhash64(*names) == F.xxhash64(*[f"_last_{c}" for c in names])
    for c in names:
        equal = equal & F.col(c).eqNullSafe(F.col(f"_last_{c}"))
    copies = df.join(last, equal).groupBy(*names, "_drop").agg(F.count(F.lit(1)).alias("_n"))
    back = copies.where("_n > _drop").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_n") - F.col("_drop"))))
    rest = df.join(last, equal, "left").where(F.col("_drop").isNull())
    return rest.select(*names).unionByName(back.select(*names))


def mean_if_complete(value: str) -> Column:
    """Mean of the group's values, null if any of them is null."""
    return F.when(F.count(value) == F.count(F.lit(1)), F.avg(value))
