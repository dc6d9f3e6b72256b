"""Key and column audits: the checks a database would enforce on write.

Parquet tables carry no constraints, so primary keys, foreign keys, NOT NULL
and length limits are reported as tables of violations instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..functions.text import NA_SENTINEL, trim_spaces
from ..sources.workspace import Workspace

#: Keys (some 40 bytes each) that may be sent to every task.
MOST_SENT_KEYS = 500_000


def audit_primary_key(df: DataFrame, key: Sequence[str],
                      distinct_over: Sequence[str] | None = None,
                      null_checked: Sequence[str] | None = None,
                      workspace: Workspace | None = None) -> DataFrame:
    """Key groups that repeat or hold a null key column.

    One row per key value (nulls grouped together) with ``n_rows`` lines and
    ``n_distinct`` distinct rows over ``distinct_over`` (default: all
    columns), null equal to null and NaN equal to NaN.  A group with a single
    line is reported only if one of ``null_checked`` (default: every key
    column) is null in it.

    The first pass reads the key columns alone and stores the keys to report.  The
    second compares whole rows, but only those of these keys: the stored keys are
    sent to every task if they are few enough, else Spark joins them.
    """
    cols = list(distinct_over) if distinct_over is not None else df.columns
    any_null = F.lit(False)
    for k in (null_checked if null_checked is not None else key):
        any_null = any_null | F.col(k).isNull()
    names = [f"_key_{k}" for k in range(len(key))]
    found = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).where((F.col("n_rows") > 1) | any_null)
             .select(*[F.col(k).alias(name) for k, name in zip(key, names)]))
    stored = (workspace or Workspace(df.sparkSession)).write(found, "reported_keys")
    if stored.count() <= MOST_SENT_KEYS:
        stored = F.broadcast(stored)
    same = [F.col(k).eqNullSafe(F.col(name)) for k, name in zip(key, names)]
    return df.join(stored, same, "left_semi").groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.struct(*cols)).alias("n_distinct"))


def audit_foreign_key(child: DataFrame, parent: DataFrame, child_key: str,
                      parent_key: str) -> DataFrame:
    """Child rows whose key is absent from the parent; null keys are exempt (MATCH SIMPLE)."""
    parent_keys = parent.select(F.col(parent_key).alias("_parent_key")).distinct()
    return child.where(F.col(child_key).isNotNull()).join(
        parent_keys, F.col(child_key) == F.col("_parent_key"), "left_anti")


def _unpivot_counts(df: DataFrame, per_column: Mapping[str, Sequence[Column]],
                    measures: Sequence[str]) -> DataFrame:
    """One aggregate pass over ``df``, reshaped to one row per audited column."""
    exprs = []
    for name, values in per_column.items():
        for measure, value in zip(measures, values):
            exprs.append(value.cast("bigint").alias(f"{name}__{measure}"))
    wide = df.agg(*exprs)
    stacked = [
        F.struct(F.lit(name).alias("column_name"),
                 *[F.col(f"`{name}__{m}`").alias(m) for m in measures])
        for name in per_column
    ]
    return wide.select(F.inline(F.array(*stacked)))


def audit_text_columns(df: DataFrame, max_lengths: Mapping[str, int],
                       sentinel: str = NA_SENTINEL) -> DataFrame:
    """Per column: nulls, values equal to ``sentinel`` once spaces are trimmed, and
    values longer (in characters) than the column's limit."""
    per_column = {
        c: [F.count_if(F.col(c).isNull()),
            F.count_if(trim_spaces(c) == F.lit(sentinel)),
            F.count_if(F.char_length(F.col(c)) > F.lit(max_lengths[c]))]
        for c in df.columns
    }
    return _unpivot_counts(df, per_column, ["null_count", "na_count", "over_length_count"])


def audit_typed_columns(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Per column: nulls, NaN (floating columns only) and over-length strings."""
    types = {f.name: f.dataType for f in df.schema.fields}
    per_column = {}
    for c in df.columns:
        floating = isinstance(types[c], (FloatType, DoubleType))
        nan = F.count_if(F.isnan(F.col(c))) if floating else F.lit(0)
        over = (F.count_if(F.char_length(F.col(c)) > F.lit(max_lengths[c]))
                if c in max_lengths else F.lit(0))
        per_column[c] = [F.count_if(F.col(c).isNull()), nan, over]
    return _unpivot_counts(df, per_column, ["null_count", "nan_count", "over_length_count"])


def row_and_column_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, n_rows, n_columns`` for each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows",
            F.lit(len(df.columns)).cast("int").alias("n_columns"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
