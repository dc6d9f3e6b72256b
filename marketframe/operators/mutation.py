"""Row updates and deletes as projections and filters.

Parquet files are immutable, so an ``UPDATE`` becomes a projection that
rewrites the matching rows' columns, and a ``DELETE`` a filter that keeps
the rest; the result is written as a new version of the table.  Both run
in one pass without a shuffle, and several updates fuse into one projection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, assignments: Mapping[str, Column],
                 condition: Column | None = None) -> DataFrame:
    """``UPDATE df SET col = expr, ... [WHERE condition]``.

    Every expression sees the row as it was before the update, as in SQL.
    A row whose condition is unknown (null) is left unchanged.
    """
    hit = F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(hit, e).otherwise(F.col(c)) for c, e in assignments.items()})


def delete_where(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """``DELETE FROM df [WHERE condition]``: keep rows whose condition is false or unknown."""
    if condition is None:
        return df.limit(0)
    return df.where(~F.coalesce(condition, F.lit(False)))
