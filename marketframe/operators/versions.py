"""Latest-version selection for feeds that redeliver and correct rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    The maximum of a struct is a mergeable aggregate, so every task first
    keeps only its own latest row per key and the shuffle carries one row per
    key and task; a key redelivered many times costs no more than one
    delivered once.  Rows tied on the whole ``order`` tuple are told apart by
    their remaining columns in table order (null lowest, NaN highest), so the
    pick never depends on how rows are split into tasks or batches.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    value_cols = list(order) + rest
    picked = df.groupBy(*key).agg(F.max(F.struct(*value_cols)).alias("_latest"))
    return picked.select(*key, *[F.col(f"_latest.{c}").alias(c) for c in value_cols]) \
        .select(*df.columns)


def merge_latest(current: DataFrame, incoming: DataFrame, key: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``current``: per key, the later of the two versions wins.

    Merging a batch twice, or merging batches in any grouping, gives the same
    result, because the newest version of a key never loses.
    """
    return latest_versions(current.unionByName(incoming), key, order)
