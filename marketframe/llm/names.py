"""Keep the columns of a caller's table apart from those that an operator adds."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame


def on_plain_names(rows: DataFrame, used: Sequence[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` applied to ``rows`` with its columns numbered, except those ``used`` by it.

    So no column can clash with a name that ``work`` adds.  The result has the columns of
    ``rows`` under their own names, whatever else ``work`` returns.
    """
    names = [c if c in used else f"column_{k}" for k, c in enumerate(rows.columns)]
    return work(rows.toDF(*names)).select(*names).toDF(*rows.columns)
