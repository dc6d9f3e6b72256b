"""Load jobs: company directory files into staging, quote dumps into the quotes table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ..sources.csv import read_company_directory, read_price_export, read_quote_csv
from ..sources.workspace import Workspace

STAGING_TABLE = "_temp_company_list"
QUOTES_TABLE = "eod_quotes"


def load_company_directory(spark: SparkSession, files: Mapping[str, str],
                           workspace: Workspace) -> DataFrame:
    """Empty the all-text staging table and load every market's directory file into it."""
    return workspace.write(read_company_directory(spark, files), STAGING_TABLE, mode="overwrite")


def load_quote_dump(spark: SparkSession, paths: str | Sequence[str],
                    workspace: Workspace) -> DataFrame:
    """Bulk-load quote dumps against the declared schema into the quotes table.

    A malformed line fails the whole load before anything is replaced.
    """
    return workspace.write(read_quote_csv(spark, paths), QUOTES_TABLE, mode="overwrite")


def read_daily_price_export(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """A daily-price export file with inferred types (``NA`` is missing)."""
    return read_price_export(spark, paths)
