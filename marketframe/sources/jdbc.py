"""Reading window prices from a relational database over JDBC.

One query unions index and stock closes of the window; the database
evaluates the date filter and the ``UNION`` (duplicate rows removed there),
and Spark reads the result in parallel, split on the date column.
Credentials are passed by the caller as options, never stored here.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def window_prices_query(start: dt.date, end: dt.date, indices: str = "eod_indices",
                        quotes: str = "eod_quotes") -> str:
    """The union query sent to the database, ``ticker`` named ``symbol``."""
    return (f"SELECT symbol, date, adj_close FROM {indices} "
            f"WHERE date BETWEEN '{start.isoformat()}' AND '{end.isoformat()}' "
            f"UNION SELECT ticker, date, adj_close FROM {quotes} "
            f"WHERE date BETWEEN '{start.isoformat()}' AND '{end.isoformat()}'")


def jdbc_options(url: str, start: dt.date, end: dt.date, num_partitions: int,
                 credentials: Mapping[str, str] | None = None, **tables: str) -> dict[str, str]:
    """Options of a parallel JDBC read of the window prices, split on ``date``."""
    options = {
        "url": url,
        "dbtable": f"({window_prices_query(start, end, **tables)}) window_prices",
        "partitionColumn": "date",
        "lowerBound": start.isoformat(),
        "upperBound": (end + dt.timedelta(days=1)).isoformat(),
        "numPartitions": str(num_partitions),
    }
    options.update(credentials or {})
    return options


def read_window_prices(spark: SparkSession, url: str, start: dt.date, end: dt.date,
                       num_partitions: int = 8, credentials: Mapping[str, str] | None = None,
                       **tables: str) -> DataFrame:
    """Window prices as ``(symbol string, date date, adj_close double)`` from a database."""
    df = spark.read.format("jdbc").options(
        **jdbc_options(url, start, end, num_partitions, credentials, **tables)).load()
    return df.select(F.col("symbol").cast("string"), F.col("date").cast("date"),
                     F.col("adj_close").cast("double"))
