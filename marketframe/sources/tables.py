"""Source tables of the market data set, read from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder below ``data_dir``.  Reads are
lazy, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTES = "eod_quotes"
LISTINGS = "company_listings"
MARKETS = "stock_mkt"
INDICES = "eod_indices"
CALENDAR = "custom_calendar"

SOURCE_TABLES = (QUOTES, LISTINGS, MARKETS, INDICES, CALENDAR)

# Columns of the quotes feed, in stored order.
QUOTE_COLUMNS = (
    "ticker", "date", "open", "high", "low", "close", "volume", "ex_dividend",
    "split_ratio", "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume",
    "ingested_at", "batch_id",
)

# Columns of the staged company directory, in stored order.
LISTING_COLUMNS = (
    "symbol", "name", "last_sale", "market_cap", "ipo_year", "sector", "industry",
    "summary_quote", "blank", "exchange",
)


# Declared layouts of the source tables; reads skip schema inference.
SCHEMAS = {
    QUOTES: T.StructType(
        [T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType())]
        + [T.StructField(c, T.FloatType()) for c in ("open", "high", "low", "close")]
        + [T.StructField("volume", T.DoubleType())]
        + [T.StructField(c, T.FloatType()) for c in ("ex_dividend", "split_ratio", "adj_open",
                                                      "adj_high", "adj_low", "adj_close")]
        + [T.StructField("adj_volume", T.DoubleType()),
           T.StructField("ingested_at", T.TimestampType()),
           T.StructField("batch_id", T.LongType())]),
    LISTINGS: T.StructType([T.StructField(c, T.StringType()) for c in LISTING_COLUMNS]),
    MARKETS: T.StructType([T.StructField("stock_mkt_name", T.StringType())]),
    INDICES: T.StructType(
        [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType())]
        + [T.StructField(c, T.DoubleType())
           for c in ("open", "high", "low", "close", "adj_close", "volume")]),
    CALENDAR: T.StructType(
        [T.StructField("date", T.DateType())]
        + [T.StructField(c, T.IntegerType()) for c in ("y", "m", "d")]
        + [T.StructField("dow", T.StringType()), T.StructField("trading", T.IntegerType()),
           T.StructField("eom", T.IntegerType())]),
}


def literal_rows(spark: SparkSession, rows, schema: T.StructType) -> DataFrame:
    """A small DataFrame of literal rows, built inside the JVM (no Python task)."""
    parts = [spark.range(1).select(*[F.lit(v).cast(f.dataType).alias(f.name)
                                     for v, f in zip(row, schema.fields)]) for row in rows]
    if not parts:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in schema.fields])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


class MarketData:
    """The five source tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    @property
    def quotes(self) -> DataFrame:
        return self.table(QUOTES)

    @property
    def listings(self) -> DataFrame:
        return self.table(LISTINGS)

    @property
    def markets(self) -> DataFrame:
        return self.table(MARKETS)

    @property
    def indices(self) -> DataFrame:
        return self.table(INDICES)

    @property
    def calendar(self) -> DataFrame:
        return self.table(CALENDAR)
