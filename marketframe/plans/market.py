"""The quotes feed as a whole: price bars, deliveries and the breadth of the market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.quote_store import QUOTE_KEY
from ..sources.tables import MarketData
from ..sources.workspace import Workspace
from .quotes import current_quotes_of, version_history_of

BAR_KEY = ("ticker", "month")
#: Days that a new high or low is measured over: 52 weeks.
YEAR_DAYS = 364


def utc_day(moment: str) -> Column:
    """Day of a timestamp in UTC, as a number, whatever the session's time zone."""
    return F.floor(F.unix_micros(F.col(moment)) / F.lit(86_400_000_000))


def monthly_bars_of(current: DataFrame) -> DataFrame:
    """Open, high, low, close and volume of each ticker and month; missing prices are skipped."""
    day, month = F.col("date"), F.trunc("date", "month").alias("month")
    price = {c: F.nanvl(F.col(f"adj_{c}"), F.lit(None)) for c in ("open", "high", "low", "close", "volume")}
    types = dict(current.dtypes)
    price = {c: p.cast(types[f"adj_{c}"]) for c, p in price.items()}
    return current.groupBy("ticker", month).agg(
        F.min_by(price["open"], F.when(price["open"].isNotNull(), day)).alias("open"),
        F.max(price["high"]).alias("high"), F.min(price["low"]).alias("low"),
        F.max_by(price["close"], F.when(price["close"].isNotNull(), day)).alias("close"),
        F.sum(price["volume"]).alias("volume"), F.count("*").alias("n_days"))


def monthly_bars(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write and return the monthly price bars of every ticker, keyed on ticker and month."""
    current = current_quotes_of(MarketData(spark, data_dir).quotes)
    return (workspace or Workspace(spark)).write(monthly_bars_of(current), "monthly_bars", sort_by=BAR_KEY, key=BAR_KEY)


def delivery_report_of(quotes: DataFrame) -> DataFrame:
    """What each delivery file brought: new, late and restated quotes, and how many are still in use.

    A file's rows are counted as delivered; the other figures count versions,
    so exact repeats don't change them.
    """
    earlier = Window.partitionBy(*QUOTE_KEY).orderBy("ingested_at")
    versions = version_history_of(quotes).withColumn("_first", F.row_number().over(earlier) == 1)
    late = utc_day("ingested_at") > F.unix_date("date")
    brought = versions.groupBy("batch_id").agg(
        F.count_if("_first").alias("n_new"), F.count_if(F.col("_first") & late).alias("n_late"),
        F.count_if(~F.col("_first")).alias("n_restated"), F.count_if(F.col("valid_to").isNull()).alias("n_current"))
    rows = quotes.groupBy("batch_id").agg(F.count("*").alias("n_rows"), F.min("date").alias("first_date"),
                                          F.max("date").alias("last_date"))
    return rows.join(brought, "batch_id", "left").fillna(0, ["n_new", "n_late", "n_restated", "n_current"])


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every delivery file of the quotes feed."""
    return delivery_report_of(MarketData(spark, data_dir).quotes)


def market_breadth_of(current: DataFrame) -> DataFrame:
    """Per date, how many tickers rose, fell, or reached a new 52-week high or low.

    Quotes without a positive price are ignored.  A ticker has at most one quote
    a day, which bounds its window.
    """
    price = F.col("adj_close")
    priced = current.where(price.isNotNull() & ~F.isnan(price) & (price > 0)).select(
        "ticker", "date", "adj_close", F.unix_date("date").alias("_day"))
    ticker = Window.partitionBy("ticker").orderBy("_day")
    year = ticker.rangeBetween(-YEAR_DAYS, -1)
    before = F.lag("adj_close").over(ticker)
    old = F.min("_day").over(ticker.rowsBetween(Window.unboundedPreceding, Window.currentRow)) <= F.col("_day") - YEAR_DAYS
    marks = {"n_up": price > before, "n_down": price < before, "n_unchanged": price == before,
             "n_high": old & (price > F.max("adj_close").over(year)),
             "n_low": old & (price < F.min("adj_close").over(year))}
    return priced.select("date", *[mark.alias(name) for name, mark in marks.items()]).groupBy("date").agg(
        F.count("*").alias("n_tickers"), *[F.count_if(name).alias(name) for name in marks])


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breadth of the market on every date of the feed."""
    return market_breadth_of(current_quotes_of(MarketData(spark, data_dir).quotes))
