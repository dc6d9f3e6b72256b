"""Quotes feed jobs: keyed current quotes, listing ranges, audits and daily returns.

The feed repeats and corrects rows, and one symbol may hold a large share of
all rows.  Every aggregate here groups by ``(ticker, date)`` or combines
partial results per task before shuffling by ticker, so a hot ticker is
spread over many tasks.  After latest-version selection a ticker has at most
one row per trading day, which bounds the per-ticker windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.prices import widen_price
from ..functions.text import NA_SENTINEL
from ..operators.performance import approx_quartiles
from ..operators.quality import audit_primary_key, audit_typed_columns, row_and_column_counts
from ..operators.relational import first_rows as top_rows
from ..operators.relational import rows_at_extreme, with_position
from ..operators.timeseries import period_returns
from ..operators.versions import latest_versions
from ..sources.quote_store import QUOTE_KEY, VERSION_ORDER, QuoteStore
from ..sources.tables import QUOTES, SOURCE_TABLES, MarketData, table_path
from ..sources.workspace import Workspace
from .companies import company_view_of, clean_company_list
from .constants import PRIMARY_MARKET, SYMBOL_LENGTH


def current_quotes_of(quotes: DataFrame, *columns: str) -> DataFrame:
    """Latest delivered version of each ``(ticker, date)``.

    With ``columns``, only these are read, shuffled and returned beside the key.
    """
    if columns:
        quotes = quotes.select(*QUOTE_KEY, *VERSION_ORDER, *columns)
    latest = latest_versions(quotes, QUOTE_KEY, VERSION_ORDER)
    return latest.drop(*VERSION_ORDER) if columns else latest


def listing_range_of(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_dates"))


# ---------------------------------------------------------------- jobs
def quote_upsert(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Merge every not-yet-merged batch of the feed into the keyed quotes table."""
    store = QuoteStore(workspace or Workspace(spark))
    store.merge_pending(MarketData(spark, data_dir).quotes)
    return store.read()


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of each source table, as a check after every load.

    The files' own schemas are read, so a column added to a file is counted.
    """
    return row_and_column_counts(
        {name: spark.read.parquet(table_path(data_dir, name)) for name in SOURCE_TABLES})


def listing_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last quoted date and number of quoted dates per ticker."""
    return listing_range_of(MarketData(spark, data_dir).quotes)


def listing_range_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ranges ordered by first date, then ticker, with positions 1..n."""
    ranges = listing_range(spark, data_dir)
    out = with_position(ranges, [F.col("first_date"), F.col("ticker")])
    return out.select("position", "ticker", "first_date", "last_date", "n_dates")


def first_listed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers quoted on the feed's earliest date, ties kept."""
    quotes = MarketData(spark, data_dir).quotes.select("ticker", "date")
    return rows_at_extreme(quotes, "date").distinct()


def last_listed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers whose first quoted date is the latest first date, ties kept."""
    ranges = listing_range(spark, data_dir)
    return rows_at_extreme(ranges, "first_date", largest=True).select(
        "ticker", "first_date", "last_date")


def rows_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows, distinct dates and redelivered extras per ticker."""
    counts = MarketData(spark, data_dir).quotes.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("date").alias("n_dates"))
    return counts.withColumn("n_extra", F.col("n_rows") - F.col("n_dates"))


def distinct_ticker_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct tickers (a null ticker counts as one value)."""
    tickers = MarketData(spark, data_dir).quotes.select("ticker").distinct()
    return tickers.agg(F.count(F.lit(1)).alias("n_tickers"))


def approx_distinct_tickers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tickers, one mergeable sketch per task."""
    quotes = MarketData(spark, data_dir).quotes
    return quotes.agg(F.approx_count_distinct("ticker", rsd).cast("bigint").alias("approx_tickers"))


def quote_date_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest date and row count of the whole feed."""
    return MarketData(spark, data_dir).quotes.agg(
        F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.count(F.lit(1)).alias("n_rows"))


def audit_quote_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(ticker, date)`` keys that repeat or are null, with their distinct versions."""
    return audit_primary_key(MarketData(spark, data_dir).quotes, QUOTE_KEY)


def audit_quote_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaN and over-length tickers in every column of the feed."""
    return audit_typed_columns(MarketData(spark, data_dir).quotes, {"ticker": SYMBOL_LENGTH})


def first_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` current quotes in key order, as a load check.

    The ``n`` smallest keys are found from the two key columns alone; only
    their versions are then resolved, so the full rows of the feed are never
    shuffled.  The key list (at most ``n`` rows) is broadcast.
    """
    quotes = MarketData(spark, data_dir).quotes
    keys = quotes.select("ticker", "date").distinct().orderBy("ticker", "date").limit(n)
    wanted = quotes.join(F.broadcast(keys), ["ticker", "date"], "left_semi")
    current = current_quotes_of(wanted, "adj_close")
    top = top_rows(current.select("ticker", "date", "adj_close"),
                   [F.col("ticker"), F.col("date")], n)
    return top.select("position", "ticker", "date", "adj_close")


def daily_returns_of(current: DataFrame) -> DataFrame:
    prices = current.select("ticker", "date", widen_price("adj_close").alias("adj_close"))
    return period_returns(prices, key="ticker").select("ticker", "date", "ret")


def daily_simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily simple returns of every ticker from its current adjusted closes."""
    return daily_returns_of(current_quotes_of(MarketData(spark, data_dir).quotes, "adj_close"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every ticker's daily returns."""
    return approx_quartiles(daily_simple_returns(spark, data_dir), key="ticker")


def yearly_close_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, mean and highest adjusted close per ticker and calendar year (current quotes)."""
    current = current_quotes_of(MarketData(spark, data_dir).quotes, "adj_close")
    prices = current.select("ticker", F.year("date").alias("year"),
                            widen_price("adj_close").alias("adj_close"))
    return prices.groupBy("ticker", "year").agg(
        F.min("adj_close").alias("min_close"), F.avg("adj_close").alias("avg_close"),
        F.max("adj_close").alias("max_close"), F.count("adj_close").alias("n_prices"))


def quote_gaps_of(quotes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Runs of trading days without a quote between a ticker's first and last quoted date.

    Every date that occurs is placed among the trading days once; that table
    is bounded by the calendar.  A ticker's gaps then lie between neighbours
    of its quoted trading days, so no ticker-by-day grid is built.
    """
    quoted = quotes.select("ticker", "date").distinct()
    by_date = Window.orderBy("date")
    day = F.when(F.col("trading"), F.col("date"))
    days = (calendar.select("date", (F.col("trading") == 1).alias("trading"))
            .unionByName(quoted.select("date").distinct().withColumn("trading", F.lit(False)))
            .groupBy("date").agg(F.max("trading").alias("trading"))
            .select("date", "trading", F.count_if("trading").over(
                        by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n_upto"),
                    F.max(day).over(by_date.rowsBetween(Window.unboundedPreceding, -1)).alias("day_before"),
                    F.min(day).over(by_date.rowsBetween(1, Window.unboundedFollowing)).alias("day_after")))
    ticker = Window.partitionBy("ticker")
    ends = F.col("date").isin(F.col("_first"), F.col("_last"))
    kept = (quoted.join(F.broadcast(days), "date")
            .withColumn("_first", F.min("date").over(ticker)).withColumn("_last", F.max("date").over(ticker))
            .where(F.col("trading") | ends))
    before = ticker.orderBy("date")
    n_days = F.col("n_upto") - F.col("trading").cast("int") - F.lag("n_upto").over(before)
    return kept.select("ticker", F.lag("day_after").over(before).alias("gap_start"),
                       F.col("day_before").alias("gap_end"), n_days.alias("n_days")).where("n_days > 0")


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading halts and delivery gaps of every ticker."""
    md = MarketData(spark, data_dir)
    return quote_gaps_of(md.quotes, md.calendar)


def version_history_of(quotes: DataFrame) -> DataFrame:
    """Every delivered version of each quote and the moment the next one replaced it."""
    versions = latest_versions(quotes, (*QUOTE_KEY, "ingested_at"), ("batch_id",))
    following = Window.partitionBy(*QUOTE_KEY).orderBy("ingested_at")
    return versions.withColumn("valid_to", F.lead("ingested_at").over(following))


def quote_version_history(spark: SparkSession, data_dir: str,
                          workspace: Workspace | None = None) -> DataFrame:
    """Write and return all quote versions with their time spans, for analyses as of a past moment."""
    return (workspace or Workspace(spark)).write(
        version_history_of(MarketData(spark, data_dir).quotes), "eod_quotes_history",
        sort_by=QUOTE_KEY, key=(*QUOTE_KEY, "ingested_at"))


def rebuilt_closes_of(current: DataFrame) -> DataFrame:
    """Adjusted closes recomputed from closes, splits and dividends, against the delivered ones.

    A quote's step is the part of the price that its dividend and split leave;
    a close is adjusted by the steps of all later quotes.
    """
    names = ("close", "ex_dividend", "split_ratio", "adj_close")
    prices = current.select("ticker", "date", *[widen_price(c).alias(c) for c in names])
    earlier = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    # Latest first, so the running product needs one pass.
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    base = F.last(F.when(F.col("close") > 0, F.col("close")), ignorenulls=True).over(earlier)
    left = F.coalesce(F.lit(1.0) - F.col("ex_dividend") / base, F.lit(1.0))
    split = F.when(F.col("split_ratio") > 0, F.col("split_ratio")).otherwise(F.lit(1.0))
    factors = prices.withColumn("_step", left / split).withColumn(
        "factor", F.coalesce(F.product("_step").over(later), F.lit(1.0)))
    rebuilt = factors.withColumn("rebuilt_close", F.col("close") * F.col("factor"))
    return rebuilt.select("ticker", "date", "factor", "rebuilt_close",
                          F.try_divide("adj_close", "rebuilt_close").alias("ratio"))


def rebuild_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed adjusted closes of all current quotes, to expose missing splits."""
    return rebuilt_closes_of(current_quotes_of(
        MarketData(spark, data_dir).quotes, "close", "ex_dividend", "split_ratio", "adj_close"))


def purge_unlisted_quotes(spark: SparkSession, data_dir: str,
                          workspace: Workspace | None = None) -> DataFrame:
    """Delete the stored quotes of tickers that no directory line names, on any market."""
    store = QuoteStore(workspace or Workspace(spark))
    md = MarketData(spark, data_dir)
    store.merge_pending(md.quotes)
    listed = md.listings.where(F.col("symbol") != NA_SENTINEL).select(F.col("symbol").alias("ticker"))
    store.keep_tickers(listed.distinct())
    return store.read()


# ---------------------------------------------------------------- null-sector quotes
NULL_SECTOR_TABLE = "eod_quotes_harbor_null_sector"


def null_sector_quotes_of(companies: DataFrame, quotes: DataFrame) -> DataFrame:
    """Current quotes of primary-market companies without a sector, with name and market cap.

    The feed is first reduced to the matching tickers (a semi-join against
    the small company side), so only their versions are deduplicated.
    """
    firms = company_view_of(companies).where(
        (F.col("stock_mkt_name") == F.lit(PRIMARY_MARKET)) & F.col("sector").isNull()
    ).select("symbol", "company_name", "mkt_cap_usd")
    wanted = quotes.join(firms.select(F.col("symbol").alias("ticker")), "ticker", "left_semi")
    current = current_quotes_of(wanted)
    joined = current.join(firms, F.col("ticker") == F.col("symbol"), "inner")
    return joined.select("ticker", "date", "company_name", "mkt_cap_usd", "adj_open", "adj_high",
                         "adj_low", "adj_close", "adj_volume")


def store_null_sector_quotes(spark: SparkSession, data_dir: str, workspace: Workspace) -> DataFrame:
    md = MarketData(spark, data_dir)
    rows = null_sector_quotes_of(clean_company_list(spark, data_dir), md.table(QUOTES))
    return workspace.write(rows, NULL_SECTOR_TABLE, sort_by=QUOTE_KEY, key=QUOTE_KEY)


def null_sector_quotes(spark: SparkSession, data_dir: str,
                       workspace: Workspace | None = None) -> DataFrame:
    """Write and return the keyed null-sector quotes table."""
    return store_null_sector_quotes(spark, data_dir, workspace or Workspace(spark))


def null_sector_report(spark: SparkSession, data_dir: str,
                       workspace: Workspace | None = None) -> DataFrame:
    """Listing range of the null-sector companies, marking the first and last listed."""
    stored = store_null_sector_quotes(spark, data_dir, workspace or Workspace(spark))
    ranges = stored.groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_dates"))
    earliest = ranges.agg(F.min("first_date")).scalar()
    latest = ranges.agg(F.max("first_date")).scalar()
    return ranges.withColumn("listed_first", F.col("first_date") == earliest) \
        .withColumn("listed_last", F.col("first_date") == latest)


def quote_date_parts(spark: SparkSession, data_dir: str,
                     workspace: Workspace | None = None) -> DataFrame:
    """Stored null-sector quotes with integer year, month and day."""
    stored = store_null_sector_quotes(spark, data_dir, workspace or Workspace(spark))
    return stored.select("ticker", "date", F.year("date").alias("y"), F.month("date").alias("m"),
                         F.dayofmonth("date").alias("d"))
