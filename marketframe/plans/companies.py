"""Company directory jobs: clean keyed company list, markets, audits and coverage.

The staged directory is all text.  Cleaning nulls the ``n/a`` sentinel,
trims spaces and leaves out lines that cannot be keyed; the result has one
row per ``(symbol, stock_mkt_name)``.  Coverage jobs compare that list with
the tickers of the quotes feed; the feed is reduced to its distinct tickers
(partially aggregated before the shuffle) before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import null_sentinel, parse_market_cap, trim_spaces
from ..operators.quality import audit_foreign_key, audit_primary_key, audit_text_columns
from ..operators.relational import anti_join, distinct_union, distinct_values, not_in
from ..sources.tables import LISTING_COLUMNS, MarketData
from ..sources.workspace import Workspace
from .constants import PRIMARY_MARKET, SYMBOL_LENGTH, TEXT_LENGTH

COMPANY_COLUMNS = ("symbol", "stock_mkt_name", "company_name", "market_cap_text", "sector",
                   "industry")
COMPANY_KEY = ("symbol", "stock_mkt_name")
SENTINEL_COLUMNS = ("symbol", "company_name", "market_cap_text", "sector", "industry")
TRIMMED_COLUMNS = ("stock_mkt_name", "company_name", "market_cap_text", "sector", "industry")


# ---------------------------------------------------------------- markets
def clean_markets(markets: DataFrame, primary: str = PRIMARY_MARKET) -> DataFrame:
    """Trimmed distinct market names, with the primary market present (case matters)."""
    names = markets.select(trim_spaces("stock_mkt_name").alias("stock_mkt_name"))
    seed = markets.sparkSession.range(1).select(F.lit(primary).alias("stock_mkt_name"))
    return distinct_union(names, seed)


# ---------------------------------------------------------------- staging to company list
def map_staged(listings: DataFrame, by: str = "name", *kept: str) -> DataFrame:
    """Staged directory lines in company-list layout.

    ``by="name"`` maps columns by meaning.  ``by="position"`` inserts a
    selection listing industry before sector into the declared column order,
    so the two trade places, as a positional insert does.  ``kept`` columns stay too.
    """
    sector, industry = ("sector", "industry") if by == "name" else ("industry", "sector")
    if by not in ("name", "position"):
        raise ValueError("by must be 'name' or 'position'")
    return listings.select(
        F.col("symbol"), F.col("exchange").alias("stock_mkt_name"),
        F.col("name").alias("company_name"), F.col("market_cap").alias("market_cap_text"),
        F.col(sector).alias("sector"), F.col(industry).alias("industry"), *kept)


def clean_companies(staged: DataFrame, trim_first: bool = False, *kept: str) -> DataFrame:
    """Null the ``n/a`` sentinel and trim spaces, in one projection.

    By default sentinels are nulled first, so a padded ``' n/a '`` survives
    as ``'n/a'``; ``trim_first=True`` trims first so it becomes null too.
    ``symbol`` is never trimmed, and ``kept`` columns are left as they are.
    """
    cols = {c: F.col(c) for c in COMPANY_COLUMNS}
    steps = [("trim", TRIMMED_COLUMNS), ("null", SENTINEL_COLUMNS)]
    if not trim_first:
        steps.reverse()
    for step, names in steps:
        for c in names:
            cols[c] = trim_spaces(cols[c]) if step == "trim" else null_sentinel(cols[c])
    return staged.select(*[cols[c].alias(c) for c in COMPANY_COLUMNS], *kept)


def company_master_split(listings: DataFrame, markets: DataFrame, by: str = "name",
                         trim_first: bool = False) -> tuple[DataFrame, DataFrame]:
    """Clean company list, and the staged lines left out of it with their reason.

    Lines are left out when the symbol is null or the market is not a known
    market.  Lines identical after cleaning count once; a key still carrying
    differing lines is left out entirely (reason ``key_conflict``).  Lines left
    out keep all their columns as staged.
    """
    staged = map_staged(listings.withColumn("_line", F.struct(*listings.columns)), by, "_line")
    cleaned = clean_companies(staged, trim_first, "_line")
    known = clean_markets(markets).select(F.col("stock_mkt_name").alias("_market"))
    marked = cleaned.join(known, F.col("stock_mkt_name") == F.col("_market"), "left") \
        .withColumn("reason", F.when(F.col("symbol").isNull(), F.lit("null_symbol"))
                    .when(F.col("_market").isNull(), F.lit("unknown_market"))).drop("_market")
    valid = marked.where(F.col("reason").isNull())
    rest = F.struct(*[c for c in COMPANY_COLUMNS if c not in COMPANY_KEY])
    per_key = valid.groupBy(*COMPANY_KEY).agg(F.min(rest).alias("_low"), F.max(rest).alias("_high"))
    agree = F.col("_low").eqNullSafe(F.col("_high"))
    good = per_key.where(agree).select(*COMPANY_KEY, "_low.*")
    conflicts = valid.join(per_key.where(~agree), list(COMPANY_KEY), "left_semi") \
        .withColumn("reason", F.lit("key_conflict"))
    left_out = marked.where(F.col("reason").isNotNull()).unionByName(conflicts)
    return good, left_out.select("_line.*", "reason")


def company_view_of(companies: DataFrame) -> DataFrame:
    """The company list with ``mkt_cap_usd`` parsed from ``market_cap_text``."""
    return companies.withColumn("mkt_cap_usd", parse_market_cap("market_cap_text"))


def load_company_list(spark: SparkSession, data_dir: str, workspace: Workspace, by: str = "name",
                      trim_first: bool = False) -> DataFrame:
    """Seed the markets table, then write the company list and its quarantine."""
    md = MarketData(spark, data_dir)
    markets = workspace.write(clean_markets(md.markets), "stock_mkt", key=["stock_mkt_name"])
    good, quarantine = company_master_split(md.listings, markets, by, trim_first)
    workspace.write(quarantine, "company_list_quarantine")
    return workspace.write(good, "company_list", sort_by=COMPANY_KEY, key=COMPANY_KEY)


def clean_company_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean company list, computed without writing it (see :func:`company_master`)."""
    md = MarketData(spark, data_dir)
    return company_master_split(md.listings, md.markets)[0]


# ---------------------------------------------------------------- jobs
def company_master(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Clean keyed company list (columns mapped by name), written as ``company_list``."""
    return load_company_list(spark, data_dir, workspace or Workspace(spark))


def company_master_as_run(spark: SparkSession, data_dir: str,
                          workspace: Workspace | None = None) -> DataFrame:
    """Company list loaded by position, so sector and industry trade places."""
    return load_company_list(spark, data_dir, workspace or Workspace(spark), by="position")


def company_master_trim_first(spark: SparkSession, data_dir: str,
                              workspace: Workspace | None = None) -> DataFrame:
    """Company list with spaces trimmed before sentinels are nulled."""
    return load_company_list(spark, data_dir, workspace or Workspace(spark), trim_first=True)


def company_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean company list with numeric market capitalization in US dollars."""
    return company_view_of(clean_company_list(spark, data_dir))


def parse_market_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct staged market-cap text and its value in US dollars."""
    caps = MarketData(spark, data_dir).listings.select("market_cap") \
        .where(F.col("market_cap").isNotNull()).distinct()
    return caps.withColumn("mkt_cap_usd",
                           parse_market_cap(trim_spaces(null_sentinel("market_cap"))))


def reset_markets(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Empty and rewrite the markets table with trimmed names and the primary market."""
    ws = workspace or Workspace(spark)
    return ws.write(clean_markets(MarketData(spark, data_dir).markets), "stock_mkt",
                    key=["stock_mkt_name"])


def audit_company_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-list key groups with several staged lines or a null symbol."""
    cleaned = clean_companies(map_staged(MarketData(spark, data_dir).listings))
    return audit_primary_key(cleaned, COMPANY_KEY, null_checked=["symbol"]) \
        .withColumnRenamed("n_rows", "n_lines")


def audit_company_market_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines whose trimmed market is not a trimmed name of the markets table."""
    md = MarketData(spark, data_dir)
    lines = md.listings.select(trim_spaces("exchange").alias("stock_mkt_name"))
    known = md.markets.select(trim_spaces("stock_mkt_name").alias("stock_mkt_name"))
    orphans = audit_foreign_key(lines, known, "stock_mkt_name", "stock_mkt_name")
    return orphans.groupBy("stock_mkt_name").agg(F.count(F.lit(1)).alias("n_lines"))


def audit_company_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, sentinels and over-length values per staged column, before the load."""
    limits = {c: TEXT_LENGTH for c in LISTING_COLUMNS}
    limits.update(symbol=SYMBOL_LENGTH, exchange=SYMBOL_LENGTH)
    return audit_text_columns(MarketData(spark, data_dir).listings, limits)


def company_names_like(spark: SparkSession, data_dir: str, pattern: str = "%Tech%") -> DataFrame:
    """Distinct company names matching a case-sensitive LIKE pattern."""
    names = clean_company_list(spark, data_dir).select("company_name")
    return names.where(F.col("company_name").like(pattern)).distinct()


def company_names_ending_inc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean company names that end with ``Inc.``."""
    return company_names_like(spark, data_dir, "%Inc.")


def dual_listed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols listed on two or more markets, with the sorted list of markets."""
    per_symbol = clean_company_list(spark, data_dir).groupBy("symbol").agg(
        F.count_distinct("stock_mkt_name").alias("n_markets"),
        F.array_sort(F.collect_set("stock_mkt_name")).alias("markets"))
    return per_symbol.where(F.col("n_markets") >= 2)


def _quoted_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_values(MarketData(spark, data_dir).quotes, "ticker")


def _primary_symbols(companies: DataFrame) -> DataFrame:
    return companies.where(F.col("stock_mkt_name") == F.lit(PRIMARY_MARKET)).select("symbol")


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known ticker: listed on the primary market, on another market, quoted."""
    flags = clean_company_list(spark, data_dir).groupBy("symbol").agg(
        F.max(F.col("stock_mkt_name") == F.lit(PRIMARY_MARKET)).alias("on_harbor"),
        F.max(F.col("stock_mkt_name") != F.lit(PRIMARY_MARKET)).alias("on_other_market"))
    quoted = _quoted_tickers(spark, data_dir).withColumn("quoted", F.lit(True))
    joined = flags.join(quoted, F.col("symbol") == F.col("ticker"), "full")
    return joined.select(
        F.coalesce("ticker", "symbol").alias("ticker"),
        F.coalesce("on_harbor", F.lit(False)).alias("on_harbor"),
        F.coalesce("on_other_market", F.lit(False)).alias("on_other_market"),
        F.coalesce("quoted", F.lit(False)).alias("quoted"))


def listed_not_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-market symbols with no quote at all."""
    symbols = _primary_symbols(clean_company_list(spark, data_dir)).distinct()
    return anti_join(symbols, "symbol", MarketData(spark, data_dir).quotes, "ticker")


def listed_not_quoted_null_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`listed_not_quoted`, with ``NOT IN`` semantics over the quoted tickers."""
    symbols = _primary_symbols(clean_company_list(spark, data_dir)).distinct()
    return not_in(symbols, "symbol", _quoted_tickers(spark, data_dir), "ticker")


def quoted_not_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted tickers absent from the primary market's company list."""
    listed = _primary_symbols(clean_company_list(spark, data_dir))
    return anti_join(_quoted_tickers(spark, data_dir), "ticker", listed, "symbol")


def quoted_not_listed_null_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted tickers not in the primary market's staged symbols, ``NOT IN`` semantics;
    a placeholder line (symbol ``n/a``) on that market empties the answer."""
    listings = MarketData(spark, data_dir).listings
    staged = listings.where(trim_spaces("exchange") == F.lit(PRIMARY_MARKET)) \
        .select(null_sentinel("symbol").alias("symbol")).distinct()
    return not_in(_quoted_tickers(spark, data_dir), "ticker", staged, "symbol")


def all_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct ticker of the company list or the quotes feed."""
    symbols = clean_company_list(spark, data_dir).select(F.col("symbol").alias("ticker"))
    return distinct_union(symbols, _quoted_tickers(spark, data_dir))


def coverage_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: listed symbols, how many are quoted and how many are not."""
    quoted = _quoted_tickers(spark, data_dir).withColumn("_quoted", F.lit(True))
    listed = clean_company_list(spark, data_dir).select("stock_mkt_name", "symbol").distinct()
    marked = listed.join(quoted, F.col("symbol") == F.col("ticker"), "left")
    counts = marked.groupBy("stock_mkt_name").agg(
        F.count(F.lit(1)).alias("n_symbols"), F.count_if(F.col("_quoted")).alias("n_quoted"))
    return counts.withColumn("n_unquoted", F.col("n_symbols") - F.col("n_quoted"))
