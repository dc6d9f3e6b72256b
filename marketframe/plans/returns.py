"""From daily quotes and index levels to a gap-filled panel of monthly returns.

Plan, for all symbols at once:

1. ``window_prices``: index and stock closes of the analysis window (the date
   filter reaches the Parquet scan), identical rows once, the benchmark's
   missing first day appended.
2. ``dedupe``: one price per ``(symbol, date)``, the mean of its delivered
   prices.  Grouping on symbol *and* date spreads a hot symbol over all tasks.
3. ``series``: one stored row per symbol with its row counts and month-end
   prices, from which everything below comes.
   ``completeness``: rows per symbol against the number of periods.
4. ``grid``: one row per kept symbol and month-end, exact-date prices.
5. ``filled``: gaps of at most ``maxgap`` periods carried forward.
6. ``returns``: simple returns per symbol, the first period dropped.

Steps 4-6 run on windows partitioned by symbol over at most one row per
period, so their size is bounded by the calendar whatever the raw feed holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.prices import widen_price
from ..operators.relational import drop_last_rows as drop_last
from ..operators.relational import last_rows as bottom_rows
from ..operators.timeseries import (align_calendar, completeness, dedupe_mean, fill_forward,
                                    gap_profile, max_by_key, period_ends, period_returns,
                                    period_series, pivot_wide, screen_extremes)
from ..sources.csv import read_wide_csv, write_wide_csv
from ..sources.tables import MarketData, literal_rows
from ..sources.workspace import Workspace
from .constants import (BENCHMARK_FIRST_DAY, COMPLETENESS_THRESHOLD, MAXGAP, WINDOW_END,
                        WINDOW_START)
from .quotes import current_quotes_of

WIDE_EXPORT = "monthly_returns_wide_csv"

PRICE_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()),
                             T.StructField("date", T.DateType()),
                             T.StructField("adj_close", T.DoubleType())])


def window_prices_of(indices: DataFrame, quote_prices: DataFrame, start=WINDOW_START,
                     end=WINDOW_END, appended=(BENCHMARK_FIRST_DAY,)) -> DataFrame:
    """Index and stock closes in ``[start, end]`` as ``(symbol, date, adj_close)``.

    Identical rows count once (null equal to null); ``appended`` rows are
    added afterwards even if an equal row exists.
    """
    in_window = F.col("date").between(F.lit(start), F.lit(end))
    idx = indices.where(in_window).select("symbol", "date",
                                          widen_price("adj_close").alias("adj_close"))
    stocks = quote_prices.where(in_window).select(
        F.col("ticker").alias("symbol"), "date", widen_price("adj_close").alias("adj_close"))
    prices = idx.union(stocks).distinct()
    if appended:
        extra = literal_rows(indices.sparkSession, appended, PRICE_SCHEMA)
        prices = prices.union(extra)
    return prices


@dataclass
class ReturnPanel:
    """The monthly return pipeline and its intermediate tables.

    ``count="rows"`` scores completeness on every daily row of a symbol
    against the number of monthly periods, as the original analysis did;
    ``count="calendar"`` counts only rows on month-end dates.
    ``quotes="all"`` uses every delivered quote row; ``quotes="latest"``
    only the latest version of each ``(ticker, date)``.
    """

    spark: SparkSession
    data_dir: str
    count: str = "rows"
    quotes: str = "all"
    maxgap: int = MAXGAP
    threshold: float = COMPLETENESS_THRESHOLD
    current: DataFrame | None = None
    workspace: Workspace | None = None
    materialize: bool = True

    def __post_init__(self):
        if self.count not in ("rows", "calendar") or self.quotes not in ("all", "latest"):
            raise ValueError("count must be rows|calendar and quotes all|latest")
        self.md = MarketData(self.spark, self.data_dir)

    @cached_property
    def month_ends(self) -> DataFrame:
        return period_ends(self.md.calendar, WINDOW_START, WINDOW_END)

    @cached_property
    def window_prices(self) -> DataFrame:
        if self.quotes == "latest":
            source = self.current if self.current is not None else current_quotes_of(self.md.quotes, "adj_close")
        else:
            source = self.md.quotes
        return window_prices_of(self.md.indices, source)

    @cached_property
    def dedupe(self) -> DataFrame:
        """Daily prices, one per ``(symbol, date)``."""
        return dedupe_mean(self.window_prices)

    @cached_property
    def series(self) -> DataFrame:
        """Row counts and month-end prices, one row per symbol.

        Stored as a table, which is small and cuts the lineage: the raw feed is
        read once, however often the returns are used.
        """
        series = period_series(self.dedupe, self.month_ends)
        if not self.materialize:
            return series
        return (self.workspace or Workspace(self.spark)).write(series, "month_end_prices")

    @cached_property
    def completeness(self) -> DataFrame:
        n_periods = self.month_ends.agg(F.count(F.lit(1)) - 1).scalar()
        counted = "n_rows" if self.count == "rows" else "n_end_rows"
        return completeness(self.series, n_periods, self.threshold, counted)

    @cached_property
    def kept(self) -> DataFrame:
        return self.completeness.where(F.col("kept")).select("symbol")

    @cached_property
    def grid(self) -> DataFrame:
        return align_calendar(self.series.join(self.kept, "symbol", "left_semi"), self.month_ends)

    @cached_property
    def filled(self) -> DataFrame:
        return fill_forward(self.grid, self.maxgap)

    @cached_property
    def returns(self) -> DataFrame:
        rets = period_returns(self.filled)
        return rets.where(F.col("period") > 0).select("symbol", "date", "ret")


# ---------------------------------------------------------------- jobs
def month_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end trading days of the analysis window, numbered from 0."""
    return ReturnPanel(spark, data_dir).month_ends


def window_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closes of all indices and stocks in the window, benchmark first day appended."""
    return ReturnPanel(spark, data_dir).window_prices


def completeness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per symbol against the number of monthly periods, and whether it is kept."""
    return ReturnPanel(spark, data_dir, materialize=False).completeness


def dedupe_prices_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price per symbol and date: the mean of its delivered prices."""
    return ReturnPanel(spark, data_dir, materialize=False).dedupe


def month_end_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept symbol on every month-end date, exact-date price or null."""
    return ReturnPanel(spark, data_dir).grid.select("symbol", "date", "adj_close")


def fill_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid with short gaps carried forward and a flag on filled rows."""
    return ReturnPanel(spark, data_dir).filled.select("symbol", "date", "adj_close", "filled")


def gap_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing month-end prices per kept symbol before and after filling; longest gap."""
    panel = ReturnPanel(spark, data_dir)
    before = gap_profile(panel.grid)
    after = panel.filled.groupBy("symbol").agg(
        F.count_if(F.col("adj_close").isNull()).alias("missing_after"))
    out = before.join(after, "symbol")
    return out.select("symbol", F.col("missing").alias("missing_before"),
                      F.col("missing_after").cast("bigint"),
                      (F.col("missing") - F.col("missing_after")).alias("n_filled"),
                      "longest_gap")


def panel_corner(spark: SparkSession, data_dir: str, n_symbols: int = 4,
                 n_dates: int = 10) -> DataFrame:
    """The first dates of the first symbols of the filled month-end panel."""
    panel = ReturnPanel(spark, data_dir)
    symbols = panel.kept.orderBy("symbol").limit(n_symbols)
    dates = panel.month_ends.orderBy("date").limit(n_dates).select("date")
    corner = panel.filled.join(symbols, "symbol", "left_semi").join(dates, "date", "left_semi")
    return corner.select("symbol", "date", "adj_close")


def pivot_prices_wide(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Window prices as one row per date and one column per symbol, duplicates averaged.

    Give ``symbols`` to get these columns only.  Without them every symbol
    becomes a column, so the list is gathered first; tables of some thousand columns are
    the practical limit, and the long form has none.
    """
    prices = ReturnPanel(spark, data_dir).window_prices
    if symbols is None:
        symbols = sorted(r[0] for r in prices.select("symbol").distinct().collect())
    return pivot_wide(prices.where(F.col("symbol").isin(list(symbols))), symbols)


def drop_last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window prices without one copy of their last row in (symbol, date, adj_close) order."""
    return drop_last(ReturnPanel(spark, data_dir).window_prices, _last_price_first())


def _last_price_first() -> list:
    return [F.col("symbol").desc(), F.col("date").desc(), F.col("adj_close").desc_nulls_first()]


def last_rows(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The last rows of the window prices in (symbol, date, adj_close) order, as a load check."""
    last = bottom_rows(ReturnPanel(spark, data_dir).window_prices, _last_price_first(), n)
    ascending = Window.orderBy("symbol", "date", F.col("adj_close").asc_nulls_last())
    return last.select(F.row_number().over(ascending).alias("position"), "symbol", "date", "adj_close")


def monthly_returns_of(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return ReturnPanel(spark, data_dir, **options).returns


def export_wide(returns: DataFrame, path: str) -> DataFrame:
    """Write returns as one wide CSV file and read it back in long form."""
    write_wide_csv(returns, path)
    return read_wide_csv(returns.sparkSession, path)


def monthly_returns(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Monthly returns of every sufficiently complete symbol; table and wide CSV written."""
    ws = workspace or Workspace(spark)
    stored = ws.write(monthly_returns_of(spark, data_dir, workspace=ws), "monthly_returns",
                      sort_by=["symbol", "date"])
    export_wide(stored, ws.new_version_path(WIDE_EXPORT))
    return stored


def export_returns_wide(spark: SparkSession, data_dir: str,
                        workspace: Workspace | None = None) -> DataFrame:
    """Export monthly returns as one wide CSV file and read the file back, long."""
    ws = workspace or Workspace(spark)
    stored = ws.write(monthly_returns_of(spark, data_dir, workspace=ws), "monthly_returns")
    return export_wide(stored, ws.new_version_path(WIDE_EXPORT))


def monthly_returns_screened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns without the symbols that ever gained over 100% in a month."""
    return screen_extremes(monthly_returns_of(spark, data_dir))


def monthly_returns_calendar_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns with completeness counted on month-end rows only."""
    return monthly_returns_of(spark, data_dir, count="calendar")


def monthly_returns_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns from the latest delivered version of each quote."""
    return monthly_returns_of(spark, data_dir, quotes="latest")


def extreme_return_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest monthly return per symbol and whether it exceeds 100%."""
    return max_by_key(monthly_returns_of(spark, data_dir))
