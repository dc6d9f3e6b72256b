"""Performance and risk reports over the monthly return panel.

The returns are partitioned by symbol; the benchmark's series (one row per
period, bounded by the calendar) is broadcast to every task, so the CAPM
pairing needs no shuffle, and one grouped aggregate per symbol produces the
whole report row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import performance as perf
from ..operators.performance import SCALE, annualize, benchmark_series, capm_aggregates, \
    capm_measures, wealth_paths
from ..sources.quote_store import QuoteStore
from ..sources.tables import MarketData
from ..sources.workspace import Workspace
from .companies import clean_company_list, company_view_of
from .constants import BENCHMARK, BETA_MONTHS
from .returns import monthly_returns_of

REPORT_COLUMNS = ("symbol", "observations", "mean", "stdev", "skewness", "kurtosis",
                  "ann_return", "ann_stdev", "sharpe", "cumulative_return", "max_drawdown",
                  "alpha", "beta", "r_squared", "correlation", "treynor")


def performance_of(returns: DataFrame, benchmark: str = BENCHMARK, scale: int = SCALE) -> DataFrame:
    """One report row per symbol; the benchmark is measured against itself."""
    r = F.col("ret")
    paths = wealth_paths(returns)
    paired = paths.join(benchmark_series(returns, benchmark), "date", "left")
    agg = paired.groupBy("symbol").agg(
        F.count(r).alias("observations"),
        F.avg(r).alias("mean"), F.stddev_samp(r).alias("stdev"),
        F.skewness(r).alias("skewness"), F.kurtosis(r).alias("kurtosis"),
        F.product(F.lit(1.0) + r).alias("_prod"),
        F.min("drawdown").alias("max_drawdown"),
        *capm_aggregates(r, F.col("bench_ret"), scale))
    n = F.col("observations")
    ann_return = annualize(F.col("_prod"), n, scale)
    ann_stdev = F.col("stdev") * F.lit(float(scale) ** 0.5)
    measures = capm_measures(scale)
    is_bench = F.col("symbol") == F.lit(benchmark)
    # a series against itself: exact unit slope, correlation and fit, zero intercept
    exact = {"alpha": 0.0, "beta": 1.0, "r_squared": 1.0, "correlation": 1.0}
    capm_cols = {k: F.when(is_bench & measures[k].isNotNull(), F.lit(v)).otherwise(measures[k])
                 for k, v in exact.items()}
    treynor = F.when(is_bench, F.when(capm_cols["beta"].isNotNull(), ann_return)) \
        .otherwise(measures["treynor"])
    return agg.select(
        "symbol", n.cast("bigint").alias("observations"), "mean", "stdev", "skewness", "kurtosis",
        ann_return.alias("ann_return"), ann_stdev.alias("ann_stdev"),
        F.try_divide(ann_return, ann_stdev).alias("sharpe"),
        (F.col("_prod") - 1).alias("cumulative_return"), "max_drawdown",
        capm_cols["alpha"].alias("alpha"), capm_cols["beta"].alias("beta"),
        capm_cols["r_squared"].alias("r_squared"), capm_cols["correlation"].alias("correlation"),
        treynor.alias("treynor"))


# ---------------------------------------------------------------- jobs
def return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen summary statistics of each symbol's monthly returns."""
    return perf.return_stats(monthly_returns_of(spark, data_dir))


def return_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread and shape of each symbol's monthly returns."""
    return perf.return_distribution(monthly_returns_of(spark, data_dir))


def annualized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized return, volatility and Sharpe ratio per symbol, twelve periods a year."""
    return perf.annualized_returns(monthly_returns_of(spark, data_dir))


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total compounded return per symbol over the window."""
    return perf.cumulative_return(monthly_returns_of(spark, data_dir))


def capm(spark: SparkSession, data_dir: str) -> DataFrame:
    """CAPM measures of every symbol but the benchmark against the benchmark."""
    return perf.capm(monthly_returns_of(spark, data_dir), BENCHMARK)


def cumulative_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running compounded return per symbol at every month-end."""
    return wealth_paths(monthly_returns_of(spark, data_dir)).select("symbol", "date", "cum_return")


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall from the running peak per symbol at every month-end."""
    return wealth_paths(monthly_returns_of(spark, data_dir)).select("symbol", "date", "drawdown")


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest drawdown per symbol and the month-end it was reached."""
    return perf.max_drawdown(wealth_paths(monthly_returns_of(spark, data_dir)))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of each symbol's monthly returns."""
    return perf.box_summary(monthly_returns_of(spark, data_dir))


def returns_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's monthly and compounded returns beside the benchmark's, by date."""
    paths = wealth_paths(monthly_returns_of(spark, data_dir)).select("symbol", "date", "ret", "cum_return")
    return perf.beside_benchmark(paths, BENCHMARK)


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta of every symbol against the benchmark over the 36 months up to each month-end."""
    return perf.rolling_beta(monthly_returns_of(spark, data_dir), BENCHMARK, BETA_MONTHS)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fall of each symbol below its earlier peak: its dates, depth and length."""
    return perf.drawdown_episodes(wealth_paths(monthly_returns_of(spark, data_dir)))


def sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weighted monthly return of every sector of the clean company list."""
    members = clean_company_list(spark, data_dir).select("sector", "symbol").distinct()
    return monthly_returns_of(spark, data_dir).join(members, "symbol").groupBy("sector", "date").agg(
        F.count("ret").alias("n_symbols"), F.avg("ret").alias("ret"))


def performance_report(spark: SparkSession, data_dir: str,
                       workspace: Workspace | None = None) -> DataFrame:
    """One row of performance and risk figures per symbol; report table written."""
    ws = workspace or Workspace(spark)
    report = performance_of(monthly_returns_of(spark, data_dir, workspace=ws))
    return ws.write(report, "performance_report", key=["symbol"])


def performance_with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance figures of listed companies beside name, market, sector and market cap."""
    report = performance_of(monthly_returns_of(spark, data_dir))
    firms = company_view_of(clean_company_list(spark, data_dir))
    joined = report.join(firms, "symbol", "inner")
    return joined.select("symbol", "stock_mkt_name", "company_name", "sector", "mkt_cap_usd",
                         "ann_return", "ann_stdev", "sharpe", "beta", "max_drawdown")


def daily_refresh(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Scheduled run: merge new quote batches, then rebuild returns and the report.

    The keyed quotes table and its batch ledger live in ``workspace``; run
    again with the same workspace to pick up later batches.  Returns and
    report are replaced as a whole on every run.
    """
    ws = workspace or Workspace(spark)
    store = QuoteStore(ws)
    store.merge_pending(MarketData(spark, data_dir).quotes)
    returns = monthly_returns_of(spark, data_dir, quotes="latest", current=store.read(),
                                 workspace=ws)
    stored = ws.write(returns, "monthly_returns_latest", sort_by=["symbol", "date"])
    return ws.write(performance_of(stored), "performance_report_latest", key=["symbol"])
