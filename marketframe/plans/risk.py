"""Risk and strategy figures: losses, portfolios by past returns, look-ahead and common factors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.prices import simple_return, widen_price
from ..sources.quote_store import QUOTE_KEY, VERSION_ORDER
from ..sources.tables import MarketData
from ..sources.workspace import Workspace
from .market import utc_day
from .quotes import daily_simple_returns
from .returns import month_end_dates, monthly_returns_of

#: 5 % quantile of the normal distribution.
Z_95 = -1.644854
#: 99 % of normal returns lie above minus so many standard deviations.
Z_99 = 2.326
#: Weight of the variance so far in each new estimate, and returns needed before it is used.
DECAY, LEAST_RETURNS = 0.94, 30
PORTFOLIOS = 10
MOST_FACTORS, LEAST_EIGENVALUE, LEAST_DEVIATION, LEAST_LOADING = 5, 1e-6, 1e-9, 1e-3


def downside_risk_of(returns: DataFrame) -> DataFrame:
    """Downside deviations, Sortino ratio, value at risk and expected shortfall per symbol.

    A symbol's returns are gathered in one sorted array, bounded by the calendar.
    """
    r, n, m = F.col("ret"), F.col("n"), F.col("m")
    series = returns.groupBy("symbol").agg(
        F.count(r).alias("n"), F.avg(r).alias("m"), F.stddev_pop(r).alias("s"), F.skewness(r).alias("g"),
        F.kurtosis(r).alias("k"), F.percentile(r, F.lit(0.05)).alias("var_95"), F.sort_array(F.collect_list(r)).alias("rets"))

    def below(level: Column) -> Column:
        squares = F.aggregate("rets", F.lit(0.0), lambda total, x: total + F.when(
            x < level, (x - level) * (x - level)).otherwise(0.0))
        return F.sqrt(F.try_divide(squares, n))

    worst = F.slice("rets", 1, (F.floor((n - 1) / 20) + 1).cast("int"))
    z, s, g, k = Z_95, F.col("s"), F.col("g"), F.col("k")
    modified = m + s * (z + (z ** 2 - 1) * g / 6 + (z ** 3 - 3 * z) * k / 24 - (2 * z ** 3 - 5 * z) * g * g / 36)
    return series.where("n > 0").select(
        "symbol", below(m).alias("semi_deviation"), below(F.lit(0.0)).alias("downside_deviation"),
        F.try_divide(m, below(F.lit(0.0))).alias("sortino"), "var_95",
        (F.aggregate(worst, F.lit(0.0), lambda total, x: total + x) / F.size(worst)).alias("es_95"),
        F.when(modified.between(-1, 0), modified).alias("modified_var_95")
    ).unionByName(series.where("n = 0").select("symbol"), allowMissingColumns=True)


def downside_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each symbol can lose, from its monthly returns."""
    return downside_risk_of(monthly_returns_of(spark, data_dir))


def value_at_risk_of(returns: DataFrame) -> DataFrame:
    """One-day loss limits from an exponentially weighted variance, tested on later returns.

    Each ticker's returns are folded in date order, so a return is only
    compared with the forecast made before it.  The array is bounded by the trading days.
    """
    series = returns.groupBy("ticker").agg(F.transform(
        F.sort_array(F.collect_list(F.when(F.col("ret").isNotNull(), F.struct("date", "ret")))),
        lambda x: x["ret"]).alias("rets"))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("variance"), F.lit(0).cast("bigint").alias("exceeded"))

    def add(state: Column, r: Column) -> Column:
        broken = (state["n"] >= LEAST_RETURNS) & (r < -Z_99 * F.sqrt(state["variance"]))
        return F.struct(
            (state["n"] + 1).alias("n"),
            F.when(state["n"] == 0, r * r).otherwise(DECAY * state["variance"] + (1 - DECAY) * r * r).alias("variance"),
            (state["exceeded"] + broken.cast("bigint")).alias("exceeded"))

    state = F.col("state")
    return series.select("ticker", F.aggregate("rets", start, add).alias("state")).select(
        "ticker", F.greatest(state["n"] - LEAST_RETURNS, F.lit(0)).cast("bigint").alias("n_tested"),
        state["exceeded"].alias("n_exceeded"),
        F.when(state["n"] >= LEAST_RETURNS, Z_99 * F.sqrt(state["variance"])).alias("value_at_risk"))


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day loss limit of every ticker, and how often actual losses broke earlier ones."""
    return value_at_risk_of(daily_simple_returns(spark, data_dir))


def momentum_of(returns: DataFrame) -> DataFrame:
    """Portfolios of stocks by their past year's return, and what each earned.

    The score of a month leaves out that month and the one before it.
    """
    past = Window.partitionBy("symbol").orderBy("date").rowsBetween(-12, -2)
    scored = returns.select(
        "symbol", "date", "ret", F.when(F.count("ret").over(past) == 11, F.round(
            F.product(1 + F.col("ret")).over(past) - 1, 9)).alias("score")).where("score is not null")
    date = Window.partitionBy("date")
    lower = F.rank().over(date.orderBy("score")) - 1
    placed = scored.withColumn("portfolio", (F.floor(PORTFOLIOS * lower / F.count("*").over(date)) + 1).cast("int"))
    earned = placed.groupBy("date", "portfolio").agg(F.count("*").alias("n_symbols"), F.avg("ret").alias("ret"))
    upto = Window.partitionBy("portfolio").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return earned.withColumn("cum_return", F.product(1 + F.coalesce("ret", F.lit(0.0))).over(upto) - 1)


def _stock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns without those of indices."""
    indices = MarketData(spark, data_dir).indices.select("symbol").distinct()
    return monthly_returns_of(spark, data_dir).join(indices, "symbol", "left_anti")


def momentum_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ten portfolios of stocks, sorted every month by their past year's return."""
    return momentum_of(_stock_returns(spark, data_dir))


def point_in_time_of(quotes: DataFrame, ends: DataFrame) -> DataFrame:
    """Month-end returns as known on that day beside those of today's data.

    For every month-end quote one aggregate keeps three versions: today's, the one
    known at the end of its own day, and the one known a month-end later.
    """
    order = Window.orderBy("period")
    days = ends.select("date", "period", F.unix_date("date").alias("_own"), F.unix_date(F.lead("date").over(order)).alias("_next"))
    rest = [c for c in quotes.columns if c not in (*QUOTE_KEY, *VERSION_ORDER)]
    version, arrived = F.struct(*VERSION_ORDER, *rest), utc_day("ingested_at")

    def price(picked: Column) -> Column:
        return widen_price(F.max(picked)["adj_close"])

    prices = quotes.join(F.broadcast(days), "date").groupBy("ticker", "date", "period").agg(
        price(version).alias("final"), price(F.when(arrived <= F.col("_own"), version)).alias("known"),
        price(F.when(arrived <= F.col("_next"), version)).alias("known_later"))
    ticker = Window.partitionBy("ticker").orderBy("period")
    follows = F.lag("period").over(ticker) == F.col("period") - 1
    out = prices.select(
        "ticker", "date", "period",
        simple_return(F.col("known"), F.when(follows, F.lag("known_later").over(ticker))).alias("known_ret"),
        simple_return(F.col("final"), F.when(follows, F.lag("final").over(ticker))).alias("final_ret"))
    changed = (F.col("known_ret").isNull() != F.col("final_ret").isNull()) | F.coalesce(
        F.abs(F.col("known_ret") - F.col("final_ret")) > 1e-6, F.lit(False))
    return out.where("period > 0").select("ticker", "date", "known_ret", "final_ret", changed.alias("revised"))


def point_in_time_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns as they were known at month-end, to expose look-ahead in backtests."""
    return point_in_time_of(MarketData(spark, data_dir).quotes, month_end_dates(spark, data_dir))


def risk_factors_of(returns: DataFrame, workspace: Workspace) -> DataFrame:
    """Principal components of the stocks' correlation matrix, and each stock's loading on them.

    There are far more stocks than months.  So tasks sum the products of months over
    their stocks, and the small matrix of months is solved; it gives the same factors as
    the matrix of stocks, which is never built.
    """
    month = F.struct("date", "ret")
    series = returns.groupBy("symbol").agg(
        F.count("*").alias("n"), F.count("ret").alias("known"), F.avg("ret").alias("m"), F.stddev_pop("ret").alias("s"),
        F.sort_array(F.collect_list(month)).alias("rets")).where((F.col("n") == F.col("known")) & (F.col("s") > LEAST_DEVIATION))
    scaled = workspace.write(series.select("symbol", F.transform(
        "rets", lambda x: (x["ret"] - F.col("m")) / F.col("s") / F.sqrt("n")).alias("z")), "scaled_returns")

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                z = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                total = z.T @ z + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["products"])

    summed = (scaled.select("z").mapInArrow(products, "products array<double>")
              .select(F.posexplode("products")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect())
    months = int(len(summed) ** 0.5)
    values, vectors = np.linalg.eigh(np.array([r["total"] for r in summed], dtype=float).reshape(months, months))
    chosen = [k for k in range(months - 1, -1, -1) if values[k] > LEAST_EIGENVALUE][:MOST_FACTORS]
    factors = [F.struct(F.lit(number).alias("factor"), F.lit(float(values[k])).alias("value"),
                        F.array(*[F.lit(float(v)) for v in vectors[:, k]]).alias("months"))
               for number, k in enumerate(chosen, 1)]
    empty = "array<struct<factor:int,value:double,months:array<double>>>"
    dot = F.aggregate(F.zip_with("z", "months", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    loaded = scaled.select("symbol", "z", F.inline(F.array(*factors).cast(empty))).select("factor", "symbol", "value", dot.alias("loading"))
    first = loaded.where(F.abs("loading") > LEAST_LOADING).groupBy("factor").agg(
        F.signum(F.min_by("loading", "symbol")).alias("sign"))
    count = scaled.agg(F.count("*")).scalar()
    return loaded.join(F.broadcast(first), "factor", "left").select(
        "factor", "symbol", (F.col("value") / count).alias("share"),
        (F.col("loading") * F.coalesce("sign", F.lit(1.0))).alias("loading"))


def risk_factors(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Common factors behind all stocks' monthly returns."""
    return risk_factors_of(_stock_returns(spark, data_dir), workspace or Workspace(spark))
