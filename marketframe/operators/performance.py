"""Return and risk analytics over ``(symbol, date, ret)`` tables.

Every figure is a grouped aggregate or a window per symbol, so all symbols
are measured at once.  Statistics follow the usual textbook definitions:
``n`` counts non-null returns, ``s`` is the sample standard deviation and
``m_k`` the k-th central moment with divisor ``n``; Spark's ``skewness`` and
``kurtosis`` are ``g1 = m3 / m2^1.5`` and ``g2 = m4 / m2^2 - 3``.  Divisions
use ``try_divide``, so a zero denominator gives null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import t_quantile, t_two_sided_pvalue

SCALE = 12


def annualize(product: Column, n: Column, scale: int = SCALE) -> Column:
    """``product ** (scale / n) - 1``; null when ``n = 0`` or ``product < 0``."""
    return F.when((n > 0) & (product >= 0),
                  F.pow(product, F.try_divide(F.lit(float(scale)), n.cast("double"))) - 1)


def geometric_mean(product: Column, n: Column) -> Column:
    return F.when((n > 0) & (product >= 0),
                  F.pow(product, F.try_divide(F.lit(1.0), n.cast("double"))) - 1)


def _moments(r: Column):
    return [
        F.count(r).alias("_n"),
        F.count_if(r.isNull()).alias("nas"),
        F.avg(r).alias("mean"),
        F.stddev_samp(r).alias("stdev"),
        F.var_samp(r).alias("variance"),
        F.skewness(r).alias("skewness"),
        F.kurtosis(r).alias("kurtosis"),
        F.product(F.lit(1.0) + r).alias("_prod"),
    ]


def return_stats(returns: DataFrame, key: str = "symbol", value: str = "ret",
                 confidence: float = 0.95) -> DataFrame:
    """Sixteen summary statistics per key.

    Quantiles interpolate linearly at position ``1 + p(n - 1)`` of the sorted
    values (Spark's exact ``percentile``; each group holds one series, so the
    buffer is bounded by the number of periods).  The confidence limits of
    the mean use Student's t with ``n - 1`` degrees of freedom.
    """
    r = F.col(value)
    agg = returns.groupBy(key).agg(
        *_moments(r),
        F.min(r).alias("minimum"),
        F.max(r).alias("maximum"),
        F.percentile(r, [0.25, 0.5, 0.75]).alias("_q"),
    )
    # The t quantile depends on n alone: solve it once per distinct n (at most
    # one per period of the series) and broadcast the small table back.
    quantiles = agg.select("_n").distinct().withColumn(
        "_t", t_quantile(0.5 + confidence / 2, F.col("_n") - 1))
    agg = agg.join(F.broadcast(quantiles), "_n", "left")
    n = F.col("_n")
    se = F.try_divide(F.col("stdev"), F.sqrt(n.cast("double")))
    t = F.col("_t")
    return agg.select(
        key,
        n.cast("bigint").alias("observations"),
        F.col("nas").cast("bigint"),
        "minimum",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "maximum",
        "mean",
        geometric_mean(F.col("_prod"), n).alias("geo_mean"),
        "variance",
        "stdev",
        se.alias("se_mean"),
        (F.col("mean") - t * se).alias("lcl_mean"),
        (F.col("mean") + t * se).alias("ucl_mean"),
        "skewness",
        "kurtosis",
    )


def return_distribution(returns: DataFrame, key: str = "symbol", value: str = "ret") -> DataFrame:
    """Spread and shape per key, in population (g1, g2) and sample-adjusted forms."""
    r = F.col(value)
    agg = returns.groupBy(key).agg(
        F.count(r).alias("_n"), F.stddev_samp(r).alias("stdev"),
        F.skewness(r).alias("_g1"), F.kurtosis(r).alias("_g2"))
    n = F.col("_n").cast("double")
    g1, g2 = F.col("_g1"), F.col("_g2")
    sample_skew = F.when(n >= 3, F.try_divide(g1 * n * n, (n - 1) * (n - 2)))
    sample_kurt = F.when(n >= 4, F.try_divide(((n + 1) * g2 + 6) * (n - 1), (n - 2) * (n - 3)))
    return agg.select(key, "stdev", g1.alias("skewness"), (g2 + 3).alias("kurtosis"),
                      g2.alias("excess_kurtosis"), sample_skew.alias("sample_skewness"),
                      sample_kurt.alias("sample_excess_kurtosis"))


def annualized_returns(returns: DataFrame, key: str = "symbol", value: str = "ret",
                       scale: int = SCALE) -> DataFrame:
    """Annualized return, annualized volatility and Sharpe ratio (risk-free rate 0)."""
    r = F.col(value)
    agg = returns.groupBy(key).agg(F.count(r).alias("_n"), F.product(F.lit(1.0) + r).alias("_p"),
                                   F.stddev_samp(r).alias("_s"))
    ann = annualize(F.col("_p"), F.col("_n"), scale)
    vol = F.col("_s") * F.lit(float(scale) ** 0.5)
    return agg.select(key, ann.alias("ann_return"), vol.alias("ann_stdev")) \
        .withColumn("sharpe", F.try_divide(F.col("ann_return"), F.col("ann_stdev")))


def cumulative_return(returns: DataFrame, key: str = "symbol", value: str = "ret") -> DataFrame:
    """Total compounded return per key over its non-null returns."""
    return returns.groupBy(key).agg(
        (F.product(F.lit(1.0) + F.col(value)) - 1).alias("cumulative_return"))


def wealth_paths(returns: DataFrame, key: str = "symbol", order: str = "date",
                 value: str = "ret") -> DataFrame:
    """Add ``wealth`` (running product of ``1 + ret``, a null return counting as 0),
    ``cum_return = wealth - 1`` and ``drawdown = wealth / max(1, running peak) - 1``."""
    run = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)
    wealth = F.product(F.lit(1.0) + F.coalesce(F.col(value), F.lit(0.0))).over(run)
    with_wealth = returns.withColumn("wealth", wealth)
    peak = F.greatest(F.lit(1.0), F.max("wealth").over(run))
    return with_wealth.withColumn("cum_return", F.col("wealth") - 1) \
        .withColumn("drawdown", F.try_divide(F.col("wealth"), peak) - 1)


def max_drawdown(paths: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Deepest drawdown per key and the earliest date it was reached."""
    deepest = F.min(F.struct(F.col("drawdown"), F.col(order)))
    return paths.groupBy(key).agg(deepest.alias("_d")).select(
        key, F.col("_d.drawdown").alias("max_drawdown"), F.col(f"_d.{order}").alias("trough_date"))


def capm_aggregates(a: Column, b: Column, scale: int = SCALE) -> list[Column]:
    """Aggregates of asset returns ``a`` against benchmark returns ``b`` over pairs
    where both are present; finished by :func:`capm_measures`."""
    pair = a.isNotNull() & b.isNotNull()
    pa, pb = F.when(pair, a), F.when(pair, b)
    bull, bear = pair & (b > 0), pair & (b < 0)
    return [
        F.count_if(pair).alias("n_pairs"),
        F.avg(pa).alias("_ma"), F.avg(pb).alias("_mb"),
        F.covar_samp(pa, pb).alias("_cov"),
        F.var_samp(pa).alias("_va"), F.var_samp(pb).alias("_vb"),
        F.try_divide(F.covar_samp(F.when(bull, a), F.when(bull, b)),
                     F.var_samp(F.when(bull, b))).alias("beta_bull"),
        F.try_divide(F.covar_samp(F.when(bear, a), F.when(bear, b)),
                     F.var_samp(F.when(bear, b))).alias("beta_bear"),
        (F.stddev_samp(pa - pb) * F.lit(float(scale) ** 0.5)).alias("tracking_error"),
        F.product(F.lit(1.0) + pa).alias("_pa"), F.product(F.lit(1.0) + pb).alias("_pb"),
    ]


#: An unexplained share of variance up to this is rounding error.
EXACT_FIT = 1e-12


def capm_measures(scale: int = SCALE) -> dict[str, Column]:
    """Single-factor measures, by name, from the columns of :func:`capm_aggregates`."""
    n = F.col("n_pairs")
    beta = F.try_divide(F.col("_cov"), F.col("_vb"))
    alpha = F.col("_ma") - beta * F.col("_mb")
    # Rounding can carry an exact fit slightly past 1; its t value has a zero denominator.
    corr = F.try_divide(F.col("_cov"), F.sqrt(F.col("_va")) * F.sqrt(F.col("_vb")))
    corr = F.when(corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
    r2 = F.try_divide(F.col("_cov") * F.col("_cov"), F.col("_va") * F.col("_vb"))
    r2 = F.when(r2.isNotNull(), F.least(F.lit(1.0), r2))
    unexplained = F.lit(1.0) - corr * corr
    t = F.when(unexplained > EXACT_FIT,
               corr * F.sqrt(F.try_divide((n - 2).cast("double"), unexplained)))
    p = F.when((n > 2) & t.isNotNull(), t_two_sided_pvalue(t, n - 2))
    ann_a, ann_b = annualize(F.col("_pa"), n, scale), annualize(F.col("_pb"), n, scale)
    premium = ann_a - ann_b
    return {
        "n_pairs": n.cast("bigint"),
        "alpha": alpha,
        "beta": beta,
        "beta_bull": F.col("beta_bull"),
        "beta_bear": F.col("beta_bear"),
        "r_squared": r2,
        "ann_alpha": F.pow(F.lit(1.0) + alpha, F.lit(float(scale))) - 1,
        "correlation": corr,
        "correlation_p": p,
        "tracking_error": F.col("tracking_error"),
        "active_premium": premium,
        "information_ratio": F.try_divide(premium, F.col("tracking_error")),
        "treynor": F.try_divide(ann_a, beta),
    }


def benchmark_series(returns: DataFrame, benchmark: str, key: str = "symbol",
                     order: str = "date", value: str = "ret") -> DataFrame:
    """The benchmark's returns as ``(date, bench_ret)``.

    One row per period of one symbol: bounded by the calendar, so it is
    broadcast to every task of the asset side.
    """
    return F.broadcast(returns.where(F.col(key) == F.lit(benchmark))
                       .select(order, F.col(value).alias("bench_ret")))


def capm(returns: DataFrame, benchmark: str, key: str = "symbol", order: str = "date",
         value: str = "ret", scale: int = SCALE, include_benchmark: bool = False) -> DataFrame:
    """CAPM measures of every symbol against ``benchmark``, on paired dates only."""
    bench = benchmark_series(returns, benchmark, key, order, value)
    assets = returns if include_benchmark else returns.where(F.col(key) != F.lit(benchmark))
    paired = assets.join(bench, order, "left")
    agg = paired.groupBy(key).agg(*capm_aggregates(F.col(value), F.col("bench_ret"), scale))
    return agg.select(key, *[c.alias(name) for name, c in capm_measures(scale).items()])


def beside_benchmark(paths: DataFrame, benchmark: str) -> DataFrame:
    """Returns and compounded returns of each symbol, and the benchmark's of the same date.

    The benchmark has one row per period, bounded by the calendar, so it is broadcast.
    """
    bench = paths.where(F.col("symbol") == benchmark).select(
        "date", F.col("ret").alias("benchmark_ret"), F.col("cum_return").alias("benchmark_cum_return"))
    return (paths.where(F.col("symbol") != benchmark).join(F.broadcast(bench), "date", "left")
            .select("symbol", "date", "ret", "benchmark_ret", "cum_return", "benchmark_cum_return"))


def rolling_beta(returns: DataFrame, benchmark: str, periods: int) -> DataFrame:
    """Slope of each symbol's returns on the benchmark's over the last ``periods`` rows.

    Only dates with both returns count.  The slope is null while the window isn't
    full, with fewer than two pairs, and if the benchmark's returns are all equal.
    """
    paired = returns.where(F.col("symbol") != benchmark).join(benchmark_series(returns, benchmark), "date", "left")
    order = Window.partitionBy("symbol").orderBy("date")
    window = order.rowsBetween(1 - periods, Window.currentRow)
    x = F.when(F.col("ret").isNotNull(), F.col("bench_ret"))
    usable = (F.row_number().over(order) >= periods) & (F.min(x).over(window) < F.max(x).over(window))
    return paired.select("symbol", "date", F.count(x).over(window).alias("n_pairs"),
                         F.when(usable, F.regr_slope("ret", "bench_ret").over(window)).alias("beta"))


def drawdown_episodes(paths: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Runs of rows on which a symbol's drawdown is below 0, differences up to ``tolerance`` ignored."""
    order = Window.partitionBy("symbol").orderBy("date")
    fallen = F.col("drawdown") <= -tolerance
    runs = paths.select("symbol", "date", "drawdown", fallen.alias("_fallen"),
                        F.count_if(~fallen).over(order).alias("_run"), F.lead("date").over(order).alias("_next"))
    runs = runs.where("_fallen").withColumn("_depth", F.min("drawdown").over(Window.partitionBy("symbol", "_run")))
    lowest = F.col("drawdown") < F.col("_depth") + tolerance
    return runs.groupBy("symbol", "_run").agg(
        F.min("date").alias("start_date"), F.min(F.when(lowest, F.col("date"))).alias("trough_date"),
        F.max_by("_next", "date").alias("recovery_date"), F.min("drawdown").alias("depth"),
        F.count("*").alias("n_months")).drop("_run")


def box_summary(returns: DataFrame, key: str = "symbol", value: str = "ret") -> DataFrame:
    """Tukey box-plot figures per key over its non-null values.

    The median sits at depth ``(n + 1) / 2`` and each hinge at depth
    ``floor((n + 3) / 2) / 2`` from its end; a depth ending in .5 averages
    the two neighbours.  Whiskers reach the most extreme values within 1.5
    hinge spreads; values beyond them are outliers.  Ranks come from one
    window per key, bounded by the length of the series.
    """
    vals = returns.where(F.col(value).isNotNull()).select(key, value)
    by_key = Window.partitionBy(key)
    ranked = vals.withColumn("_rank", F.row_number().over(by_key.orderBy(value))) \
        .withColumn("_n", F.count(F.lit(1)).over(by_key))
    n = F.col("_n").cast("double")
    hinge_depth = F.floor((n + 3) / 2) / 2

    def at_depth(depth: Column) -> Column:
        hit = (F.col("_rank") == F.floor(depth)) | (F.col("_rank") == F.ceil(depth))
        return F.avg(F.when(hit, F.col(value))).over(by_key)

    figures = ranked.withColumn("_lh", at_depth(hinge_depth)) \
        .withColumn("_uh", at_depth(n + 1 - hinge_depth)) \
        .withColumn("_med", at_depth((n + 1) / 2))
    spread = F.col("_uh") - F.col("_lh")
    lo_fence = F.col("_lh") - F.lit(1.5) * spread
    hi_fence = F.col("_uh") + F.lit(1.5) * spread
    v = F.col(value)
    agg = figures.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.first("_lh").alias("lower_hinge"),
        F.first("_med").alias("median"),
        F.first("_uh").alias("upper_hinge"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
        F.count_if((v < lo_fence) | (v > hi_fence)).alias("n_outliers"),
    )
    return agg.select(key, F.col("n").cast("bigint"), "lower_whisker", "lower_hinge", "median",
                      "upper_hinge", "upper_whisker", F.col("n_outliers").cast("bigint"))


def approx_quartiles(returns: DataFrame, key: str = "ticker", value: str = "ret",
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per key from a mergeable quantile sketch.

    The sketch's rank error is ``1 / accuracy`` of the group size, and its
    answers are values of the group.  Partial sketches merge across tasks, so
    a hot key never needs its values in one place.
    """
    v = F.col(value)
    agg = returns.where(v.isNotNull()).groupBy(key).agg(
        F.count(v).alias("n_returns"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return agg.select(key, F.col("n_returns").cast("bigint"), F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
