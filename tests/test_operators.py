"""Operators on small rows built here, including odd ones, against hand-worked values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketframe.operators import performance as perf
from marketframe.operators.relational import drop_last_rows, not_in, with_position
from marketframe.operators.timeseries import fill_forward, gap_profile
from marketframe.operators.versions import latest_versions

ASSET = [0.10, -0.05, 0.02, 0.04, -0.10, 0.08]
BENCH = [0.05, -0.02, 0.01, 0.03, -0.04, 0.02]


def _series(spark, name, values):
    base = dt.date(2012, 1, 31)
    rows = [(name, base + dt.timedelta(days=31 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, date date, ret double")


@pytest.fixture(scope="module")
def returns(spark):
    return _series(spark, "A", ASSET).unionByName(_series(spark, "B", BENCH))


@pytest.mark.parametrize("values, expected", [
    ([1, None, None, 4], [1, 1, 1, 4]),
    ([1, None, None, None, 5], [1, None, None, None, 5]),
    ([None, None, 3, None], [None, None, 3, 3]),
    ([1, None, None, None], [1, None, None, None]),
    ([None, None, None], [None, None, None]),
])
def test_fill_forward_examples(spark, values, expected):
    df = spark.createDataFrame([("S", i, None if v is None else float(v)) for i, v in enumerate(values)],
                               "symbol string, date int, adj_close double")
    out = fill_forward(df, 2).orderBy("date").collect()
    assert [r.adj_close for r in out] == [None if v is None else float(v) for v in expected]
    assert [r.filled for r in out] == [a is None and b is not None for a, b in zip(values, expected)]
    again = fill_forward(fill_forward(df, 2).drop("filled"), 2).orderBy("date").collect()
    assert [r.adj_close for r in again] == [r.adj_close for r in out]


def test_gap_profile(spark):
    values = [None, 1.0, None, None, 2.0, None, None, None]
    df = spark.createDataFrame([("S", i, v) for i, v in enumerate(values)],
                               "symbol string, date int, adj_close double")
    row = gap_profile(df).first()
    assert (row.missing, row.longest_gap) == (6, 3)


def test_return_stats_hand_case(spark, returns):
    a = perf.return_stats(returns).where("symbol = 'A'").first()
    assert a.observations == 6 and a.nas == 0
    assert (a.q1, a.median, a.q3) == pytest.approx((-0.0325, 0.03, 0.07), abs=1e-9)
    assert a.mean == pytest.approx(0.015, abs=1e-9)
    assert a.geo_mean == pytest.approx(0.012518, abs=1e-6)
    assert a.stdev == pytest.approx(0.076877, abs=1e-6)
    assert a.se_mean == pytest.approx(0.031385, abs=1e-6)
    assert (a.lcl_mean, a.ucl_mean) == pytest.approx((-0.065677, 0.095677), abs=1e-6)
    assert (a.skewness, a.kurtosis) == pytest.approx((-0.429652, -1.191528), abs=1e-6)


def test_return_distribution_hand_case(spark, returns):
    a = perf.return_distribution(returns).where("symbol = 'A'").first()
    assert a.sample_skewness == pytest.approx(-0.773374, abs=1e-6)
    assert a.sample_excess_kurtosis == pytest.approx(-0.975289, abs=1e-6)
    assert a.kurtosis == pytest.approx(a.excess_kurtosis + 3, abs=1e-12)


def test_annualized_and_cumulative_hand_case(spark, returns):
    a = perf.annualized_returns(returns).where("symbol = 'A'").first()
    assert (a.ann_return, a.ann_stdev, a.sharpe) == pytest.approx((0.161, 0.266308, 0.604562), abs=1e-6)
    paths = perf.wealth_paths(returns).where("symbol = 'A'").orderBy("date").collect()
    assert [r.cum_return for r in paths] == pytest.approx(
        [0.1, 0.045, 0.0659, 0.108536, -0.002318, 0.077497], abs=1e-6)
    assert [r.drawdown for r in paths] == pytest.approx([0, -0.05, -0.031, 0, -0.1, -0.028], abs=1e-6)
    total = perf.cumulative_return(returns).where("symbol = 'A'").first()[1]
    assert total == pytest.approx(paths[-1].cum_return, abs=1e-12)
    deepest = perf.max_drawdown(perf.wealth_paths(returns)).where("symbol = 'A'").first()
    assert deepest.max_drawdown == pytest.approx(-0.1) and deepest.trough_date == paths[4].date


def test_capm_hand_case(spark, returns):
    a = perf.capm(returns, "B").first()
    assert a.symbol == "A" and a.n_pairs == 6
    expected = dict(alpha=-0.003617, beta=2.234043, beta_bull=1.6, beta_bear=2.5, r_squared=0.926126,
                    ann_alpha=-0.042551, correlation=0.962354, correlation_p=0.002099,
                    tracking_error=0.158997, active_premium=0.062270, information_ratio=0.391645,
                    treynor=0.072067)
    for k, v in expected.items():
        assert getattr(a, k) == pytest.approx(v, abs=1e-6), k


def test_box_summary_hand_case(spark, returns):
    a = perf.box_summary(returns).where("symbol = 'A'").first()
    assert (a.lower_hinge, a.median, a.upper_hinge) == pytest.approx((-0.05, 0.03, 0.08))
    assert (a.lower_whisker, a.upper_whisker, a.n_outliers, a.n) == (-0.10, 0.10, 0, 6)


def test_odd_series(spark):
    rows = _series(spark, "C", [0.01, 0.01, 0.01]) \
        .unionByName(_series(spark, "D", [0.5])) \
        .unionByName(_series(spark, "E", [None, None])) \
        .unionByName(_series(spark, "F", [0.2, -1.0, 0.3]))
    stats = {r.symbol: r for r in perf.return_stats(rows).collect()}
    assert stats["C"].skewness is None and stats["C"].variance == pytest.approx(0.0)
    assert stats["D"].stdev is None and stats["D"].lcl_mean is None
    assert stats["E"].observations == 0 and stats["E"].nas == 2 and stats["E"].mean is None
    ann = {r.symbol: r for r in perf.annualized_returns(rows).collect()}
    assert ann["F"].ann_return == -1.0 and ann["E"].ann_return is None
    box = {r.symbol for r in perf.box_summary(rows).collect()}
    assert "E" not in box and "D" in box


def test_series_against_itself_has_unit_beta(spark, returns):
    same = returns.where("symbol = 'A'").unionByName(
        returns.where("symbol = 'A'").withColumn("symbol", F.lit("A2")))
    row = perf.capm(same, "A2").first()
    assert row.beta == pytest.approx(1.0) and row.alpha == pytest.approx(0.0, abs=1e-12)


def test_not_in_three_valued(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    with_null = spark.createDataFrame([("a",), (None,)], "k string")
    plain = spark.createDataFrame([("a",)], "k string")
    empty = spark.createDataFrame([], "k string")
    assert not_in(left, "k", with_null, "k").count() == 0
    assert sorted(r.k for r in not_in(left, "k", plain, "k").collect()) == ["b"]
    assert not_in(left, "k", empty, "k").count() == 3


def test_with_position_is_consecutive(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    out = with_position(df, [F.col("k")], partitions=7).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, 1001))
    assert [r.k for r in out] == sorted(r.k for r in out)


def test_with_position_numbers_many_wide_rows_once(spark):
    df = spark.range(0, 30_000).select(
        (F.col("id") * 7919 % 30_011).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("other"))
    out = with_position(df, [F.col("k")], partitions=16)
    found = out.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(found) == (1, 30_000, 30_000)
    assert out.filter("position < 4").count() == 3


def test_exact_multiples_of_the_benchmark_have_no_p_value(spark):
    from marketframe.operators.performance import capm_aggregates, capm_measures
    returns = [0.013, -0.021, 0.007, 0.034, -0.011, 0.002, 0.019, -0.005]
    rows = [(f"S{k}", k / 7 * r, r) for k in range(1, 30) for r in returns]
    df = spark.createDataFrame(rows, "symbol string, a double, b double")
    measures = capm_measures()
    out = (df.groupBy("symbol").agg(*capm_aggregates(F.col("a"), F.col("b")))
           .select(measures["correlation"].alias("r"), measures["correlation_p"].alias("p")).collect())
    assert len(out) == 29 and all(x.p is None and -1 <= x.r <= 1 for x in out)


def test_drop_last_rows_removes_one_copy(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), ("b", None), ("b", 2.0)], "s string, v double")
    out = drop_last_rows(df, [F.col("s").desc(), F.col("v").desc_nulls_first()])
    assert sorted(out.collect(), key=str) == sorted(
        [r for r in df.collect()][:1] + [df.collect()[2], df.collect()[3]], key=str)


def test_latest_versions_ignores_batching(spark):
    # made-up versions of one key delivered in several batches, two tied on time
    rows = [("T", 1, 10, 1, 1.0), ("T", 1, 20, 2, 2.0), ("T", 1, 20, 2, 3.0), ("T", 2, 5, 1, None)]
    df = spark.createDataFrame(rows, "ticker string, date int, ingested_at int, batch_id int, p double")
    whole = latest_versions(df, ["ticker", "date"], ["ingested_at", "batch_id"]).collect()
    first = latest_versions(df.limit(2), ["ticker", "date"], ["ingested_at", "batch_id"])
    merged = latest_versions(first.unionByName(df), ["ticker", "date"], ["ingested_at", "batch_id"])
    assert sorted(whole, key=str) == sorted(merged.collect(), key=str)
    assert {r.date: r.p for r in whole} == {1: 3.0, 2: None}
