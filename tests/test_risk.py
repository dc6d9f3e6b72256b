"""Market and risk jobs on hand-worked series, and common factors against the full correlation matrix."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from marketframe.plans import market, risk
from marketframe.sources.workspace import Workspace

DAY = dt.date(2020, 1, 31)


def month(k):
    return dt.date(2015 + k // 12, k % 12 + 1, 28)


def test_factors_equal_those_of_the_correlation_matrix(spark):
    rng = np.random.default_rng(1)
    rets = rng.normal(size=(40, 3)) @ rng.normal(size=(3, 24)) + 0.3 * rng.normal(size=(40, 24))
    rows = [(f"S{s:02d}", month(k), float(r)) for s, series in enumerate(rets) for k, r in enumerate(series)]
    rows += [("FLAT", month(k), 0.1) for k in range(24)] + [("GAP", month(k), None if k == 3 else 0.1 * k) for k in range(24)]
    out = risk.risk_factors_of(spark.createDataFrame(rows, "symbol string, date date, ret double"), Workspace(spark)).collect()
    values, vectors = np.linalg.eigh(np.corrcoef(rets))
    assert len(out) == 5 * 40
    for r in out:
        vector = vectors[:, -r.factor] * np.sqrt(values[-r.factor])
        vector *= np.sign(vector[np.abs(vector) > 0.001][0])
        assert r.share == pytest.approx(values[-r.factor] / 40) and r.loading == pytest.approx(vector[int(r.symbol[1:])], abs=1e-8)


def test_no_factors_without_stocks(spark):
    empty = spark.createDataFrame([], "symbol string, date date, ret double")
    assert risk.risk_factors_of(empty, Workspace(spark)).count() == 0


def test_a_loss_is_tested_against_the_forecast_before_it(spark):
    rets = [0.01] * 30 + [-0.5, -0.5, None]
    rows = [("A", DAY + dt.timedelta(k), r) for k, r in enumerate(rets)] + [("B", DAY, None)]
    a, b = sorted(risk.value_at_risk_of(spark.createDataFrame(rows, "ticker string, date date, ret double")).collect())
    variance = 0.0001
    for _ in range(2):
        variance = 0.94 * variance + 0.06 * 0.25
    # The first fall breaks the calm forecast; the forecast after it allows for 0.285, so the second does too.
    assert (a.n_tested, a.n_exceeded) == (2, 2) and a.value_at_risk == pytest.approx(2.326 * variance ** 0.5)
    assert tuple(b) == ("B", 0, 0, None)


def test_downside_figures_by_hand(spark):
    rows = [("A", month(k), r) for k, r in enumerate([0.1, -0.1, 0.3, None, -0.3])] + [("B", month(0), None)]
    a, b = sorted(risk.downside_risk_of(spark.createDataFrame(rows, "symbol string, date date, ret double")).collect())
    assert a.semi_deviation == a.downside_deviation == pytest.approx((0.1 / 4) ** 0.5)
    assert (a.sortino, a.var_95, a.es_95) == (pytest.approx(0), pytest.approx(-0.27), pytest.approx(-0.3))
    assert tuple(b) == ("B", *[None] * 6)


def test_portfolios_leave_out_the_latest_months(spark):
    # Twelve stocks; the k-th earns k % a month, until all trade places in the last two months.
    rows = [(f"S{s:02d}", month(k), 0.01 * (s if k < 11 else 11 - s)) for s in range(12) for k in range(13)]
    out = sorted(risk.momentum_of(spark.createDataFrame(rows, "symbol string, date date, ret double")).collect())
    assert {r.date for r in out} == {month(12)} and sum(r.n_symbols for r in out) == 12
    assert out[0].ret == pytest.approx(0.105) and out[0].n_symbols == 2 and out[-1].ret == pytest.approx(0.0)


def test_bars_skip_missing_prices(spark):
    nan = float("nan")
    rows = [("A", dt.date(2020, 1, 2), nan, 5.0, 1.0, 2.0, 10.0), ("A", dt.date(2020, 1, 3), 3.0, 4.0, nan, 7.0, None),
            ("A", dt.date(2020, 1, 4), 4.0, nan, 0.0, None, 5.0), ("A", dt.date(2020, 2, 1), None, None, None, nan, nan)]
    df = spark.createDataFrame(rows, "ticker string, date date, adj_open float, adj_high float, adj_low float, "
                                     "adj_close float, adj_volume double")
    out = [tuple(r)[1:] for r in market.monthly_bars_of(df).orderBy("month").collect()]
    assert out == [(dt.date(2020, 1, 1), 3.0, 5.0, 0.0, 7.0, 15.0, 3), (dt.date(2020, 2, 1), *[None] * 5, 1)]
