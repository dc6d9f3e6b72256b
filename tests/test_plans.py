"""Physical plans: filters reach the scan, only needed columns are read, no Python in the hot path."""

from __future__ import annotations

from marketframe.plans import companies, quotes, report, returns

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_quote_scan(spark):
    plan = _plan(returns.window_prices(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(date,2011-12-30)" in plan
    assert "LessThanOrEqual(date,2017-12-31)" in plan
    assert "ReadSchema: struct<ticker:string,date:date,adj_close:float>" in plan


def test_listing_range_reads_two_columns(spark):
    plan = _plan(quotes.listing_range(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<ticker:string,date:date>" in plan


def test_no_python_evaluation_in_plans(spark):
    path = data_dir("sf0.001")
    jobs = [companies.coverage_report, quotes.daily_simple_returns, returns.fill_price_gaps,
            report.capm, report.return_stats, report.box_summary]
    for job in jobs:
        plan = _plan(job(spark, path))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_latest_versions_aggregate_before_shuffle(spark):
    plan = _plan(quotes.daily_simple_returns(spark, data_dir("sf0.001")))
    # the latest-version aggregate runs partially before its shuffle on (ticker, date)
    assert "partial_max" in plan
    assert "hashpartitioning(ticker" in plan


RISKY = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def test_no_cross_products_or_nested_loops(spark):
    path = data_dir("sf0.001")
    jobs = [companies.coverage_report, companies.listed_not_quoted_null_aware,
            companies.quoted_not_listed_null_aware, companies.all_tickers,
            companies.coverage_by_market, companies.dual_listed_symbols,
            quotes.listing_range_ordered, quotes.first_listed_tickers, quotes.last_listed_tickers,
            quotes.first_rows, quotes.approx_return_quantiles, returns.month_end_price_grid,
            returns.gap_fill_report, returns.panel_corner, returns.drop_last_rows,
            returns.monthly_returns_calendar_count, returns.monthly_returns_latest_version,
            report.performance_with_company, report.max_drawdown]
    for job in jobs:
        plan = _plan(job(spark, path))
        found = [r for r in RISKY if r in plan]
        assert not found, f"{job.__name__}: {found}"
