"""Every job with a reference query returns the same multiset of rows as DuckDB."""

from __future__ import annotations

import pytest

from marketframe.plans import companies, market, quotes, report, returns, risk
from marketframe.plans import reference_sql as ref
from marketframe.streaming import quotes as streaming

from .conftest import assert_same_rows, data_dir, duck

CASES = {
    "company_master": (companies.company_master, ref.COMPANY_MASTER_SQL),
    "company_master_as_run": (companies.company_master_as_run, ref.COMPANY_MASTER_AS_RUN_SQL),
    "company_master_trim_first": (companies.company_master_trim_first,
                                  ref.COMPANY_MASTER_TRIM_FIRST_SQL),
    "company_view": (companies.company_view, ref.COMPANY_VIEW_SQL),
    "parse_market_cap": (companies.parse_market_caps, ref.PARSE_MARKET_CAP_SQL),
    "clean_markets": (companies.reset_markets, ref.CLEAN_MARKETS_SQL),
    "audit_company_key": (companies.audit_company_key, ref.AUDIT_COMPANY_KEY_SQL),
    "audit_company_market_fk": (companies.audit_company_market_fk, ref.AUDIT_COMPANY_MARKET_FK_SQL),
    "audit_company_columns": (companies.audit_company_columns, ref.AUDIT_COMPANY_COLUMNS_SQL),
    "company_names_like": (companies.company_names_like, ref.COMPANY_NAMES_LIKE_SQL),
    "company_names_ending_inc": (companies.company_names_ending_inc,
                                 ref.COMPANY_NAMES_ENDING_INC_SQL),
    "dual_listed_symbols": (companies.dual_listed_symbols, ref.DUAL_LISTED_SYMBOLS_SQL),
    "coverage_report": (companies.coverage_report, ref.COVERAGE_REPORT_SQL),
    "listed_not_quoted": (companies.listed_not_quoted, ref.LISTED_NOT_QUOTED_SQL),
    "listed_not_quoted_null_aware": (companies.listed_not_quoted_null_aware,
                                     ref.LISTED_NOT_QUOTED_NULL_AWARE_SQL),
    "quoted_not_listed": (companies.quoted_not_listed, ref.QUOTED_NOT_LISTED_SQL),
    "quoted_not_listed_null_aware": (companies.quoted_not_listed_null_aware,
                                     ref.QUOTED_NOT_LISTED_NULL_AWARE_SQL),
    "all_tickers": (companies.all_tickers, ref.ALL_TICKERS_SQL),
    "coverage_by_market": (companies.coverage_by_market, ref.COVERAGE_BY_MARKET_SQL),
    "table_row_counts": (quotes.table_row_counts, ref.TABLE_ROW_COUNTS_SQL),
    "quote_upsert": (quotes.quote_upsert, ref.QUOTE_UPSERT_SQL),
    "stream_quote_upsert": (streaming.stream_quote_upsert, ref.QUOTE_UPSERT_SQL),
    "listing_range": (quotes.listing_range, ref.LISTING_RANGE_SQL),
    "stream_listing_range": (streaming.stream_listing_range, ref.LISTING_RANGE_SQL),
    "listing_range_ordered": (quotes.listing_range_ordered, ref.LISTING_RANGE_ORDERED_SQL),
    "first_listed_tickers": (quotes.first_listed_tickers, ref.FIRST_LISTED_TICKERS_SQL),
    "last_listed_tickers": (quotes.last_listed_tickers, ref.LAST_LISTED_TICKERS_SQL),
    "rows_per_symbol": (quotes.rows_per_symbol, ref.ROWS_PER_SYMBOL_SQL),
    "yearly_close_range": (quotes.yearly_close_range, ref.YEARLY_CLOSE_RANGE_SQL),
    "distinct_ticker_count": (quotes.distinct_ticker_count, ref.DISTINCT_TICKER_COUNT_SQL),
    "quote_date_extremes": (quotes.quote_date_extremes, ref.QUOTE_DATE_EXTREMES_SQL),
    "audit_quote_key": (quotes.audit_quote_key, ref.AUDIT_QUOTE_KEY_SQL),
    "audit_quote_columns": (quotes.audit_quote_columns, ref.AUDIT_QUOTE_COLUMNS_SQL),
    "first_rows": (quotes.first_rows, ref.FIRST_ROWS_SQL),
    "daily_simple_returns": (quotes.daily_simple_returns, ref.DAILY_SIMPLE_RETURNS_SQL),
    "null_sector_quotes": (quotes.null_sector_quotes, ref.NULL_SECTOR_QUOTES_SQL),
    "null_sector_report": (quotes.null_sector_report, ref.NULL_SECTOR_REPORT_SQL),
    "quote_date_parts": (quotes.quote_date_parts, ref.QUOTE_DATE_PARTS_SQL),
    "month_end_dates": (returns.month_end_dates, ref.MONTH_END_DATES_SQL),
    "window_prices": (returns.window_prices, ref.WINDOW_PRICES_SQL),
    "completeness_scores": (returns.completeness_scores, ref.COMPLETENESS_SCORES_SQL),
    "dedupe_prices_mean": (returns.dedupe_prices_mean, ref.DEDUPE_PRICES_MEAN_SQL),
    "month_end_price_grid": (returns.month_end_price_grid, ref.MONTH_END_PRICE_GRID_SQL),
    "fill_price_gaps": (returns.fill_price_gaps, ref.FILL_PRICE_GAPS_SQL),
    "gap_fill_report": (returns.gap_fill_report, ref.GAP_FILL_REPORT_SQL),
    "panel_corner": (returns.panel_corner, ref.PANEL_CORNER_SQL),
    "drop_last_rows": (returns.drop_last_rows, ref.DROP_LAST_ROWS_SQL),
    "monthly_returns": (returns.monthly_returns, ref.MONTHLY_RETURNS_SQL),
    "export_returns_wide": (returns.export_returns_wide, ref.EXPORT_RETURNS_WIDE_SQL),
    "monthly_returns_screened": (returns.monthly_returns_screened, ref.MONTHLY_RETURNS_SCREENED_SQL),
    "monthly_returns_calendar_count": (returns.monthly_returns_calendar_count,
                                       ref.MONTHLY_RETURNS_CALENDAR_COUNT_SQL),
    "monthly_returns_latest_version": (returns.monthly_returns_latest_version,
                                       ref.MONTHLY_RETURNS_LATEST_VERSION_SQL),
    "extreme_return_symbols": (returns.extreme_return_symbols, ref.EXTREME_RETURN_SYMBOLS_SQL),
    "return_distribution": (report.return_distribution, ref.RETURN_DISTRIBUTION_SQL),
    "annualized_returns": (report.annualized, ref.ANNUALIZED_RETURNS_SQL),
    "cumulative_return": (report.cumulative_return, ref.CUMULATIVE_RETURN_SQL),
    "cumulative_series": (report.cumulative_series, ref.CUMULATIVE_SERIES_SQL),
    "drawdown_series": (report.drawdown_series, ref.DRAWDOWN_SERIES_SQL),
    "max_drawdown": (report.max_drawdown, ref.MAX_DRAWDOWN_SQL),
    "box_summary": (report.box_summary, ref.BOX_SUMMARY_SQL),
    "performance_report": (report.performance_report, ref.PERFORMANCE_REPORT_SQL),
    "performance_with_company": (report.performance_with_company, ref.PERFORMANCE_WITH_COMPANY_SQL),
    "daily_refresh": (report.daily_refresh, ref.DAILY_REFRESH_SQL),
    "quote_gaps": (quotes.quote_gaps, ref.QUOTE_GAPS_SQL),
    "quote_version_history": (quotes.quote_version_history, ref.QUOTE_VERSION_HISTORY_SQL),
    "purge_unlisted_quotes": (quotes.purge_unlisted_quotes, ref.PURGE_UNLISTED_QUOTES_SQL),
    "last_rows": (returns.last_rows, ref.LAST_ROWS_SQL),
    "returns_vs_benchmark": (report.returns_vs_benchmark, ref.RETURNS_VS_BENCHMARK_SQL),
    "rolling_beta": (report.rolling_beta, ref.ROLLING_BETA_SQL),
    "sector_returns": (report.sector_returns, ref.SECTOR_RETURNS_SQL),
    "drawdown_episodes": (report.drawdown_episodes, ref.DRAWDOWN_EPISODES_SQL),
    "monthly_bars": (market.monthly_bars, ref.MONTHLY_BARS_SQL),
    "delivery_report": (market.delivery_report, ref.DELIVERY_REPORT_SQL),
    "market_breadth": (market.market_breadth, ref.MARKET_BREADTH_SQL),
    "downside_risk": (risk.downside_risk, ref.DOWNSIDE_RISK_SQL),
    "value_at_risk_backtest": (risk.value_at_risk_backtest, ref.VALUE_AT_RISK_BACKTEST_SQL),
    "momentum_portfolios": (risk.momentum_portfolios, ref.MOMENTUM_PORTFOLIOS_SQL),
    "point_in_time_returns": (risk.point_in_time_returns, ref.POINT_IN_TIME_RETURNS_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    df = job(spark, path)
    con = duck(path)
    cursor = con.execute(sql)
    assert [d[0].lower() for d in cursor.description] == [c.lower() for c in df.columns]
    expected = cursor.fetchall()
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, expected, df.columns)
