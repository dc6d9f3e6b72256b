"""Reference SQL of the jobs, as an independent statement of what each returns.

Each constant is one DuckDB query over views named after the source tables
(``eod_quotes``, ``company_listings``, ``stock_mkt``, ``eod_indices``,
``custom_calendar``).  The tests run it next to the Spark job and compare the
results as multisets.  Jobs whose result needs Student's t, an approximate
sketch or written files are checked in other ways and have no entry here.
"""

from __future__ import annotations

# ---------------------------------------------------------------- companies
_MARKETS = """markets AS (
  SELECT trim(stock_mkt_name, ' ') AS stock_mkt_name FROM stock_mkt
  UNION SELECT 'HARBOR')"""


def _company_ctes(by: str = "name", trim_first: bool = False) -> str:
    sector, industry = ("sector", "industry") if by == "name" else ("industry", "sector")

    def clean(col: str, sentinel: bool, trimmed: bool) -> str:
        steps = [("trim", trimmed), ("null", sentinel)]
        if not trim_first:
            steps.reverse()
        for step, on in steps:
            if on:
                col = f"trim({col}, ' ')" if step == "trim" else f"nullif({col}, 'n/a')"
        return col

    return f"""{_MARKETS},
cleaned AS (
  SELECT {clean('symbol', True, False)} AS symbol,
         {clean('exchange', False, True)} AS stock_mkt_name,
         {clean('name', True, True)} AS company_name,
         {clean('market_cap', True, True)} AS market_cap_text,
         {clean(sector, True, True)} AS sector,
         {clean(industry, True, True)} AS industry
  FROM company_listings),
valid AS (
  SELECT DISTINCT * FROM cleaned
  WHERE symbol IS NOT NULL AND stock_mkt_name IN (SELECT stock_mkt_name FROM markets)),
master AS (
  SELECT symbol, stock_mkt_name, company_name, market_cap_text, sector, industry
  FROM (SELECT *, count(*) OVER (PARTITION BY symbol, stock_mkt_name) AS n FROM valid)
  WHERE n = 1)"""


def _market_cap(t: str) -> str:
    body = f"substring({t}, 2, length({t}) - 2)"
    return (f"(CASE WHEN right({t}, 1) = 'B' THEN 1e9 WHEN right({t}, 1) = 'M' THEN 1e6 END"
            f" * CASE WHEN length({t}) >= 3 AND regexp_full_match({body},"
            f" '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({body} AS DOUBLE) END)")


COMPANIES = _company_ctes()
VIEW = f"""{COMPANIES},
view AS (SELECT *, {_market_cap('market_cap_text')} AS mkt_cap_usd FROM master)"""

COMPANY_MASTER_SQL = f"WITH {COMPANIES} SELECT * FROM master"
COMPANY_MASTER_AS_RUN_SQL = f"WITH {_company_ctes(by='position')} SELECT * FROM master"
COMPANY_MASTER_TRIM_FIRST_SQL = f"WITH {_company_ctes(trim_first=True)} SELECT * FROM master"
COMPANY_VIEW_SQL = f"WITH {VIEW} SELECT * FROM view"

PARSE_MARKET_CAP_SQL = f"""
SELECT market_cap, {_market_cap("trim(nullif(market_cap, 'n/a'), ' ')")} AS mkt_cap_usd
FROM (SELECT DISTINCT market_cap FROM company_listings WHERE market_cap IS NOT NULL)"""

CLEAN_MARKETS_SQL = f"WITH {_MARKETS} SELECT stock_mkt_name FROM markets"

AUDIT_COMPANY_KEY_SQL = f"""WITH {COMPANIES},
lines AS (SELECT symbol, stock_mkt_name, count(*) AS n_lines FROM cleaned GROUP BY 1, 2),
dist AS (SELECT symbol, stock_mkt_name, count(*) AS n_distinct
         FROM (SELECT DISTINCT * FROM cleaned) GROUP BY 1, 2)
SELECT l.symbol, l.stock_mkt_name, n_lines, n_distinct
FROM lines l JOIN dist d
  ON l.symbol IS NOT DISTINCT FROM d.symbol AND l.stock_mkt_name IS NOT DISTINCT FROM d.stock_mkt_name
WHERE n_lines > 1 OR l.symbol IS NULL"""

AUDIT_COMPANY_MARKET_FK_SQL = """
SELECT trim(exchange, ' ') AS stock_mkt_name, count(*) AS n_lines
FROM company_listings
WHERE trim(exchange, ' ') IS NOT NULL
  AND trim(exchange, ' ') NOT IN (SELECT trim(stock_mkt_name, ' ') FROM stock_mkt)
GROUP BY 1"""

_LISTING_LIMITS = {"symbol": 16, "name": 100, "last_sale": 100, "market_cap": 100, "ipo_year": 100,
                   "sector": 100, "industry": 100, "summary_quote": 100, "blank": 100,
                   "exchange": 16}
AUDIT_COMPANY_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count,"
    f" count(*) FILTER (WHERE trim({c}, ' ') = 'n/a') AS na_count,"
    f" count(*) FILTER (WHERE length({c}) > {n}) AS over_length_count FROM company_listings"
    for c, n in _LISTING_LIMITS.items())

COMPANY_NAMES_LIKE_SQL = f"""WITH {COMPANIES}
SELECT DISTINCT company_name FROM master WHERE company_name LIKE '%Tech%'"""

COMPANY_NAMES_ENDING_INC_SQL = f"""WITH {COMPANIES}
SELECT DISTINCT company_name FROM master WHERE company_name LIKE '%Inc.'"""

DUAL_LISTED_SYMBOLS_SQL = f"""WITH {COMPANIES}
SELECT symbol, count(DISTINCT stock_mkt_name) AS n_markets,
       list_sort(list_distinct(list(stock_mkt_name))) AS markets
FROM master GROUP BY symbol HAVING count(DISTINCT stock_mkt_name) >= 2"""

COVERAGE_REPORT_SQL = f"""WITH {COMPANIES},
flags AS (SELECT symbol, bool_or(stock_mkt_name = 'HARBOR') AS on_harbor,
                 bool_or(stock_mkt_name <> 'HARBOR') AS on_other_market
          FROM master GROUP BY symbol),
q AS (SELECT DISTINCT ticker FROM eod_quotes)
SELECT coalesce(q.ticker, f.symbol) AS ticker, coalesce(on_harbor, false) AS on_harbor,
       coalesce(on_other_market, false) AS on_other_market, q.ticker IS NOT NULL AS quoted
FROM flags f FULL OUTER JOIN q ON f.symbol = q.ticker"""

LISTED_NOT_QUOTED_SQL = f"""WITH {COMPANIES}
SELECT DISTINCT symbol FROM master m
WHERE stock_mkt_name = 'HARBOR' AND NOT EXISTS (SELECT 1 FROM eod_quotes q WHERE q.ticker = m.symbol)"""

LISTED_NOT_QUOTED_NULL_AWARE_SQL = f"""WITH {COMPANIES}
SELECT DISTINCT symbol FROM master
WHERE stock_mkt_name = 'HARBOR' AND symbol NOT IN (SELECT DISTINCT ticker FROM eod_quotes)"""

QUOTED_NOT_LISTED_SQL = f"""WITH {COMPANIES}
SELECT DISTINCT ticker FROM eod_quotes q
WHERE NOT EXISTS (SELECT 1 FROM master m WHERE m.stock_mkt_name = 'HARBOR' AND m.symbol = q.ticker)"""

QUOTED_NOT_LISTED_NULL_AWARE_SQL = """
SELECT DISTINCT ticker FROM eod_quotes
WHERE ticker NOT IN (SELECT nullif(symbol, 'n/a') FROM company_listings
                     WHERE trim(exchange, ' ') = 'HARBOR')"""

ALL_TICKERS_SQL = f"""WITH {COMPANIES}
SELECT symbol AS ticker FROM master UNION SELECT ticker FROM eod_quotes"""

COVERAGE_BY_MARKET_SQL = f"""WITH {COMPANIES},
q AS (SELECT DISTINCT ticker FROM eod_quotes)
SELECT stock_mkt_name, count(DISTINCT symbol) AS n_symbols,
       count(DISTINCT symbol) FILTER (WHERE symbol IN (SELECT ticker FROM q)) AS n_quoted,
       count(DISTINCT symbol) - count(DISTINCT symbol) FILTER (WHERE symbol IN (SELECT ticker FROM q))
         AS n_unquoted
FROM master GROUP BY stock_mkt_name"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows,"
    f" CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER)"
    f" AS n_columns"
    for t in ("eod_quotes", "company_listings", "stock_mkt", "eod_indices", "custom_calendar"))

# ---------------------------------------------------------------- quotes
_VALUES = ("open", "high", "low", "close", "volume", "ex_dividend", "split_ratio", "adj_open",
           "adj_high", "adj_low", "adj_close", "adj_volume")


def _current(*values: str) -> str:
    """Latest version of each quote; of versions tied on time and batch, the greatest ``values``."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ("ingested_at", "batch_id", *values))
    return f"""current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY {order}) AS rn
    FROM eod_quotes) WHERE rn = 1)"""


CURRENT = _current(*_VALUES)
CURRENT_PRICES = _current("adj_close")

QUOTE_UPSERT_SQL = f"WITH {CURRENT} SELECT * FROM current"

LISTING_RANGE_SQL = """
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_dates
FROM eod_quotes GROUP BY ticker"""

LISTING_RANGE_ORDERED_SQL = f"""
SELECT row_number() OVER (ORDER BY first_date, ticker) AS position, *
FROM ({LISTING_RANGE_SQL})"""

FIRST_LISTED_TICKERS_SQL = """
SELECT DISTINCT ticker, date FROM eod_quotes WHERE date = (SELECT min(date) FROM eod_quotes)"""

LAST_LISTED_TICKERS_SQL = f"""
SELECT ticker, first_date, last_date FROM ({LISTING_RANGE_SQL})
WHERE first_date = (SELECT max(first_date) FROM ({LISTING_RANGE_SQL}))"""

ROWS_PER_SYMBOL_SQL = """
SELECT ticker, count(*) AS n_rows, count(DISTINCT date) AS n_dates,
       count(*) - count(DISTINCT date) AS n_extra
FROM eod_quotes GROUP BY ticker"""

DISTINCT_TICKER_COUNT_SQL = "SELECT count(*) AS n_tickers FROM (SELECT DISTINCT ticker FROM eod_quotes)"

QUOTE_DATE_EXTREMES_SQL = """
SELECT min(date) AS min_date, max(date) AS max_date, count(*) AS n_rows FROM eod_quotes"""

AUDIT_QUOTE_KEY_SQL = """
WITH lines AS (SELECT ticker, date, count(*) AS n_rows FROM eod_quotes GROUP BY 1, 2),
dist AS (SELECT ticker, date, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM eod_quotes)
         GROUP BY 1, 2)
SELECT l.ticker, l.date, n_rows, n_distinct
FROM lines l JOIN dist d ON l.ticker IS NOT DISTINCT FROM d.ticker AND l.date IS NOT DISTINCT FROM d.date
WHERE n_rows > 1 OR l.ticker IS NULL OR l.date IS NULL"""

_QUOTE_TYPES = {"ticker": "text", "date": "date", "open": "float", "high": "float", "low": "float",
                "close": "float", "volume": "float", "ex_dividend": "float",
                "split_ratio": "float", "adj_open": "float", "adj_high": "float",
                "adj_low": "float", "adj_close": "float", "adj_volume": "float",
                "ingested_at": "time", "batch_id": "int"}
AUDIT_QUOTE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if t == "float" else "CAST(0 AS BIGINT)")
    + " AS nan_count, "
    + ("count(*) FILTER (WHERE length(ticker) > 16)" if c == "ticker" else "CAST(0 AS BIGINT)")
    + " AS over_length_count FROM eod_quotes"
    for c, t in _QUOTE_TYPES.items())

FIRST_ROWS_SQL = f"""WITH {CURRENT_PRICES}
SELECT CAST(row_number() OVER (ORDER BY ticker, date) AS INTEGER) AS position, ticker, date, adj_close
FROM current ORDER BY ticker, date LIMIT 10"""

YEARLY_CLOSE_RANGE_SQL = f"""WITH {CURRENT_PRICES}
SELECT ticker, CAST(year(date) AS INTEGER) AS year, min(p) AS min_close, avg(p) AS avg_close,
       max(p) AS max_close, count(p) AS n_prices
FROM (SELECT ticker, date,
             CASE WHEN isnan(adj_close) THEN NULL ELSE CAST(adj_close AS DOUBLE) END AS p
      FROM current)
GROUP BY 1, 2"""

DAILY_RETURNS = f"""{CURRENT_PRICES},
daily AS (
  SELECT ticker, date,
         CASE WHEN lag(p) OVER w = 0 THEN NULL ELSE p / lag(p) OVER w - 1 END AS ret
  FROM (SELECT ticker, date,
               CASE WHEN isnan(adj_close) THEN NULL ELSE CAST(adj_close AS DOUBLE) END AS p
        FROM current)
  WINDOW w AS (PARTITION BY ticker ORDER BY date))"""

DAILY_SIMPLE_RETURNS_SQL = f"WITH {DAILY_RETURNS} SELECT * FROM daily"

NULL_SECTOR = f"""{VIEW}, {CURRENT},
null_sector AS (
  SELECT q.ticker, q.date, v.company_name, v.mkt_cap_usd, q.adj_open, q.adj_high, q.adj_low,
         q.adj_close, q.adj_volume
  FROM view v JOIN current q ON v.symbol = q.ticker
  WHERE v.stock_mkt_name = 'HARBOR' AND v.sector IS NULL)"""

NULL_SECTOR_QUOTES_SQL = f"WITH {NULL_SECTOR} SELECT * FROM null_sector"

NULL_SECTOR_REPORT_SQL = f"""WITH {NULL_SECTOR},
r AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n_dates
      FROM null_sector GROUP BY ticker)
SELECT *, first_date = (SELECT min(first_date) FROM r) AS listed_first,
          first_date = (SELECT max(first_date) FROM r) AS listed_last
FROM r"""

QUOTE_DATE_PARTS_SQL = f"""WITH {NULL_SECTOR}
SELECT ticker, date, CAST(year(date) AS INTEGER) AS y, CAST(month(date) AS INTEGER) AS m,
       CAST(day(date) AS INTEGER) AS d
FROM null_sector"""


# ---------------------------------------------------------------- returns
def _returns_ctes(count: str = "rows", quotes: str = "all") -> str:
    source = "eod_quotes" if quotes == "all" else "current"
    prefix = {"all": "", "latest": f"{CURRENT},", "latest_prices": f"{CURRENT_PRICES},"}[quotes]
    if count == "rows":
        n_rows = "count(*)"
    else:
        n_rows = "count(*) FILTER (WHERE date IN (SELECT date FROM month_ends))"
    return f"""{prefix}
month_ends AS (
  SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS period
  FROM custom_calendar
  WHERE trading = 1 AND eom = 1 AND date BETWEEN DATE '2011-12-30' AND DATE '2017-12-31'),
window_prices AS (
  SELECT * FROM (
    SELECT DISTINCT symbol, date, adj_close FROM (
      SELECT symbol, date,
             CASE WHEN isnan(adj_close) THEN NULL ELSE CAST(adj_close AS DOUBLE) END AS adj_close
      FROM eod_indices WHERE date BETWEEN DATE '2011-12-30' AND DATE '2017-12-31'
      UNION ALL
      SELECT ticker, date,
             CASE WHEN isnan(adj_close) THEN NULL ELSE CAST(adj_close AS DOUBLE) END
      FROM {source} WHERE date BETWEEN DATE '2011-12-30' AND DATE '2017-12-31'))
  UNION ALL SELECT 'HRBTR', DATE '2011-12-30', CAST(1875.40 AS DOUBLE)),
dedupe AS (
  SELECT symbol, date, count(*) AS n_values,
         CASE WHEN count(adj_close) = count(*) THEN avg(adj_close) END AS adj_close
  FROM window_prices GROUP BY symbol, date),
completeness AS (
  SELECT symbol, n_rows, n_rows / n AS score, n_rows / n >= 0.99 AS kept
  FROM (SELECT symbol, {n_rows} AS n_rows FROM window_prices GROUP BY symbol),
       (SELECT CAST(count(*) - 1 AS DOUBLE) AS n FROM month_ends)),
grid AS (
  SELECT k.symbol, m.date, m.period, d.adj_close
  FROM (SELECT symbol FROM completeness WHERE kept) k CROSS JOIN month_ends m
  LEFT JOIN dedupe d ON d.symbol = k.symbol AND d.date = m.date),
grouped AS (
  SELECT *, count(adj_close) OVER (PARTITION BY symbol ORDER BY date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
  FROM grid),
marked AS (
  SELECT *, adj_close IS NULL AND g > 0 AND count(*) OVER (PARTITION BY symbol, g) - 1 <= 5 AS filled,
         max(adj_close) OVER (PARTITION BY symbol, g) AS anchor
  FROM grouped),
filled AS (
  SELECT symbol, date, period, CASE WHEN filled THEN anchor ELSE adj_close END AS adj_close, filled
  FROM marked),
rets AS (
  SELECT symbol, date, period,
         CASE WHEN lag(adj_close) OVER w = 0 THEN NULL ELSE adj_close / lag(adj_close) OVER w - 1 END AS ret
  FROM filled WINDOW w AS (PARTITION BY symbol ORDER BY date)),
monthly_returns AS (SELECT symbol, date, ret FROM rets WHERE period > 0)"""


RETURNS = _returns_ctes()

MONTH_END_DATES_SQL = f"WITH {RETURNS} SELECT * FROM month_ends"
WINDOW_PRICES_SQL = f"WITH {RETURNS} SELECT * FROM window_prices"
COMPLETENESS_SCORES_SQL = f"WITH {RETURNS} SELECT * FROM completeness"
DEDUPE_PRICES_MEAN_SQL = f"WITH {RETURNS} SELECT * FROM dedupe"
MONTH_END_PRICE_GRID_SQL = f"WITH {RETURNS} SELECT symbol, date, adj_close FROM grid"
FILL_PRICE_GAPS_SQL = f"WITH {RETURNS} SELECT symbol, date, adj_close, filled FROM filled"
MONTHLY_RETURNS_SQL = f"WITH {RETURNS} SELECT * FROM monthly_returns"
EXPORT_RETURNS_WIDE_SQL = f"WITH {RETURNS} SELECT date, symbol, ret FROM monthly_returns"
MONTHLY_RETURNS_CALENDAR_COUNT_SQL = (
    f"WITH {_returns_ctes(count='calendar')} SELECT * FROM monthly_returns")
MONTHLY_RETURNS_LATEST_VERSION_SQL = (
    f"WITH {_returns_ctes(quotes='latest_prices')} SELECT * FROM monthly_returns")

GAP_FILL_REPORT_SQL = f"""WITH {RETURNS},
runs AS (SELECT symbol, g, count(*) - count(adj_close) AS nulls FROM grouped GROUP BY symbol, g),
before AS (SELECT symbol, sum(nulls) AS missing_before, max(nulls) AS longest_gap
           FROM runs GROUP BY symbol),
after AS (SELECT symbol, count(*) FILTER (WHERE adj_close IS NULL) AS missing_after
          FROM filled GROUP BY symbol)
SELECT symbol, CAST(missing_before AS BIGINT) AS missing_before, missing_after,
       CAST(missing_before - missing_after AS BIGINT) AS n_filled,
       CAST(longest_gap AS BIGINT) AS longest_gap
FROM before JOIN after USING (symbol)"""

PANEL_CORNER_SQL = f"""WITH {RETURNS}
SELECT symbol, date, adj_close FROM filled
WHERE symbol IN (SELECT symbol FROM completeness WHERE kept ORDER BY symbol LIMIT 4)
  AND date IN (SELECT date FROM month_ends ORDER BY date LIMIT 10)"""

DROP_LAST_ROWS_SQL = f"""WITH {RETURNS}
SELECT symbol, date, adj_close FROM (
  SELECT *, row_number() OVER (ORDER BY symbol, date, adj_close NULLS LAST) AS rn,
         count(*) OVER () AS n
  FROM window_prices) WHERE rn < n"""

EXTREME_RETURN_SYMBOLS_SQL = f"""WITH {RETURNS}
SELECT symbol, max(ret) AS max_ret, coalesce(max(ret) > 1.0, false) AS extreme
FROM monthly_returns GROUP BY symbol"""

MONTHLY_RETURNS_SCREENED_SQL = f"""WITH {RETURNS}
SELECT * FROM monthly_returns
WHERE symbol NOT IN (SELECT symbol FROM monthly_returns GROUP BY symbol HAVING max(ret) > 1.0)"""


# ---------------------------------------------------------------- analytics
def _moments(source: str = "monthly_returns") -> str:
    return f"""mom AS (
  SELECT symbol, count(ret) AS n, avg(ret) AS mu, stddev_samp(ret) AS s, var_samp(ret) AS v,
         product(1 + ret) AS prod, min(ret) AS lo, max(ret) AS hi
  FROM {source} GROUP BY symbol),
cm AS (
  SELECT r.symbol, avg(power(ret - mu, 2)) AS m2, avg(power(ret - mu, 3)) AS m3,
         avg(power(ret - mu, 4)) AS m4
  FROM {source} r JOIN mom USING (symbol) WHERE ret IS NOT NULL GROUP BY r.symbol),
shape AS (
  SELECT mom.*, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS g1,
         CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS g2
  FROM mom LEFT JOIN cm USING (symbol))"""


def _annualize(prod: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 AND {prod} >= 0 THEN power({prod}, 12.0 / {n}) - 1 END"


RETURN_DISTRIBUTION_SQL = f"""WITH {RETURNS}, {_moments()}
SELECT symbol, s AS stdev, g1 AS skewness, g2 + 3 AS kurtosis, g2 AS excess_kurtosis,
       CASE WHEN n >= 3 THEN g1 * n * n / ((n - 1) * (n - 2)) END AS sample_skewness,
       CASE WHEN n >= 4 THEN ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)) END
         AS sample_excess_kurtosis
FROM shape"""

ANNUALIZED_RETURNS_SQL = f"""WITH {RETURNS}, {_moments()},
a AS (SELECT symbol, {_annualize('prod', 'n')} AS ann_return, s * sqrt(12) AS ann_stdev FROM mom)
SELECT symbol, ann_return, ann_stdev,
       CASE WHEN ann_stdev <> 0 THEN ann_return / ann_stdev END AS sharpe
FROM a"""

CUMULATIVE_RETURN_SQL = f"""WITH {RETURNS}
SELECT symbol, product(1 + ret) - 1 AS cumulative_return FROM monthly_returns GROUP BY symbol"""

WEALTH = f"""{RETURNS},
wealth AS (
  SELECT symbol, date, ret,
         product(1 + coalesce(ret, 0)) OVER (PARTITION BY symbol ORDER BY date
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS w
  FROM monthly_returns),
paths AS (
  SELECT *, w - 1 AS cum_return,
         w / greatest(1.0, max(w) OVER (PARTITION BY symbol ORDER BY date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1
           AS drawdown
  FROM wealth)"""

CUMULATIVE_SERIES_SQL = f"WITH {WEALTH} SELECT symbol, date, cum_return FROM paths"
DRAWDOWN_SERIES_SQL = f"WITH {WEALTH} SELECT symbol, date, drawdown FROM paths"
MAX_DRAWDOWN_SQL = f"""WITH {WEALTH},
deepest AS (SELECT symbol, min(drawdown) AS max_drawdown FROM paths GROUP BY symbol)
SELECT d.symbol, any_value(d.max_drawdown) AS max_drawdown, min(p.date) AS trough_date
FROM deepest d JOIN paths p
  ON p.symbol = d.symbol AND round(p.drawdown, 10) = round(d.max_drawdown, 10)
GROUP BY d.symbol"""

BOX_SUMMARY_SQL = f"""WITH {RETURNS},
v AS (SELECT symbol, ret, row_number() OVER (PARTITION BY symbol ORDER BY ret) AS k,
             count(*) OVER (PARTITION BY symbol) AS n
      FROM monthly_returns WHERE ret IS NOT NULL),
d AS (SELECT *, floor((n + 3) / 2.0) / 2.0 AS h FROM v),
f AS (SELECT symbol, n,
             avg(ret) FILTER (WHERE k = floor(h) OR k = ceil(h)) AS lower_hinge,
             avg(ret) FILTER (WHERE k = floor(n + 1 - h) OR k = ceil(n + 1 - h)) AS upper_hinge,
             avg(ret) FILTER (WHERE k = floor((n + 1) / 2.0) OR k = ceil((n + 1) / 2.0)) AS median
      FROM d GROUP BY symbol, n),
b AS (SELECT v.symbol, v.ret, f.*, upper_hinge - lower_hinge AS spread
      FROM v JOIN f USING (symbol))
SELECT symbol, CAST(n AS BIGINT) AS n,
       min(ret) FILTER (WHERE ret >= lower_hinge - 1.5 * spread) AS lower_whisker,
       any_value(lower_hinge) AS lower_hinge, any_value(median) AS median,
       any_value(upper_hinge) AS upper_hinge,
       max(ret) FILTER (WHERE ret <= upper_hinge + 1.5 * spread) AS upper_whisker,
       count(*) FILTER (WHERE ret < lower_hinge - 1.5 * spread OR ret > upper_hinge + 1.5 * spread)
         AS n_outliers
FROM b GROUP BY symbol, n"""


def _report(returns: str) -> str:
    return f"""{returns}, {_moments()},
wealth AS (
  SELECT symbol, date, ret,
         product(1 + coalesce(ret, 0)) OVER (PARTITION BY symbol ORDER BY date
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS w
  FROM monthly_returns),
dd AS (
  SELECT symbol, min(w / greatest(1.0, max_w) - 1) AS max_drawdown FROM (
    SELECT *, max(w) OVER (PARTITION BY symbol ORDER BY date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_w FROM wealth)
  GROUP BY symbol),
pairs AS (
  SELECT r.symbol, r.ret AS a, b.ret AS b FROM monthly_returns r
  JOIN (SELECT date, ret FROM monthly_returns WHERE symbol = 'HRBTR') b USING (date)
  WHERE r.ret IS NOT NULL AND b.ret IS NOT NULL),
capm AS (
  SELECT symbol, count(*) AS n_pairs, avg(a) AS ma, avg(b) AS mb, covar_samp(a, b) AS cov,
         var_samp(a) AS va, var_samp(b) AS vb, product(1 + a) AS pa
  FROM pairs GROUP BY symbol),
measures AS (
  SELECT symbol, n_pairs, CASE WHEN vb <> 0 THEN cov / vb END AS beta, ma, mb, cov, va, vb,
         {_annualize('pa', 'n_pairs')} AS ann_a
  FROM capm),
report AS (
SELECT symbol, n AS observations, mu AS mean, s AS stdev, g1 AS skewness, g2 AS kurtosis,
       {_annualize('prod', 'n')} AS ann_return, s * sqrt(12) AS ann_stdev,
       CASE WHEN s <> 0 THEN ({_annualize('prod', 'n')}) / (s * sqrt(12)) END AS sharpe,
       prod - 1 AS cumulative_return, max_drawdown,
       CASE WHEN symbol = 'HRBTR' AND beta IS NOT NULL THEN 0.0 ELSE ma - beta * mb END AS alpha,
       CASE WHEN symbol = 'HRBTR' AND beta IS NOT NULL THEN 1.0 ELSE beta END AS beta,
       CASE WHEN symbol = 'HRBTR' AND beta IS NOT NULL THEN 1.0
            WHEN va * vb <> 0 THEN cov * cov / (va * vb) END AS r_squared,
       CASE WHEN symbol = 'HRBTR' AND beta IS NOT NULL THEN 1.0
            WHEN va * vb <> 0 THEN cov / (sqrt(va) * sqrt(vb)) END AS correlation,
       CASE WHEN symbol = 'HRBTR' THEN CASE WHEN beta IS NOT NULL THEN ann_a END
            WHEN beta <> 0 THEN ann_a / beta END AS treynor
FROM shape LEFT JOIN dd USING (symbol) LEFT JOIN measures USING (symbol))"""


PERFORMANCE_REPORT_SQL = f"WITH {_report(RETURNS)} SELECT * FROM report"
DAILY_REFRESH_SQL = f"WITH {_report(_returns_ctes(quotes='latest'))} SELECT * FROM report"

PERFORMANCE_WITH_COMPANY_SQL = f"""WITH {VIEW}, {_report(RETURNS)}
SELECT r.symbol, v.stock_mkt_name, v.company_name, v.sector, v.mkt_cap_usd, r.ann_return,
       r.ann_stdev, r.sharpe, r.beta, r.max_drawdown
FROM report r JOIN view v ON v.symbol = r.symbol"""

# ---------------------------------------------------------------- gaps, versions and adjusted closes
QUOTE_GAPS_SQL = """
WITH days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM custom_calendar WHERE trading = 1),
ranges AS (SELECT ticker, min(date) AS a, max(date) AS b FROM eod_quotes GROUP BY ticker),
missing AS (
  SELECT r.ticker, d.date, d.n - row_number() OVER (PARTITION BY r.ticker ORDER BY d.date) AS run
  FROM ranges r JOIN days d ON d.date BETWEEN r.a AND r.b
  WHERE NOT EXISTS (SELECT 1 FROM eod_quotes q WHERE q.ticker = r.ticker AND q.date = d.date))
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS n_days
FROM missing GROUP BY ticker, run"""

QUOTE_VERSION_HISTORY_SQL = f"""
WITH versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date, ingested_at
                                 ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in ("batch_id", *_VALUES))}) AS rn
    FROM eod_quotes) WHERE rn = 1)
SELECT *, lead(ingested_at) OVER (PARTITION BY ticker, date ORDER BY ingested_at) AS valid_to FROM versions"""

PURGE_UNLISTED_QUOTES_SQL = f"""WITH {CURRENT}
SELECT * FROM current WHERE ticker IN (SELECT symbol FROM company_listings WHERE symbol <> 'n/a')"""

LAST_ROWS_SQL = f"""WITH {RETURNS},
numbered AS (SELECT *, row_number() OVER (ORDER BY symbol DESC, date DESC, adj_close DESC NULLS FIRST) AS back
             FROM window_prices)
SELECT CAST(row_number() OVER (ORDER BY back DESC) AS INTEGER) AS position, symbol, date, adj_close
FROM numbered WHERE back <= 6"""

# ---------------------------------------------------------------- comparisons with the benchmark
RETURNS_VS_BENCHMARK_SQL = f"""WITH {WEALTH},
both_returns AS (SELECT r.symbol, r.date, r.ret, p.cum_return
                 FROM monthly_returns r JOIN paths p ON p.symbol = r.symbol AND p.date = r.date)
SELECT a.symbol, a.date, a.ret, b.ret AS benchmark_ret, a.cum_return, b.cum_return AS benchmark_cum_return
FROM both_returns a LEFT JOIN both_returns b ON b.symbol = 'HRBTR' AND b.date = a.date
WHERE a.symbol <> 'HRBTR'"""

ROLLING_BETA_SQL = f"""WITH {RETURNS},
months AS (SELECT date, row_number() OVER (ORDER BY date) AS m FROM (SELECT DISTINCT date FROM monthly_returns)),
numbered AS (SELECT r.*, m FROM monthly_returns r JOIN months USING (date)),
pairs AS (SELECT a.symbol, a.m, a.ret AS y, b.ret AS x
          FROM numbered a JOIN numbered b ON b.symbol = 'HRBTR' AND b.m = a.m
          WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL)
SELECT n.symbol, n.date, count(p.x) AS n_pairs,
       CASE WHEN n.m >= 36 AND min(p.x) < max(p.x) THEN regr_slope(p.y, p.x) END AS beta
FROM numbered n LEFT JOIN pairs p ON p.symbol = n.symbol AND p.m BETWEEN n.m - 35 AND n.m
WHERE n.symbol <> 'HRBTR' GROUP BY n.symbol, n.date, n.m"""

SECTOR_RETURNS_SQL = f"""WITH {COMPANIES}, {RETURNS}
SELECT c.sector, r.date, count(r.ret) AS n_symbols, avg(r.ret) AS ret
FROM monthly_returns r JOIN (SELECT DISTINCT sector, symbol FROM master) c ON c.symbol = r.symbol
GROUP BY c.sector, r.date"""

DRAWDOWN_EPISODES_SQL = f"""WITH {WEALTH},
falls AS (SELECT symbol, date, drawdown, drawdown <= -1e-9 AS fallen,
                  lead(date) OVER (PARTITION BY symbol ORDER BY date) AS following,
                  count(*) FILTER (WHERE drawdown > -1e-9) OVER (PARTITION BY symbol ORDER BY date) AS run
           FROM paths),
deepest AS (SELECT *, min(drawdown) OVER (PARTITION BY symbol, run) AS depth FROM falls WHERE fallen)
SELECT symbol, min(date) AS start_date, min(date) FILTER (WHERE drawdown < depth + 1e-9) AS trough_date,
       arg_max_null(following, date) AS recovery_date, min(depth) AS depth, count(*) AS n_months
FROM deepest GROUP BY symbol, run"""

# ---------------------------------------------------------------- market and risk
MONTHLY_BARS_SQL = f"""WITH {CURRENT},
p AS (SELECT ticker, date, CAST(date_trunc('month', date) AS DATE) AS month,
             {", ".join(f"CASE WHEN isnan(adj_{c}) THEN NULL ELSE adj_{c} END AS {c}" for c in ("open", "high", "low", "close", "volume"))}
      FROM current)
SELECT ticker, month, first(open ORDER BY date) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high,
       min(low) AS low, last(close ORDER BY date) FILTER (WHERE close IS NOT NULL) AS close, sum(volume) AS volume,
       count(*) AS n_days
FROM p GROUP BY ticker, month"""

DELIVERY_REPORT_SQL = f"""WITH history AS ({QUOTE_VERSION_HISTORY_SQL}),
v AS (SELECT *, ingested_at = min(ingested_at) OVER (PARTITION BY ticker, date) AS is_first,
             CAST(CAST(ingested_at AS TIMESTAMP) AS DATE) > date AS is_late FROM history)
SELECT q.*, coalesce(n_new, 0) AS n_new, coalesce(n_late, 0) AS n_late, coalesce(n_restated, 0) AS n_restated,
       coalesce(n_current, 0) AS n_current
FROM (SELECT batch_id, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
      FROM eod_quotes GROUP BY batch_id) q
LEFT JOIN (SELECT batch_id, count(*) FILTER (WHERE is_first) AS n_new,
                  count(*) FILTER (WHERE is_first AND is_late) AS n_late,
                  count(*) FILTER (WHERE NOT is_first) AS n_restated,
                  count(*) FILTER (WHERE valid_to IS NULL) AS n_current
           FROM v GROUP BY batch_id) USING (batch_id)"""

MARKET_BREADTH_SQL = f"""WITH {CURRENT},
p AS (SELECT ticker, date, adj_close AS c FROM current WHERE adj_close > 0 AND NOT isnan(adj_close)),
w AS (SELECT date, c, lag(c) OVER t AS before, min(date) OVER (PARTITION BY ticker) AS first_date,
             max(c) OVER y AS high, min(c) OVER y AS low
      FROM p WINDOW t AS (PARTITION BY ticker ORDER BY date),
                    y AS (PARTITION BY ticker ORDER BY date
                          RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT date, count(*) AS n_tickers, count(*) FILTER (WHERE c > before) AS n_up,
       count(*) FILTER (WHERE c < before) AS n_down, count(*) FILTER (WHERE c = before) AS n_unchanged,
       count(*) FILTER (WHERE c > high AND first_date <= date - 364) AS n_high,
       count(*) FILTER (WHERE c < low AND first_date <= date - 364) AS n_low
FROM w GROUP BY date"""

DOWNSIDE_RISK_SQL = f"""WITH {RETURNS}, {_moments()},
ranked AS (SELECT r.symbol, r.ret, n, mu, row_number() OVER (PARTITION BY r.symbol ORDER BY ret) AS k
           FROM monthly_returns r JOIN mom USING (symbol) WHERE ret IS NOT NULL),
d AS (SELECT symbol, sqrt(coalesce(sum((ret - mu) * (ret - mu)) FILTER (WHERE ret < mu), 0) / any_value(n)) AS semi_dev,
             sqrt(coalesce(sum(ret * ret) FILTER (WHERE ret < 0), 0) / any_value(n)) AS down,
             quantile_cont(ret, 0.05) AS var_95, avg(ret) FILTER (WHERE k <= 1 + (n - 1) // 20) AS es_95,
             stddev_pop(ret) AS sd
      FROM ranked GROUP BY symbol),
m AS (SELECT symbol, mu + sd * (z + (z * z - 1) * g1 / 6 + (z * z * z - 3 * z) * g2 / 24
                                - (2 * z * z * z - 5 * z) * g1 * g1 / 36) AS v
      FROM d JOIN shape USING (symbol), (SELECT CAST(-1.644854 AS DOUBLE) AS z))
SELECT s.symbol, semi_dev AS semi_deviation, down AS downside_deviation, CASE WHEN down <> 0 THEN mu / down END AS sortino,
       var_95, es_95, CASE WHEN m.v BETWEEN -1 AND 0 THEN m.v END AS modified_var_95
FROM shape s LEFT JOIN d USING (symbol) LEFT JOIN m USING (symbol)"""

VALUE_AT_RISK_BACKTEST_SQL = f"""WITH {DAILY_RETURNS},
r AS (SELECT ticker, ret, row_number() OVER (PARTITION BY ticker ORDER BY date) AS k FROM daily WHERE ret IS NOT NULL),
v AS (SELECT *, power(0.94, k) * sum(ret * ret * CASE WHEN k = 1 THEN 1 ELSE 0.06 END
                                     / power(0.94, CASE WHEN k = 1 THEN 1 ELSE k END))
                OVER (PARTITION BY ticker ORDER BY k) AS variance FROM r),
f AS (SELECT *, 2.326 * sqrt(lag(variance) OVER (PARTITION BY ticker ORDER BY k)) AS forecast,
             count(*) OVER (PARTITION BY ticker) AS n FROM v)
SELECT ticker, count(*) FILTER (WHERE k > 30) AS n_tested, count(*) FILTER (WHERE k > 30 AND ret < -forecast) AS n_exceeded,
       max(2.326 * sqrt(variance)) FILTER (WHERE k = n AND n >= 30) AS value_at_risk
FROM (SELECT DISTINCT ticker FROM daily) LEFT JOIN f USING (ticker) GROUP BY ticker"""

MOMENTUM_PORTFOLIOS_SQL = f"""WITH {RETURNS},
stocks AS (SELECT * FROM monthly_returns WHERE symbol NOT IN (SELECT symbol FROM eod_indices)),
s AS (SELECT symbol, date, ret, round(CASE WHEN count(ret) OVER w = 11 THEN product(1 + ret) OVER w - 1 END, 9) AS score
      FROM stocks WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 12 PRECEDING AND 2 PRECEDING)),
p AS (SELECT *, CAST(10 * (rank() OVER (PARTITION BY date ORDER BY score) - 1) // count(*) OVER (PARTITION BY date) + 1
                     AS INTEGER) AS portfolio FROM s WHERE score IS NOT NULL),
e AS (SELECT date, portfolio, count(*) AS n_symbols, avg(ret) AS ret FROM p GROUP BY date, portfolio)
SELECT *, product(1 + coalesce(ret, 0)) OVER (PARTITION BY portfolio ORDER BY date) - 1 AS cum_return FROM e"""


def _as_known(name: str, cutoff: str) -> str:
    """Prices on month-ends from the versions that had arrived by the end of the day ``cutoff``."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ("ingested_at", "batch_id", *_VALUES))
    return f"""{name} AS (
  SELECT ticker, date, period, CASE WHEN isnan(adj_close) THEN NULL ELSE CAST(adj_close AS DOUBLE) END AS price
  FROM (SELECT q.*, period, row_number() OVER (PARTITION BY ticker, q.date ORDER BY {order}) AS rn
        FROM eod_quotes q JOIN ends USING (date)
        WHERE {cutoff} IS NULL OR CAST(ingested_at AS TIMESTAMP) < {cutoff} + INTERVAL 1 DAY) WHERE rn = 1)"""


POINT_IN_TIME_RETURNS_SQL = f"""WITH {RETURNS},
ends AS (SELECT date, period, lead(date) OVER (ORDER BY date) AS next_date FROM month_ends),
{_as_known('final', 'CAST(NULL AS DATE)')}, {_as_known('known', 'q.date')}, {_as_known('later', 'next_date')},
r AS (SELECT f.ticker, f.date, k.price / nullif(l.price, 0) - 1 AS known_ret, f.price / nullif(b.price, 0) - 1 AS final_ret
      FROM final f LEFT JOIN known k USING (ticker, date)
      LEFT JOIN later l ON l.ticker = f.ticker AND l.period = f.period - 1
      LEFT JOIN final b ON b.ticker = f.ticker AND b.period = f.period - 1
      WHERE f.period > 0)
SELECT *, (known_ret IS NULL) <> (final_ret IS NULL) OR coalesce(abs(known_ret - final_ret) > 1e-6, false) AS revised FROM r"""
