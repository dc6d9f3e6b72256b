"""Parameters of the market data set the jobs are written for."""

import datetime as dt

# Market whose company list the coverage questions are about.
PRIMARY_MARKET = "HARBOR"

# Total-return index used as the CAPM benchmark.
BENCHMARK = "HRBTR"

# Analysis window of the return jobs, inclusive.
WINDOW_START = dt.date(2011, 12, 30)
WINDOW_END = dt.date(2017, 12, 31)

# The benchmark lacks its first window day; its level that day.
BENCHMARK_FIRST_DAY = (BENCHMARK, dt.date(2011, 12, 30), 1875.40)

# Longest run of missing month-end prices that gap filling bridges.
MAXGAP = 5

# Share of periods a symbol's rows must cover to be kept for return analysis.
COMPLETENESS_THRESHOLD = 0.99

# Month-ends in the window of a rolling beta.
BETA_MONTHS = 36

# Periods per year of monthly returns.
SCALE = 12

# Length limits of the target company-list and quotes columns, in characters.
SYMBOL_LENGTH = 16
TEXT_LENGTH = 100
