"""Column expressions: text cleaning, market-cap parsing, Student's t."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marketframe.functions.prices import widen_price
from marketframe.functions.text import null_sentinel, parse_market_cap, trim_spaces


def _eval(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_market_cap_examples(spark):
    values = ["$1.5B", "$250M", "$950000", "$1.5b", None, "15B", "$B", "$1,200M", "$-2.5M",
              "$ 1M", "1.19B", "$3.B", "M"]
    got = _eval(spark, values, parse_market_cap)
    assert got == [1.5e9, 2.5e8, None, None, None, 5e9, None, None, -2.5e6, None, 1.9e8, 3e9, None]


def test_market_cap_cleaning_order(spark):
    values = [" $250M ", "n/a", " n/a ", "$1.1B\t"]
    got = _eval(spark, values, lambda c: parse_market_cap(trim_spaces(null_sentinel(c))))
    assert got == [2.5e8, None, None, None]


def test_trim_spaces_keeps_tabs(spark):
    assert _eval(spark, ["  a b  ", "\ta ", " n/a "], trim_spaces) == ["a b", "\ta", "n/a"]


def test_null_sentinel_is_exact(spark):
    assert _eval(spark, ["n/a", " n/a ", "N/A", None], null_sentinel) == [None, " n/a ", "N/A", None]


def test_widen_price_is_exact_and_nulls_nan(spark):
    got = _eval(spark, [2158.94, float("nan"), None], widen_price, "v float")
    assert got[0] == 2158.93994140625 and got[1] is None and got[2] is None


def _t_cdf_numeric(t: float, v: int) -> float:
    """P(|T| <= t) by Simpson integration of the t density."""
    c = math.gamma((v + 1) / 2) / (math.sqrt(v * math.pi) * math.gamma(v / 2))
    n = 20000
    h = t / n
    s = 0.0
    for i in range(n + 1):
        x = i * h
        w = 1 if i in (0, n) else (4 if i % 2 else 2)
        s += w * c * (1 + x * x / v) ** (-(v + 1) / 2)
    return 2 * s * h / 3
