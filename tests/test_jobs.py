"""Jobs whose result has no DuckDB statement: checked by brute force, bounds and round trips."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.plans import quotes, report, returns
from marketframe.plans.reference_sql import DAILY_SIMPLE_RETURNS_SQL, QUOTE_UPSERT_SQL
from marketframe.sources.quote_store import QuoteStore
from marketframe.sources.workspace import Workspace
from marketframe.streaming import quotes as streaming

from .conftest import assert_same_rows, data_dir, duck

FOLDERS = ["odd", "sf0.01"]


def _t_cdf(t: float, v: int) -> float:
    """P(|T| <= t) by Simpson integration of the t density (independent of the library)."""
    c = math.gamma((v + 1) / 2) / (math.sqrt(v * math.pi) * math.gamma(v / 2))
    n = 4000
    h = t / n
    xs = np.arange(n + 1) * h
    w = np.where((np.arange(n + 1) % 2) == 1, 4.0, 2.0)
    w[0] = w[-1] = 1.0
    return float(2 * (w * c * (1 + xs * xs / v) ** (-(v + 1) / 2)).sum() * h / 3)


def _t_quantile(p: float, v: int) -> float:
    lo, hi = 0.0, 100.0
    for _ in range(80):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if _t_cdf(mid, v) < 2 * p - 1 else (lo, mid)
    return (lo + hi) / 2


def _series(rows):
    out = defaultdict(list)
    for r in rows:
        out[r.symbol].append((r.date, r.ret))
    return {k: [v for _, v in sorted(vs)] for k, vs in out.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_return_stats_confidence_limits(spark, folder):
    path = data_dir(folder)
    series = _series(returns.monthly_returns_of(spark, path).collect())
    stats = {r.symbol: r for r in report.return_stats(spark, path).collect()}
    assert set(stats) == set(series)
    for sym, vals in series.items():
        x = np.array([v for v in vals if v is not None])
        row = stats[sym]
        if len(x) < 2:
            assert row.lcl_mean is None
            continue
        t = _t_quantile(0.975, len(x) - 1)
        se = x.std(ddof=1) / math.sqrt(len(x))
        assert row.lcl_mean == pytest.approx(x.mean() - t * se, abs=1e-7)
        assert row.ucl_mean == pytest.approx(x.mean() + t * se, abs=1e-7)
        assert row.minimum == pytest.approx(x.min()) and row.maximum == pytest.approx(x.max())
        assert row.median == pytest.approx(float(np.percentile(x, 50)), abs=1e-12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_capm_against_numpy(spark, folder):
    path = data_dir(folder)
    rows = returns.monthly_returns_of(spark, path).collect()
    by_key = {(r.symbol, r.date): r.ret for r in rows}
    bench = {d: v for (s, d), v in by_key.items() if s == "HRBTR"}
    got = {r.symbol: r for r in report.capm(spark, path).collect()}
    assert "HRBTR" not in got
    for sym in {s for s, _ in by_key} - {"HRBTR"}:
        pairs = [(v, bench.get(d)) for (s, d), v in by_key.items()
                 if s == sym and v is not None and bench.get(d) is not None]
        row = got[sym]
        assert row.n_pairs == len(pairs)
        if len(pairs) < 3:
            continue
        a, b = np.array(pairs).T
        beta = np.cov(a, b, ddof=1)[0, 1] / b.var(ddof=1)
        rho = np.corrcoef(a, b)[0, 1]
        assert row.beta == pytest.approx(beta, rel=1e-9, abs=1e-12)
        assert row.alpha == pytest.approx(a.mean() - beta * b.mean(), abs=1e-10)
        assert row.correlation == pytest.approx(rho, abs=1e-9)
        n = len(pairs)
        t = abs(rho) * math.sqrt((n - 2) / (1 - rho * rho))
        assert row.correlation_p == pytest.approx(1 - _t_cdf(t, n - 2), abs=1e-7)
        te = (a - b).std(ddof=1) * math.sqrt(12)
        assert row.tracking_error == pytest.approx(te, rel=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_tickers_within_bound(spark, folder):
    path = data_dir(folder)
    exact = quotes.distinct_ticker_count(spark, path).first()[0]
    approx = quotes.approx_distinct_tickers(spark, path).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_rank_bound(spark, folder):
    path = data_dir(folder)
    daily = duck(path).execute(DAILY_SIMPLE_RETURNS_SQL).fetchall()
    values = defaultdict(list)
    for ticker, _, ret in daily:
        if ret is not None:
            values[ticker].append(ret)
    got = {r.ticker: r for r in quotes.approx_return_quantiles(spark, path).collect()}
    assert set(got) == set(values)
    for ticker, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[ticker]
        assert row.n_returns == n
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            target = math.ceil(p * n)
            k = sum(1 for v in vals if v < q)
            j = sum(1 for v in vals if v <= q)
            slack = max(1, int(0.01 * n))
            assert j > k, "quantile must be one of the values"
            assert k + 1 - slack <= target <= j + slack


def test_quote_store_batches_in_any_grouping(spark):
    path = data_dir("odd")
    feed = spark.read.parquet(f"{path}/eod_quotes.parquet")
    expected = duck(path).execute(QUOTE_UPSERT_SQL).fetchall()
    batches = [r[0] for r in feed.select("batch_id").distinct().orderBy("batch_id").collect()]
    cut = batches[len(batches) // 2]
    store = QuoteStore(Workspace(spark))
    # later batches first, then earlier ones, then one batch again
    store.merge(feed.where(F.col("batch_id") > cut))
    store.merge(feed.where(F.col("batch_id") <= cut))
    store.merge(feed.where(F.col("batch_id") == cut))
    assert_same_rows([tuple(r) for r in store.read().collect()], expected)
    assert store.pending(feed).count() == 0


def test_daily_refresh_resumes(spark):
    path = data_dir("odd")
    ws = Workspace(spark)
    feed = spark.read.parquet(f"{path}/eod_quotes.parquet")
    cut = feed.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)")).first()[0]
    QuoteStore(ws).merge(feed.where(F.col("batch_id") <= cut))
    first = report.daily_refresh(spark, path, ws).collect()
    again = report.daily_refresh(spark, path, ws).collect()
    fresh = report.daily_refresh(spark, path, Workspace(spark)).collect()
    assert_same_rows([tuple(r) for r in first], [tuple(r) for r in fresh])
    assert_same_rows([tuple(r) for r in again], [tuple(r) for r in fresh])


def test_stream_listing_range_resumes_with_new_and_repeated_rows(spark, tmp_path):
    path, landing, ws = data_dir("odd"), tmp_path / "landing", Workspace(spark)
    feed = spark.read.parquet(f"{path}/eod_quotes.parquet")
    early = feed.filter("month(date) = 1").withColumn("date", F.lit("1969-12-31").cast("date"))
    landing.mkdir()

    def deliver(rows, name):
        rows.coalesce(1).write.parquet(str(tmp_path / name))
        for k, file in enumerate((tmp_path / name).glob("*.parquet")):
            (landing / f"{name}-{k}.parquet").write_bytes(file.read_bytes())

    # Later dates come first; the second delivery repeats some of them and adds a date in another bitmap.
    deliver(feed.filter("year(date) >= 2013"), "first")
    streaming.run_listing_range(spark, str(landing), ws).awaitTermination()
    first = {r.ticker: r.n_dates for r in ws.read("listing_range_stream").collect()}
    deliver(feed.filter("date is null or year(date) < 2015"), "second")
    deliver(early, "third")
    for _ in range(2):
        streaming.run_listing_range(spark, str(landing), ws, max_files_per_trigger=1).awaitTermination()
    got = [tuple(r) for r in ws.read("listing_range_stream").collect()]
    expected = quotes.listing_range_of(feed.unionByName(early)).collect()
    assert_same_rows(got, [tuple(r) for r in expected])
    assert any(n > first.get(ticker, 0) > 0 for ticker, _, _, n in got)


def test_export_round_trip(spark):
    path = data_dir("odd")
    ws = Workspace(spark)
    long = returns.export_returns_wide(spark, path, ws)
    direct = returns.monthly_returns_of(spark, path).select("date", "symbol", "ret")
    assert_same_rows([tuple(r) for r in long.collect()], [tuple(r) for r in direct.collect()])
    text = spark.read.text(ws.current_path(returns.WIDE_EXPORT)).collect()
    header = text[0].value.split(",")
    assert header[0] in ("", '""') and header[1:] == sorted(header[1:])
    assert any("NA" in r.value.split(",") for r in text[1:])


def test_stream_upsert_over_several_micro_batches(spark, tmp_path):
    path = data_dir("odd")
    feed = spark.read.parquet(f"{path}/eod_quotes.parquet")
    landing = tmp_path / "landing"
    # the newest batches land first, so older versions arrive after newer ones
    ids = [r[0] for r in feed.select("batch_id").distinct().orderBy(F.col("batch_id").desc()).collect()]
    third = max(1, len(ids) // 3)
    for i, chunk in enumerate([ids[:third], ids[third:2 * third], ids[2 * third:]]):
        part = feed.where(F.col("batch_id").isin(chunk)).coalesce(1)
        part.write.parquet(str(landing / f"drop-{i}"))
    files = sorted(landing.glob("drop-*/*.parquet"))
    flat = tmp_path / "flat"
    flat.mkdir()
    for i, f in enumerate(files):
        (flat / f"part-{i}.parquet").write_bytes(f.read_bytes())
    ws = Workspace(spark)
    streaming.run_quote_upsert(spark, str(flat), ws, max_files_per_trigger=1).awaitTermination()
    streaming.run_quote_upsert(spark, str(flat), ws, max_files_per_trigger=1).awaitTermination()
    expected = duck(path).execute(QUOTE_UPSERT_SQL).fetchall()
    assert_same_rows([tuple(r) for r in QuoteStore(ws).read().collect()], expected)


def test_pivot_prices_wide_against_daily_means(spark):
    from marketframe.plans.reference_sql import DEDUPE_PRICES_MEAN_SQL

    path = data_dir("odd")
    wide = returns.pivot_prices_wide(spark, path)
    daily = duck(path).execute(DEDUPE_PRICES_MEAN_SQL).fetchall()
    means = {(s, d): p for s, d, _, p in daily}
    symbols = sorted({s for s, _ in means})
    assert wide.columns == ["date"] + symbols
    rows = wide.collect()
    assert sorted(r.date for r in rows) == sorted({d for _, d in means})
    for r in rows:
        for s in symbols:
            expected = means.get((s, r.date))
            got = r[s]
            assert (got is None and expected is None) or got == pytest.approx(expected, rel=1e-12)
