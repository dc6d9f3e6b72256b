"""Stored tables and files: database set-up, deletes, quarantine, year files and wide exports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketframe.functions.text import parse_market_cap
from marketframe.plans import companies, database, quotes, returns
from marketframe.sources.csv import read_wide_csv, write_wide_csv
from marketframe.sources.quote_store import QuoteStore, month_number
from marketframe.sources.tables import LISTING_COLUMNS, MarketData
from marketframe.sources.workspace import Workspace

from .conftest import data_dir


def test_rebuilt_database_is_the_same_after_a_second_run(spark):
    folder, ws = data_dir("odd"), Workspace(spark)
    first = sorted(map(tuple, database.rebuild_database(spark, folder, ws).collect()))
    assert first == sorted(map(tuple, database.rebuild_database(spark, folder, ws).collect()))
    assert {r[0] for r in first} == set(database.TABLES)
    assert ("eod_quotes", 16, "batch_id", "bigint", quotes.quote_upsert(spark, folder).count()) in first
    assert ("company_list", 1, "symbol", "string", companies.company_master(spark, folder).count()) in first


def test_adjusted_closes_follow_splits_and_dividends(spark):
    nan = float("nan")
    rows = [("A", dt.date(2020, 1, 1), 10.0, 0.0, 1.0, 4.5), ("A", dt.date(2020, 1, 2), 4.0, 1.0, 2.0, nan),
            ("B", dt.date(2020, 1, 1), None, 3.0, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double, ex_dividend double, "
                                     "split_ratio double, adj_close double")
    out = [tuple(r)[2:] for r in quotes.rebuilt_closes_of(df).orderBy("ticker", "date").collect()]
    assert out == [(pytest.approx(0.45), pytest.approx(4.5), pytest.approx(1.0)), (1.0, 4.0, None), (1.0, None, None)]


def test_quarantine_keeps_every_staged_line(spark):
    def line(**values):
        return tuple(values.get(c) for c in LISTING_COLUMNS)

    # Made-up directory lines: one good, three in conflict (two of them equal), one without a symbol.
    rows = [line(symbol="A", name="a ", exchange="M"), line(symbol="B", name="b", exchange="M", last_sale="1"),
            line(symbol="B", name="b", exchange="M", last_sale="1"), line(symbol="B", name="c", exchange="M"),
            line(symbol="n/a", name="d", exchange="M"), line(symbol="E", name="e", exchange="?")]
    listings = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LISTING_COLUMNS))
    markets = spark.createDataFrame([("M",)], "stock_mkt_name string")
    good, left_out = companies.company_master_split(listings, markets)
    assert [(r.symbol, r.company_name) for r in good.collect()] == [("A", "a")]
    reasons = ["key_conflict"] * 3 + ["null_symbol", "unknown_market"]
    assert sorted(map(str, map(tuple, left_out.collect()))) == sorted(
        str((*row, reason)) for row, reason in zip(rows[1:], reasons))


def test_several_tasks_write_a_month_and_deletes_touch_only_it(spark):
    feed = MarketData(spark, data_dir("sf0.001")).quotes
    store = QuoteStore(Workspace(spark))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.merge(feed)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    current = store.read()
    files = current.select(month_number().alias("month"), F.input_file_name().alias("file")).distinct()
    assert files.count() > len(store.manifest())
    before, gone = store.manifest(), current.agg(F.min("ticker")).first()[0]
    others = current.where(F.col("ticker") != gone).select("ticker").distinct()
    expected = current.where(F.col("ticker") != gone).count()
    assert store.keep_tickers(others) > 0
    assert store.read().count() == expected and store.keep_tickers(others) == 0
    assert store.keep_tickers(others.limit(0)) == len(before) and store.read().count() == 0


def test_wide_csv_holds_many_symbols(spark):
    days = [dt.date(2020, 1, 31), dt.date(2020, 2, 29)]
    n = 20_000
    long = spark.range(2 * n).select(
        F.when(F.col("id") % 2 == 0, F.lit(days[1])).otherwise(F.lit(days[0])).alias("date"),
        F.concat(F.lit('S,"'), F.floor(F.col("id") / 2).cast("string")).alias("symbol"),
        F.when(F.col("id") % 7 > 0, F.col("id") / 3).alias("ret"))
    path = Workspace(spark).new_version_path("wide")
    write_wide_csv(long, path)
    lines = [r[0] for r in spark.read.text(path).collect()]
    assert lines[0].startswith(',"S,""0","S,""1",') and [x[:10] for x in lines[1:]] == [str(d) for d in days]
    assert ",NA," in lines[1]
    back = read_wide_csv(spark, path)
    assert back.count() == 2 * n and back.exceptAll(long).count() == 0
    with pytest.raises(Exception, match="lacks an entry"):
        write_wide_csv(long.where("ret is not null"), Workspace(spark).new_version_path("wide"))


def test_a_late_quote_rewrites_its_month_only(spark):
    feed = MarketData(spark, data_dir("sf0.001")).quotes
    store = QuoteStore(Workspace(spark))
    store.merge(feed)
    before = store.manifest()
    late = feed.orderBy("ticker", "date").limit(1).withColumn("ingested_at", F.lit(dt.datetime(2030, 1, 1)))
    month = late.select(month_number()).first()[0]
    assert store.merge(late) == 1
    after = store.manifest()
    assert after.keys() == before.keys() and {m for m in after if after[m] != before[m]} == {str(month)}


def test_a_failed_key_check_leaves_the_earlier_database(spark, monkeypatch):
    folder, ws = data_dir("odd"), Workspace(spark)
    database.rebuild_database(spark, folder, ws)
    companies_before = ws.read("company_list").count()
    split = database.company_master_split
    monkeypatch.setattr(database, "company_master_split", lambda *a: [x.unionByName(x) for x in split(*a)])
    with pytest.raises(database.KeyViolation):
        database.rebuild_database(spark, folder, ws)
    assert ws.read("company_list").count() == companies_before > 0


def test_market_caps_end_with_their_suffix(spark):
    df = spark.createDataFrame([("$1.5\nB",), ("$1.5B",), ("$1.5B\n",)], "t string")
    assert [r[0] for r in df.select(parse_market_cap("t")).collect()] == [None, 1.5e9, None]


def test_wide_prices_of_chosen_symbols(spark):
    wide = returns.pivot_prices_wide(spark, data_dir("sf0.001"), ["HRBTR", "KST100"])
    assert wide.columns == ["date", "HRBTR", "KST100"] and wide.where("HRBTR is not null").count() > 1000
