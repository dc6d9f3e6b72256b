"""Source helpers that need no running database or files beyond the test tables."""

from __future__ import annotations

import datetime as dt

from marketframe.sources.jdbc import jdbc_options, window_prices_query
from marketframe.sources.tables import SCHEMAS, SOURCE_TABLES, read_table

from .conftest import data_dir


def test_window_prices_query_unions_both_tables():
    q = window_prices_query(dt.date(2011, 12, 30), dt.date(2017, 12, 31))
    assert q.count("BETWEEN '2011-12-30' AND '2017-12-31'") == 2
    assert " UNION SELECT ticker, date, adj_close FROM eod_quotes" in q
    assert "UNION ALL" not in q


def test_jdbc_options_split_on_date():
    # made-up connection settings for this test
    opts = jdbc_options("jdbc:example://db/market", dt.date(2011, 12, 30), dt.date(2017, 12, 31), 6,
                        {"user": "reader", "password": "not-a-real-password"})
    assert opts["partitionColumn"] == "date" and opts["numPartitions"] == "6"
    assert opts["lowerBound"] == "2011-12-30" and opts["upperBound"] == "2018-01-01"
    assert opts["dbtable"].startswith("(SELECT symbol, date, adj_close FROM eod_indices")
    assert opts["user"] == "reader"


def test_declared_schemas_match_the_files(spark):
    for name in SOURCE_TABLES:
        declared = read_table(spark, data_dir("sf0.001"), name).schema
        inferred = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").schema
        assert [(f.name, f.dataType) for f in declared] == [(f.name, f.dataType) for f in inferred]
        assert declared == SCHEMAS[name] or [f.name for f in declared] == SCHEMAS[name].names
