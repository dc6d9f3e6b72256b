"""Table maintenance: create, insert by name or position, update, delete, truncate, drop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.mutation import delete_where, update_where
from marketframe.operators.relational import align_series, last_rows
from marketframe.sources.tables import literal_rows
from marketframe.sources.workspace import KeyViolation, Workspace, check_key

SCHEMA = T.StructType([T.StructField("symbol", T.StringType()),
                       T.StructField("market", T.StringType()),
                       T.StructField("sector", T.StringType())])


def test_table_lifecycle(spark):
    ws = Workspace(spark)
    ws.create("companies", SCHEMA)
    ws.insert(literal_rows(spark, [("A", "HARBOR", "n/a")], SCHEMA), "companies")
    # the second frame names its columns in another order: by position, names are ignored
    other = spark.createDataFrame([("B", "KESTREL", "Tech")], "symbol string, sector string, market string")
    ws.insert(other, "companies", by="position")
    ws.insert(other, "companies", by="name")
    rows = sorted(tuple(r) for r in ws.read("companies").collect())
    assert rows == [("A", "HARBOR", "n/a"), ("B", "KESTREL", "Tech"), ("B", "Tech", "KESTREL")]
    ws.truncate("companies")
    assert ws.read("companies").count() == 0 and ws.read("companies").schema == SCHEMA
    ws.drop("companies")
    assert not ws.exists("companies")
    with pytest.raises(PermissionError):
        ws.drop("never_written")


def test_update_and_delete(spark):
    df = spark.createDataFrame([("A", "n/a", 1), ("B", "x", None), (None, "n/a", 3)],
                               "symbol string, sector string, n int")
    updated = update_where(df, {"sector": F.lit(None).cast("string"), "n": F.col("n") + 1},
                           F.col("sector") == "n/a")
    assert sorted(map(tuple, updated.collect()), key=str) == sorted(
        [("A", None, 2), ("B", "x", None), (None, None, 4)], key=str)
    kept = delete_where(df, F.col("n") > 1)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [("A", "n/a", 1), ("B", "x", None)], key=str)
    assert delete_where(df).count() == 0


def test_key_check(spark):
    check_key(spark.createDataFrame([("A", 1), ("A", 2)], "k string, v int"), ["k", "v"])
    with pytest.raises(KeyViolation):
        check_key(spark.createDataFrame([("A", 1), ("A", 1)], "k string, v int"), ["k"])
    with pytest.raises(KeyViolation):
        check_key(spark.createDataFrame([(None, 1)], "k string, v int"), ["k"])


def test_last_rows_and_align(spark):
    a = spark.createDataFrame([(1, 0.1), (2, 0.2)], "date int, a double")
    b = spark.createDataFrame([(2, 0.5), (3, 0.6)], "date int, b double")
    both = sorted(map(tuple, align_series(a, b).collect()), key=lambda r: r[0])
    assert both == [(1, 0.1, None), (2, 0.2, 0.5), (3, None, 0.6)]
    assert [r.date for r in last_rows(a, [F.col("date").desc()], 1).collect()] == [2]


def test_failed_key_check_keeps_the_table(spark):
    import pytest
    from marketframe.sources.workspace import KeyViolation, Workspace
    work = Workspace(spark)
    work.write(spark.createDataFrame([("a",), ("b",)], "k string"), "keyed", key=["k"])
    for bad in ([("c",), ("c",)], [(None,)]):
        with pytest.raises(KeyViolation):
            work.write(spark.createDataFrame(bad, "k string"), "keyed", key=["k"])
    assert sorted(r.k for r in work.read("keyed").collect()) == ["a", "b"]


def test_row_counts_include_added_columns(spark, tmp_path):
    from marketframe.plans.quotes import table_row_counts
    from marketframe.sources.tables import SOURCE_TABLES
    for name in SOURCE_TABLES:
        spark.range(3).selectExpr("id as first", "id as added").write.parquet(f"{tmp_path}/{name}.parquet")
    assert {(r.n_rows, r.n_columns) for r in table_row_counts(spark, str(tmp_path)).collect()} == {(3, 2)}
