"""Property tests: operators against plain-Python versions on random small inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from marketframe.operators.timeseries import fill_forward
from marketframe.operators.versions import latest_versions

values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=1, max_size=14)


def _fill_python(xs, maxgap):
    out = list(xs)
    i = 0
    while i < len(xs):
        if xs[i] is None:
            j = i
            while j < len(xs) and xs[j] is None:
                j += 1
            if i > 0 and j - i <= maxgap:
                out[i:j] = [xs[i - 1]] * (j - i)
            i = j
        else:
            i += 1
    return out


@settings(max_examples=25, deadline=None)
@given(series=st.lists(values, min_size=1, max_size=3), maxgap=st.integers(0, 4))
def test_fill_forward_matches_python(spark, series, maxgap):
    rows = [(f"S{k}", i, v) for k, xs in enumerate(series) for i, v in enumerate(xs)]
    df = spark.createDataFrame(rows, "symbol string, date int, adj_close double").repartition(3)
    got = {}
    for r in fill_forward(df, maxgap).collect():
        got.setdefault(r.symbol, {})[r.date] = r.adj_close
    for k, xs in enumerate(series):
        assert [got[f"S{k}"][i] for i in range(len(xs))] == _fill_python(xs, maxgap)


versions = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 2), st.integers(0, 3),
                              st.integers(0, 2), st.one_of(st.none(), st.integers(0, 9))),
                    min_size=1, max_size=20)


@settings(max_examples=25, deadline=None)
@given(rows=versions, parts=st.integers(1, 4))
def test_latest_versions_matches_python(spark, rows, parts):
    df = spark.createDataFrame(rows, "ticker string, date int, ingested_at int, batch_id int, v int")
    got = {(r.ticker, r.date): tuple(r) for r in
           latest_versions(df.repartition(parts), ["ticker", "date"], ["ingested_at", "batch_id"]).collect()}

    def order(r):
        return (r[2], r[3], (r[4] is not None, r[4] if r[4] is not None else 0))

    expected = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in expected or order(r) > order(expected[k]):
            expected[k] = r
    assert got == expected


keys = st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"])), max_size=8)


@settings(max_examples=25, deadline=None)
@given(left=keys, right=keys)
def test_not_in_matches_sql_semantics(spark, left, right):
    from marketframe.operators.relational import not_in

    ldf = spark.createDataFrame([(k,) for k in left], "k string")
    rdf = spark.createDataFrame([(k,) for k in right], "k string")
    got = sorted((r.k for r in not_in(ldf, "k", rdf, "k").collect()), key=str)
    if not right:
        expected = list(left)
    elif None in right:
        expected = []
    else:
        expected = [k for k in left if k is not None and k not in right]
    assert got == sorted(expected, key=str)


@settings(max_examples=15, deadline=None)
@given(values=st.lists(st.integers(0, 50), min_size=1, max_size=60, unique=True),
       parts=st.integers(1, 6))
def test_with_position_matches_sorted_order(spark, values, parts):
    from pyspark.sql import functions as F

    from marketframe.operators.relational import with_position

    df = spark.createDataFrame([(v,) for v in values], "v int")
    out = with_position(df, [F.col("v")], partitions=parts).collect()
    assert sorted((r.position, r.v) for r in out) == list(enumerate(sorted(values), start=1))
