"""CSV readers and writers for the directory files, quote dumps and return exports."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import LISTING_COLUMNS

# Columns of one per-market company directory file, in file order; the last
# one is the dummy column the files end with.
DIRECTORY_FILE_COLUMNS = LISTING_COLUMNS[:-1]

STAGING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in DIRECTORY_FILE_COLUMNS])

# Declared schema of the end-of-day quotes dump (fourteen columns).
QUOTE_CSV_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.FloatType()),
    T.StructField("high", T.FloatType()),
    T.StructField("low", T.FloatType()),
    T.StructField("close", T.FloatType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("ex_dividend", T.FloatType()),
    T.StructField("split_ratio", T.FloatType()),
    T.StructField("adj_open", T.FloatType()),
    T.StructField("adj_high", T.FloatType()),
    T.StructField("adj_low", T.FloatType()),
    T.StructField("adj_close", T.FloatType()),
    T.StructField("adj_volume", T.DoubleType()),
])


def read_company_directory(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Read per-market directory CSV files into the all-text staging layout.

    ``files`` maps each market name to the path of its file.  Files have a
    header, comma separators and double-quote quoting with doubled inner
    quotes; every value is read as text exactly as written (no type
    inference, spaces kept) and empty fields become null.  One scan reads all
    files, and ``exchange`` comes from the file each line was in.
    """
    by_name: dict[str, str] = {}
    for market, path in files.items():
        base = os.path.basename(path.rstrip("/"))
        if base in by_name:
            raise ValueError(f"two directory files share the name {base!r}")
        by_name[base] = market
    market_of = F.create_map(*[F.lit(x) for kv in by_name.items() for x in kv])
    raw = (spark.read.schema(STAGING_SCHEMA)
           .options(header=True, sep=",", quote='"', escape='"', multiLine=True,
                    mode="FAILFAST", ignoreLeadingWhiteSpace=False,
                    ignoreTrailingWhiteSpace=False, encoding="UTF-8")
           .csv(list(files.values())))
    return raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in DIRECTORY_FILE_COLUMNS],
                      market_of[F.col("_metadata.file_name")].alias("exchange"))


def read_quote_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Bulk-read quote dumps against the declared schema; any malformed line fails the load."""
    return (spark.read.schema(QUOTE_CSV_SCHEMA)
            .options(header=True, mode="FAILFAST", dateFormat="yyyy-MM-dd", nanValue="NaN",
                     nullValue="", enforceSchema=False)
            .csv(path))


def read_price_export(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read a headered daily-price export, inferring column types; ``NA`` is missing."""
    return (spark.read.options(header=True, inferSchema=True, nullValue="NA",
                               dateFormat="yyyy-MM-dd", prefersDate=True)
            .csv(path))


def write_wide_csv(df: DataFrame, path: str, row: str = "date", key: str = "symbol",
                   value: str = "ret", na: str = "NA") -> None:
    """Write long rows as one wide CSV file into the new folder ``path``.

    The file has a header, then one line per ``row`` in ascending order with
    one field per ``key``, in order of the keys.  The header's first field is
    empty, as spreadsheet exports of a table with row names have it; missing
    values are written as ``na``.  Every key needs exactly one entry for every
    row, else the job fails.  Lines are built as text from sorted arrays, so
    the plan doesn't grow with the number of keys.
    """
    names = df.select(key).distinct().agg(F.array_sort(F.collect_list(key)).alias("names"))
    quoted = F.transform("names", lambda n: F.when(
        n.rlike('[",]'), F.concat(F.lit('"'), F.replace(n, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(n))
    header = names.select(F.lit(None).cast("date").alias(row),
                          F.concat(F.lit(","), F.array_join(quoted, ",")).alias("line"))
    cell = F.struct(F.col(key).alias("k"), F.coalesce(F.col(value).cast("string"), F.lit(na)).alias("v"))
    lines = df.groupBy(row).agg(F.array_sort(F.collect_list(cell)).alias("cells"))
    text = F.concat_ws(",", F.col(row).cast("string"), F.array_join("cells.v", ","))
    whole = F.transform("cells", lambda c: c["k"]) == names.scalar()
    lines = lines.select(row, F.when(whole, text).otherwise(
        F.raise_error(F.lit("a key lacks an entry for a row, or has several"))).alias("line"))
    (header.unionByName(lines).repartition(1).sortWithinPartitions(F.col(row).asc_nulls_first())
     .select("line").write.mode("errorifexists").text(path))


def read_wide_csv(spark: SparkSession, path: str, row: str = "date", key: str = "symbol",
                  value: str = "ret", na: str = "NA") -> DataFrame:
    """Read a file of :func:`write_wide_csv` back as long rows (``row``, ``key``, ``value``)."""
    lines = spark.read.text(path)
    is_header = F.col("value").startswith(",")
    field = F.regexp_extract_all("value", F.lit(',("(?:[^"]|"")*"|[^,]*)'), F.lit(1))
    names = lines.where(is_header).select(F.transform(field, lambda f: F.when(
        f.startswith('"'), F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(f)))
    fields = lines.where(~is_header).select(F.split("value", ",").alias("fields"))
    cells = F.arrays_zip(names.scalar().alias("k"), F.slice("fields", 2, F.size("fields") - 1).alias("v"))
    long = fields.select(F.col("fields")[0].cast("date").alias(row), F.explode(cells).alias("cell"))
    return long.select(row, F.col("cell")["k"].alias(key),
                       F.nullif(F.col("cell")["v"], F.lit(na)).cast("double").alias(value))
