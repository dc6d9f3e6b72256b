"""Quotes feed read as a stream: listing ranges and the keyed latest-version table.

Both jobs keep their progress in a checkpoint below the workspace, so a
stopped query started again with the same workspace resumes where it left
off.  ``available_now`` runs process everything that has arrived and stop,
which is how a scheduler drives them; without it they run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.quote_store import QuoteStore
from ..sources.tables import QUOTES, table_path
from ..sources.workspace import Workspace


def quote_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files under ``path`` as a stream of arriving quote rows.

    ``path`` is a landing folder whose new files are picked up as they
    arrive; a single file is streamed as the one file of its folder that
    matches its name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path)


def listing_days(quotes: DataFrame) -> DataFrame:
    """The dates on which each ticker has quotes, as bitmaps with one bit for each day.

    One row per ticker covers about 90 years; dates outside 1970 to 2059 go to further rows.
    """
    day = F.unix_date("date") + 1
    return quotes.groupBy("ticker", F.bitmap_bucket_number(day).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(day)).alias("days"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def run_listing_range(spark: SparkSession, source: str, workspace: Workspace,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      name: str = "listing_range_stream"):
    """Start the stream that keeps each ticker's first date, last date and number of dates.

    Each micro-batch is merged into the table ``<name>_days`` of bitmaps, from which the
    result table ``name`` is made anew.  A day that is already marked stays so, so
    repeated and corrected rows, and a micro-batch replayed after a failure, change nothing.
    What is kept grows with the number of tickers, not with their quotes.
    """
    kept = f"{name}_days"

    def merge(batch: DataFrame, _epoch: int) -> None:
        days = listing_days(batch)
        if workspace.exists(kept):
            days = (workspace.read(kept).unionByName(days).groupBy("ticker", "bucket")
                    .agg(F.bitmap_or_agg("days").alias("days"), F.min("first_date").alias("first_date"),
                         F.max("last_date").alias("last_date")))
        workspace.write(
            workspace.write(days, kept).groupBy("ticker")
            .agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
                 F.sum(F.bitmap_count("days")).alias("n_dates")), name)

    writer = (quote_stream(spark, source, max_files_per_trigger).select("ticker", "date").writeStream
              .foreachBatch(merge)
              .option("checkpointLocation", workspace.path(f"_checkpoints/{name}")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_quote_upsert(spark: SparkSession, source: str, workspace: Workspace,
                     available_now: bool = True, max_files_per_trigger: int | None = None,
                     name: str = "quote_upsert_stream"):
    """Start the stream that merges each micro-batch into the keyed quotes table.

    A micro-batch replayed after a failure is merged again, which changes
    nothing, so the table ends the same whatever the batching.
    """
    store = QuoteStore(workspace)

    def merge(batch: DataFrame, _epoch: int) -> None:
        store.merge(batch, record=False)

    writer = (quote_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(merge)
              .option("checkpointLocation", workspace.path(f"_checkpoints/{name}")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- jobs
def stream_listing_range(spark: SparkSession, data_dir: str,
                         workspace: Workspace | None = None) -> DataFrame:
    """Listing ranges kept up to date from the quotes feed read as a stream."""
    ws = workspace or Workspace(spark)
    query = run_listing_range(spark, table_path(data_dir, QUOTES), ws)
    query.awaitTermination()
    return ws.read("listing_range_stream")


def stream_quote_upsert(spark: SparkSession, data_dir: str,
                        workspace: Workspace | None = None) -> DataFrame:
    """Keyed latest-version quotes table maintained from the feed read as a stream."""
    ws = workspace or Workspace(spark)
    query = run_quote_upsert(spark, table_path(data_dir, QUOTES), ws)
    query.awaitTermination()
    return QuoteStore(ws).read()
