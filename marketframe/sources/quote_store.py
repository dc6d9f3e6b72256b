"""The keyed quotes table: latest delivered version of each ``(ticker, date)``.

The table is stored by month.  Every merge writes one new *generation* folder
holding only the months the batch touches (read, merged with
:func:`~marketframe.operators.versions.merge_latest`, written partitioned by
month), then a small manifest naming, for every month, the generation that
holds its current rows.  Readers follow the newest manifest.  Nothing is
rewritten in place or deleted: a merge that dies before its manifest leaves
an unused generation, and the table stays as it was.

Merging is idempotent and order-free: a row never replaces a version with a
later ``(ingested_at, batch_id)``.  A run stopped midway is simply started
again: re-merging batches already applied changes nothing, and batches not
yet in the ledger of merged batch ids are picked up.  One writer at a time
is assumed.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.versions import latest_versions, merge_latest
from .tables import QUOTES, QUOTE_COLUMNS, SCHEMAS
from .workspace import Workspace

QUOTE_KEY = ("ticker", "date")
VERSION_ORDER = ("ingested_at", "batch_id")
PARTITION = "month"
GENERATION = re.compile(r"^g(\d{6})$")
MANIFEST = re.compile(r"^m(\d{6})\.json$")


def month_number(date: str = "date") -> Column:
    """Calendar month as a number, such as 201203."""
    return F.year(date) * 100 + F.month(date)


class QuoteStore:
    """Keyed latest-version quotes table and its ledger of merged batches."""

    def __init__(self, workspace: Workspace, table: str = "eod_quotes_current",
                 ledger: str = "eod_quotes_merged_batches"):
        self.ws = workspace
        self.spark = workspace.spark
        self.table = table
        self.ledger = ledger

    @property
    def _dir(self) -> str:
        return self.ws.path(self.table)

    def manifest(self) -> dict[str, str] | None:
        """Month -> generation folder of the newest complete manifest, or None."""
        names = [n for n in self.ws.list_dir(f"{self._dir}/_manifests") if MANIFEST.match(n)]
        for name in sorted(names, reverse=True):
            try:
                return json.loads(self.ws.read_text(f"{self._dir}/_manifests/{name}"))
            except ValueError:
                continue
        return None

    def exists(self) -> bool:
        return self.manifest() is not None

    def _read_months(self, manifest: dict[str, str], months) -> DataFrame:
        paths = [f"{self._dir}/{manifest[str(m)]}" for m in sorted(months)]
        df = self.spark.read.schema(SCHEMAS[QUOTES]).parquet(*paths) if paths else \
            self.spark.createDataFrame([], SCHEMAS[QUOTES])
        return df.select(*QUOTE_COLUMNS)

    def read(self) -> DataFrame:
        """Current quotes in feed column order."""
        manifest = self.manifest()
        if manifest is None:
            raise FileNotFoundError(self._dir)
        return self._read_months(manifest, [int(m) for m in manifest])

    def merged_batches(self) -> DataFrame:
        if self.ws.exists(self.ledger):
            return self.ws.read(self.ledger)
        return self.spark.range(0).select(F.col("id").alias("batch_id"))

    def pending(self, feed: DataFrame) -> DataFrame:
        """Rows of ``feed`` whose batch is not yet recorded as merged."""
        return feed.join(self.merged_batches(), "batch_id", "left_anti").select(*QUOTE_COLUMNS)

    def merge(self, batch: DataFrame, record: bool = True) -> int:
        """Merge ``batch`` into the table; returns the number of months rewritten."""
        batch = batch.select(*QUOTE_COLUMNS)
        # The touched months are bounded by the calendar, so listing them is cheap.
        months = [r[0] for r in batch.select(month_number().alias(PARTITION)).distinct().collect()]
        if not months:
            return 0
        incoming = latest_versions(batch, QUOTE_KEY, VERSION_ORDER)
        manifest = self.manifest() or {}
        held = [m for m in months if str(m) in manifest]
        merged = incoming
        if held:
            merged = merge_latest(self._read_months(manifest, held), incoming, QUOTE_KEY,
                                  VERSION_ORDER)
        self._publish(merged, months, manifest)
        if record:
            ids = batch.select("batch_id").distinct()
            self.ws.write(ids.join(self.merged_batches(), "batch_id", "left_anti"),
                          self.ledger, mode="append")
        return len(months)

    def _publish(self, rows: DataFrame, months: list[int], manifest: dict[str, str]) -> None:
        """Write ``rows`` as the new content of ``months``, then the manifest that names it.

        Rows are dealt by month and key range, so several tasks share a large month.
        """
        numbers = [int(m.group(1)) for m in map(GENERATION.match, self.ws.list_dir(self._dir)) if m]
        number = (max(numbers) + 1) if numbers else 1
        generation = f"g{number:06d}"
        (rows.withColumn(PARTITION, month_number()).repartitionByRange(PARTITION, *QUOTE_KEY)
         .sortWithinPartitions(*QUOTE_KEY).write.mode("errorifexists")
         .partitionBy(PARTITION).parquet(f"{self._dir}/{generation}"))
        written = set(self.ws.list_dir(f"{self._dir}/{generation}"))
        updated = {m: path for m, path in manifest.items() if int(m) not in months}
        updated.update({str(m): f"{generation}/{PARTITION}={m}" for m in months
                        if f"{PARTITION}={m}" in written})
        self.ws.write_text(f"{self._dir}/_manifests/m{number:06d}.json",
                           json.dumps(updated, sort_keys=True))

    def keep_tickers(self, tickers: DataFrame) -> int:
        """Delete all quotes whose ticker is not in ``tickers``; returns the number of months rewritten.

        Only months that hold such quotes are written anew, so a second call changes nothing.
        """
        manifest = self.manifest() or {}
        unwanted = self.read().select(*QUOTE_KEY).join(tickers, "ticker", "left_anti")
        months = [r[0] for r in unwanted.select(month_number().alias(PARTITION)).distinct().collect()]
        if months:
            self._publish(self._read_months(manifest, months).join(tickers, "ticker", "left_semi")
                          .select(*QUOTE_COLUMNS), months, manifest)
        return len(months)

    def merge_pending(self, feed: DataFrame) -> int:
        """Merge every batch of ``feed`` that the ledger does not list yet."""
        return self.merge(self.pending(feed))
