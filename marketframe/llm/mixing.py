"""Mix sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the
source's target divided by its size.  Laid end to end within the source, these
expectations form a line; one random offset is added, and a document is emitted
once for each integer boundary that its piece of the line crosses.  The
documents lie on the line in order of size, so every size class gets its share
and the words taken stay within a few documents of the target.

The order comes from a range partitioning plus offsets per partition, so a
source that holds a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"
#: Low bits of monotonically_increasing_id() that count rows within a partition.
ROW_BITS = 33


def word_count(text: Column) -> Column:
    """Number of words in ``text``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target size of each source, from its (source, source_size) row.

    Sources in order of name, null last, weigh ``weights`` in turn and divide
    ``share`` times the total size.  No target exceeds ``most`` times its
    source's size; what is above goes to the other sources by weight.  The
    table has one row per source, so its windows need no partitioning.
    """
    if most < share:
        raise ValueError("most must be at least share, or the targets can't be met")
    everything = Window.orderBy(F.lit(0)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    filling = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Sources fill up in order of the level at which they reach their limit.
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * float(share))
        .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(filling))
        .withColumn("full", F.sum("limit").over(filling) + F.col("level") * F.col("open")
                    <= F.col("total"))
        .withColumn("left", F.col("total")
                    - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything))
        .withColumn("open", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight")))
                    .over(everything))
        .withColumn("target", F.when(F.col("full") | (F.col("open") <= 0), F.col("limit"))
                    .otherwise(F.least("limit", F.col("weight") * F.col("left") / F.col("open"))))
        .select("source", "source_size", "target")
    )


def systematic_copies(rows: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                      most: float = 2.0, seed: int = 17,
                      workspace: Workspace | None = None) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with doc_id, source and size.

    ``copies`` is how often the mix takes the row: at most ``most``, rounded
    up.  The result depends only on the rows and ``seed``.  Null sources form a
    source of their own, rows of size 0 are sampled like any other, repeated
    rows count separately, and an empty table gives an empty result.  Columns of ``rows``
    keep their values; the three added names must be free.
    """
    work = workspace or Workspace(rows.sparkSession)
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64(F.lit(seed), "doc_id"),
             F.col("doc_id")]
    placed = work.write(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id()), "placed")
    part = F.shiftright("_place", ROW_BITS)
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    runs = work.write(
        placed.groupBy(part.alias("_part"), "source")
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"),
             F.sum("size").alias("_size"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))), "runs")
    targets = source_targets(runs.groupBy("source").agg(F.sum("_size").alias("source_size")),
                             weights, share, most)
    # Stored, so that Spark knows the size of these rows (one for each partition and
    # source) when it chooses how to join them.
    known = work.write(
        runs.alias("r").join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("_part", F.col("r.source").alias("_source"), "_first", "_before", "source_size",
                "target"), "known")
    offset = (F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(1 << 20))
              / float(1 << 20))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = F.col("_place") - F.col("_first") + F.col("_before")
    return (
        placed.join(known, (part == F.col("_part"))
                    & F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", F.floor((rank + 1) * each + offset) - F.floor(rank * each + offset))
        .select(*rows.columns, "source_size", "target", "copies")
    )
