"""Find near-duplicate documents by minhashes with tensored banding.

A document's set holds its distinct runs of a few words.  Two small collections
of keys are computed from minhashes, ``KEYS`` in each; a pair of one key from
either collection is the key of one hash table.  So ``2 * KEYS`` keys fill
``KEYS ** 2`` tables, which takes about the square root of the usual number of
minhashes.  Documents that meet in a table are candidates, and every link is
confirmed on the full sets.

Texts with equal sets form one class and are handled as one.  In a table's
bucket of few classes, all pairs are compared.  In a larger one, classes are
first compared with about one of them, the hub, then with some more, which joins
large groups of copies without comparing all their pairs.  What is left is
exact: where a bucket still holds several components, every class outside the
largest is compared with all classes of the others, so no link is lost.

Pairs that can't be linked are left out early by a short bitmap of each set.  It
tells for each of its bits whether an odd number of the set's members fall there.
Every bit in which two bitmaps differ stands for a member that only one of the
sets has, and linked sets have few of those.  So this drops no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.workspace import Workspace
from .components import connected_components, small
from .names import on_plain_names
from .words import mixed, ngrams, parts_of, words_of

#: Keys in each of the two collections, and minhashes in each key.  At a similarity of 0.8, a
#: pair shares a table with probability (1 - (1 - 0.8 ** 2) ** 8) ** 2 = 0.9994.
KEYS, EACH = 8, 2
#: 64-bit parts of a set's bitmap.
BITMAP = 16
OWN_BYTES = 8 * BITMAP + 64
#: Classes in a bucket whose pairs are all compared.
FEW = 8
#: Expected hubs of a larger bucket, turn by turn.  None: every class outside its largest component.
HUBS = (1, 16, None)
_RANDOM = np.random.default_rng(20).integers(1 << 62, size=(2, 2 * KEYS * EACH), dtype=np.uint64)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct codes of each text's runs of ``size`` words, A-Z in lower case.

    A text with fewer words has its whole sequence as its only run.
    """
    words = words_of(column, lower=True)
    runs = ngrams(words.codes, size)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        else:
            yield ngrams(words.codes[a:b], int(b - a)) if b > a else runs[:0]


def minhashes(codes: np.ndarray) -> np.ndarray:
    """One minhash for each random function."""
    add, times = _RANDOM[0][:, None], (_RANDOM[1] * np.uint64(2) + np.uint64(1))[:, None]
    return np.min([((codes[k:k + 4096] ^ add) * times).min(axis=1)
                   for k in range(0, len(codes), 4096)], axis=0)


def bitmap(codes: np.ndarray) -> np.ndarray:
    """Parity of the number of codes that fall on each bit."""
    odd = np.bincount((codes & np.uint64(64 * BITMAP - 1)).astype(np.int64), minlength=64 * BITMAP) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def class_of(codes: np.ndarray) -> int:
    """One number for a whole set, equal for equal sets."""
    total = mixed(codes.sum(keepdims=True) + mixed(mixed(codes ^ np.uint64(99)).sum(keepdims=True)))
    return int(total.view(np.int64)[0])


SIGNATURE = [T.StructField("n_shingles", T.LongType()), T.StructField("id", T.LongType()),
             T.StructField("_keys", T.ArrayType(T.LongType())), T.StructField("_bitmap", T.ArrayType(T.LongType()))]


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """Size, class, keys and bitmap of each document's set; a null class without one."""
    schema = T.StructType([documents.schema["doc_id"], *SIGNATURE])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch, "text"):
                rows = []
                for codes in shingle_sets(part.column("text"), size):
                    if not len(codes):
                        rows.append((0, None, None, None))
                        continue
                    low = mixed(minhashes(codes))
                    keys = mixed(ngrams(low, EACH)[::EACH])
                    rows.append((len(codes), class_of(codes), keys.view(np.int64), bitmap(codes)))
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *[pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]],
                    names=schema.names)

    return documents.select("doc_id", "text").mapInArrow(sign, schema)


def _full_sets(documents: DataFrame, size: int) -> DataFrame:
    """Each document's class and full set of codes."""
    schema = T.StructType([T.StructField("id", T.LongType()),
                           T.StructField("codes", T.ArrayType(T.LongType()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch, "text"):
                sets = [x for x in shingle_sets(part.column("text"), size) if len(x)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([class_of(x) for x in sets], pa.int64()),
                     pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))], names=schema.names)

    return documents.select("text").mapInArrow(read, schema)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the stored ``pairs`` (a, b) whose full sets are alike enough."""
    left = sets.select(F.col("id").alias("a"), F.col("codes").alias("_left"))
    wanted = small(pairs.select("b").distinct())
    right = sets.select(F.col("id").alias("b"), F.col("codes").alias("_right")).join(wanted, "b")
    both = F.size(F.array_intersect("_left", "_right"))
    return (left.join(small(pairs), "a").join(right, "b")
            .filter(100 * both >= percent * (F.size("_left") + F.size("_right") - both))
            .select("a", "b"))


def _candidates(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket in different components whose sizes and bitmaps allow a link."""
    x, y = left.alias("x"), right.alias("y")
    apart = sum((F.bit_count(F.get("x._bitmap", F.lit(k)).bitwiseXOR(F.get("y._bitmap", F.lit(k))))
                 for k in range(BITMAP)), F.lit(0))
    return (
        x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component"))
               & (100 * F.least("x.n_shingles", "y.n_shingles")
                  >= percent * F.greatest("x.n_shingles", "y.n_shingles"))
               & ((100 + percent) * apart <= (100 - percent) * (F.col("x.n_shingles") + F.col("y.n_shingles"))))
        .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")))


def _hub_pairs(members: DataFrame, own: DataFrame, percent: int, hubs: int | None,
               work: Workspace) -> DataFrame:
    """Pairs of larger buckets between a hub and the classes of other components.

    Hubs are drawn from outside the bucket's largest component, about ``hubs`` for each or all.
    """
    # Dealt by class: a large bucket's comparisons are spread over tasks.
    many = members.filter(F.col("_size") > FEW).repartition("id").join(small(own, OWN_BYTES), "id")
    largest = (many.groupBy("bucket", "component").agg(F.count("*").alias("_classes"))
               .groupBy("bucket").agg(F.count("*").alias("_components"),
                                      F.max(F.struct("_classes", "component")).alias("_largest"))
               .filter("_components > 1").select("bucket", F.col("_largest.component").alias("_largest")))
    drawn = many.join(largest, "bucket").filter("component <> _largest")
    if hubs is not None:
        drawn = drawn.filter(F.pmod(F.xxhash64("id", "bucket"), F.lit(1 << 20)) * F.col("_size") < hubs << 20)
    return _candidates(many, small(work.write(drawn, "hubs"), OWN_BYTES), percent)


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80,
                    workspace: Workspace | None = None) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose sets of word runs are alike.

    Returns one row per document: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, itself included) and kept (doc_id =
    component_id).  Two documents are linked if their intersection is at least
    ``percent`` % of their union.  Null and empty texts have no set and are
    linked with nothing.  Rows with a null doc_id link nothing either: their
    component_id is null and they are kept.  Repeated rows give repeated results.
    """
    work = workspace or Workspace(documents.sparkSession)
    signed = work.write(signatures(documents, size), "signatures")
    # One row for each distinct set; its smallest document stands for it.
    classes = work.write(
        signed.filter("id is not null and doc_id is not null").groupBy("id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
             F.first("_keys").alias("_keys"), F.first("_bitmap").alias("_bitmap")), "classes")
    tables = [F.xxhash64(F.lit(i * KEYS + j), F.col("_keys")[i], F.col("_keys")[KEYS + j])
              for i in range(KEYS) for j in range(KEYS)]
    placed = classes.select("id", F.explode(F.array(*tables)).alias("bucket"))
    shared = (placed.groupBy("bucket").agg(F.count("*").alias("_size")).filter("_size > 1"))
    members = work.write(placed.join(shared, "bucket"), "members")

    met = work.write(members.select("id").distinct(), "met")
    wanted = work.write(classes.join(small(met), "id").select("doc_id").distinct(), "wanted")
    sets = work.write(_full_sets(documents.select("doc_id", "text").join(small(wanted), "doc_id"), size), "sets")
    if sets.select("id").distinct().count() < sets.count():
        # Some rows are repeated: one copy of each set is enough.
        sets = work.write(sets.groupBy("id").agg(F.first("codes").alias("codes")), "sets")
    own = work.write(classes.select("id", "n_shingles", "_bitmap").join(small(met), "id")
                     .withColumn("component", F.col("id")), "own")
    few = members.filter(F.col("_size") <= FEW).join(small(own, OWN_BYTES), "id")
    links = work.write(_confirmed(work.write(_candidates(few, few, percent).distinct(), "pairs"), sets, percent),
                       "links")
    for hubs in HUBS:
        final = work.write(connected_components(links, work, "stars"), "final")
        own = work.write(own.drop("component").join(small(final), "id", "left")
                         .withColumn("component", F.coalesce("component", "id")), "own")
        pairs = work.write(_hub_pairs(members, own, percent, hubs, work).distinct(), "pairs")
        links = work.write(links.unionByName(_confirmed(pairs, sets, percent)), "links")
    final = work.write(connected_components(links, work, "stars"), "final")

    grouped = classes.select("id", "doc_id").join(small(final), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    lowest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = work.write(grouped.join(lowest, "component").select("id", "component_id"), "named")
    return (
        signed.join(named, "id", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
        .select("doc_id", "n_shingles", "component_id",
                F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80,
                     workspace: Workspace | None = None) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, all columns unchanged.

    Of rows with equal doc_id and text one stays.  Texts without words are alike to none.
    """
    return on_plain_names(documents, ("doc_id", "text"), lambda rows: _one_of_each(
        rows, size, percent, workspace or Workspace(documents.sparkSession)))


def _one_of_each(documents: DataFrame, size: int, percent: int, work: Workspace) -> DataFrame:
    own = F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc_id")
    found = near_duplicates(documents.select(own, "text"), size, percent, work)
    kept = work.write(found.filter("kept").groupBy("doc_id").agg(F.count("*").alias("_rows"))
                      .select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.text").alias("_hash"), "_rows"),
                      "kept")
    rows = documents.join(small(kept), F.col("doc_id").eqNullSafe(F.col("_id"))
                          & (F.xxhash64("text") == F.col("_hash")))
    if kept.filter("_rows > 1").limit(1).count():
        rows = rows.filter("_rows = 1").unionByName(
            rows.filter("_rows > 1").dropDuplicates(["doc_id", "text"]))
    return rows
