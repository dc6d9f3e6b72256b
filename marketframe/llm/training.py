"""Bounded samples of labelled texts, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int,
                    max_chars: int, where: Column | None = None) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``rows`` documents of each label value.

    The sample is the same in every run: documents are taken in order of a hash
    of their id.  Texts over ``max_chars`` characters are left out of the sample, so the
    driver gets at most 2 * rows * max_chars characters.  Rows with a null id,
    text or label aren't sampled; a document labelled twice counts once.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if where is not None:
        known = known.filter(where)
    known = known.groupBy("doc_id").agg(F.max(label).alias("_label"))
    order = [F.xxhash64(F.lit(label), "doc_id"), F.col("doc_id")]
    chosen = known.filter("_label = 0").orderBy(*order).limit(rows).unionByName(
        known.filter("_label = 1").orderBy(*order).limit(rows))
    # At most 2 * rows ids and labels, so the broadcast is bounded.
    found = (documents.select("doc_id", "text").filter(F.length("text") <= max_chars)
             .join(F.broadcast(chosen), "doc_id")
             .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("_label").alias("_label"))
             .collect())
    found.sort(key=lambda r: (r["doc_id"], r["text"]))
    return [r["text"] for r in found], [int(r["_label"]) for r in found]
