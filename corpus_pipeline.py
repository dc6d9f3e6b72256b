"""Turn a raw text corpus into tokenized training data, one stored stage after the other.

``run`` applies the stages to the ``documents`` table: toxic documents go, one
document of each group of near-duplicates stays, personal data is masked,
sources are mixed to their target weights, and what is left is encoded.  Each
stage's result is written to the shared folder and read again by the next, so
a lost executor costs the running stage at most.

Texts can be long, and the mixed corpus lies in order of size, so its long texts
come together.  The stages therefore let Spark read no more than ``READ_ROWS``
texts at a time, and send no more than ``BATCH_ROWS`` of them, or about
``BATCH_BYTES``, to a Python worker.  These settings of the session stay after a
stage, because Spark reads them when the result is computed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import bpe, mixing, near_dedup, personal_data, toxicity
from marketframe.llm.names import on_plain_names
from marketframe.llm.queries import table, tokenizer_file
from marketframe.sources.workspace import Workspace


READ_ROWS = 128
BATCH_ROWS = 1000
BATCH_BYTES = 4 << 20
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with readers and Python workers that hold few texts at a time."""
    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", READ_ROWS)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, data_dir)

    return bounded


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = toxicity.train_toxicity(docs, table(spark, data_dir, "labels"))
    return on_plain_names(docs, ("text",), lambda rows: toxicity.score_toxicity(rows, model).filter("toxicity < 0.5"))


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that is alike in runs of five words."""
    return near_dedup.keep_one_of_each(docs)


@in_small_batches
def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind and correct n_chars."""
    return personal_data.mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    def mix(rows: DataFrame) -> DataFrame:
        copies = mixing.systematic_copies(rows.withColumn("size", mixing.word_count(F.col("text"))))
        return copies.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))

    return on_plain_names(docs, ("doc_id", "source", "text"), mix)


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the mixed corpus; the result has one row of ids for each document."""
    return bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``data_dir`` and return the last one's result."""
    docs, work = table(spark, data_dir, "documents"), Workspace(spark)
    for name, stage in STAGES:
        docs = work.write(stage(spark, docs, data_dir), name)
    return docs
