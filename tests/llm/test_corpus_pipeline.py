"""The corpus pipeline on a small made-up table: what each stage does, and tables with clashing names."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketframe.llm import near_dedup, personal_data, toxicity
from marketframe.sources.workspace import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: plain and rude ones, near copies, made-up addresses, empty texts."""
    rng, path = np.random.default_rng(8), str(tmp_path_factory.mktemp("corpus"))
    words = [f"{a}{b}" for a in ("sto", "ri", "clo", "fie", "tre", "hil") for b in ("ne", "ver", "ud", "ld", "es")]
    texts = [" ".join(rng.choice(words, 40)) for _ in range(300)]
    texts += [t.replace(t.split()[9], "blockhead") for t in texts[:80]]
    texts += [f"{texts[100]} more", "mail a.b@example.org " + " ".join(rng.choice(words, 30)), "", None, "one"]
    rows = [(k, t, "en", ("a", "b", None)[k % 3], None if t is None else len(t)) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(k, 1, int(300 <= k < 380)) for k in range(380)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs, work, seen = spark.read.parquet(f"{folder}/documents.parquet"), Workspace(spark), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, work.write(stage(spark, docs, folder), name)
        seen[name] = before.collect(), docs.collect()
        if name != "encoding":
            assert docs.columns == before.columns
    kept = {r.doc_id for r in seen["toxicity"][1]}
    assert len(kept & set(range(300, 380))) <= 8 and len(kept & {*range(300), *range(380, 385)}) >= 290
    assert {100, 380} <= kept
    left = {r.doc_id for r in seen["near_dedup"][1]}
    assert kept - left == {380}
    texts = {r.doc_id: r for r in seen["personal_data"][1]}
    assert texts[381].text.startswith("mail <EMAIL> ") and texts[381].n_chars == len(texts[381].text)
    assert {r.doc_id: r.text for r in seen["near_dedup"][1] if r.doc_id != 381} == {
        k: r.text for k, r in texts.items() if k != 381}
    before, mixed = ([len((r.text or "").split()) for r in rows] for rows in seen["mixing"])
    assert sum(mixed) == pytest.approx(1.5 * sum(before), rel=0.05)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {k: library.encode(r.text or "", add_special_tokens=False).ids for k, r in texts.items()}
    assert len(seen["encoding"][1]) == len(mixed) and all(r.ids == expected[r.doc_id] for r in seen["encoding"][1])


def test_run_gives_the_last_stage_and_takes_an_empty_table(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.count() == 0 and "ids" in out.columns


def test_long_texts_are_read_and_sent_in_small_batches(spark, folder, tmp_path):
    spark.range(300).selectExpr("id as doc_id", "repeat('long ', 20000) as text").coalesce(1).write.parquet(f"{tmp_path}/long")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name in ("mixing", "encoding"):
        for key in ("parquet.columnarReaderBatchSize", "execution.arrow.maxBytesPerBatch"):
            spark.conf.unset(f"spark.sql.{key}")
        dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
        assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) <= 128
        sent = [r.size for r in spark.read.parquet(f"{tmp_path}/long").mapInArrow(sizes, "size long").collect()]
        assert sum(sent) >= 30_000_000 and max(sent) < 5_000_000


CLASHING = ("_row", "size", "spans", "base_spans", "_more", "_id", "_hash", "_rows", "toxicity", "column_0", "copies",
            "target", "_text", "_place")


def test_other_columns_keep_their_values(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name in CLASHING:
        docs = docs.selectExpr("*", f"concat('{name}', doc_id) as {name}")
    stages = dict(corpus_pipeline.STAGES)
    for out in (near_dedup.keep_one_of_each(docs), personal_data.mask_personal_data(docs),
                stages["mixing"](spark, docs, folder), stages["toxicity"](spark, docs, folder)):
        assert out.columns == docs.columns and out.limit(1).count() == 1
        assert out.filter(" or ".join(f"{name} <> concat('{name}', doc_id)" for name in CLASHING)).count() == 0
