"""Token counts against the tokenizer library, on made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marketframe.llm import byte_pairs, queries, token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["'s", "'re", "'ll", "'", "s", "t", " ", "  ", "\n", "\t", "a", "the", "é", "中", "文字", "　",
         "\xa0", "1", "23", "²", "!", "...", "<|endoftext|>", "<|endo", "\U0001f642", "‍", "aaaaaaaaa", "\x85",
         "\x1c", "́", "Ⅷ", "-------"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def lengths(library, texts):
    return [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(library):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 25))) for _ in range(5000)]
    texts += ["".join(chr(rng.choice([rng.randint(0, 0xd7ff), rng.randint(0xe000, 0x10ffff)]))
                      for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    texts += [f"x'{end}" for end in "stmd"] + ["中" * 3000, "".join(rng.choices("ACGT", k=20_000)), "<|endo", "ftext|>"]
    own = byte_pairs.BytePairs(PATH)
    size, count = own.counts(pa.array(texts))
    assert count.tolist() == lengths(library, texts) and size.tolist() == [len(t.encode()) for t in texts]
    ids, ends = own.encode(pa.array(texts))
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert ends.tolist() == np.cumsum([len(e) for e in expected]).tolist() and ids.tolist() == sum(expected, [])


def test_rows_of_a_table(spark, library):
    texts = [None, "", " ", "one", "one", "word " * 50_000, "x" * 5000]
    df = spark.createDataFrame([(k // 2, t, "a", 1) for k, t in enumerate(texts)],
                               "doc_id long, text string, n_bytes string, n_tokens int")
    out = token_counts.count_tokens(df, PATH)
    expected = [(k // 2, len((t or "").encode()), n) for k, (t, n) in enumerate(zip(texts, lengths(library, texts)))]
    assert sorted(map(tuple, out.collect())) == sorted(expected)
    assert token_counts.count_tokens(df.limit(0), PATH).count() == 0


def test_texts_over_the_limit_are_marked(spark, tmp_path, library):
    texts = ["a " * 1024, "a " * 1022 + "a", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, queries.token_counts_of(spark, str(tmp_path)).collect()))
    assert [r[2:] for r in found] == [(n, n > 1024) for n in lengths(library, texts)]
    assert [r[3] for r in found] == [True, False, False]
