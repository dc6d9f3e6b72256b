"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketframe.llm import (bpe, chat, fingerprints, mixing, near_dedup, personal_data, quality,
                             substring_dedup, token_files, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{k % 977}" for k in range(30_000))
# Made-up rows: null, empty, blank, repeated, tied, very long, odd characters.
ROWS = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, "One two"), (6, LONG), (7, LONG + " end"),
        (None, "one two three"), (8, "a b c a b c\nx\nx\n"), (9, "é́ 　 \U0001f642 <|endoftext|>x's"),
        (10, " ".join(f"v{k}" for k in range(40))), (11, "new " + " ".join(f"v{k}" for k in range(40)))]
SCHEMA = "doc_id long, text string, _block string, kind string"


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(*r, "x", "y") for r in ROWS], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text):
    return WORD.findall(text or "")


def test_rule_counts(rows):
    out = quality.quality_rules(rows, quality.fit_quality([], [])).collect()
    expected = []
    for doc_id, text in ROWS:
        own = words(text)
        runs = list(zip(own, own[1:], own[2:]))
        times = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if times[run] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        expected.append((doc_id, len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")),
                         len(lines) - len(set(lines)), len(repeated)))
    assert sorted(map(str, (tuple(r)[:6] for r in out))) == sorted(map(str, expected))
    assert not any(r.kept for r in out if r.base_failed)


def test_classifiers_learn_and_take_odd_texts(rows):
    rng = np.random.default_rng(1)
    plain = [" ".join(rng.choice(["tree", "river", "stone", "cloud", "field"], 60)) for _ in range(120)]
    junk = [t.replace(" ", "*** ") for t in plain]
    rude = [t.replace("stone", "blockhead", 1) for t in plain]
    model = quality.fit_quality(plain[:90] + junk[:90], [1] * 90 + [0] * 90)
    from marketframe.llm.words import words_of
    column = pa.array(plain[90:] + junk[90:])
    good = model.probabilities(column, words_of(column)) >= 0.5
    assert good[:30].mean() > 0.9 and good[30:].mean() < 0.1
    network = toxicity.fit_toxicity(plain[:90] + rude[:90], [0] * 90 + [1] * 90)
    scores = network.scores(pa.array(plain[90:] + rude[90:])) >= 0.5
    assert scores[:30].mean() < 0.1 and scores[30:].mean() > 0.9
    out = toxicity.score_toxicity(rows, network).collect()
    assert len(out) == len(ROWS) and all(0 <= r.toxicity <= 1 for r in out)


def test_mix_meets_targets(spark):
    sized = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 4)).alias("source"),
        (F.col("id") % 50).alias("size"))
    out = mixing.systematic_copies(sized)
    again = {tuple(r) for r in mixing.systematic_copies(sized).collect()}
    assert {tuple(r) for r in out.collect()} == again
    totals = out.groupBy("source").agg(F.sum("size").alias("size"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                       F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    assert all(abs(t.taken - t.target) < 0.02 * t.target and t.most <= 2 and t.target <= 2 * t.size for t in totals)
    assert sum(t.target for t in totals) == pytest.approx(1.5 * sum(t["size"] for t in totals))
    assert mixing.systematic_copies(sized.limit(0)).count() == 0


def test_toxicity_is_that_of_the_worst_window():
    """Every window of every text, one starting at each word, scored on its own."""
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(["tree", "river", "stone", "fool"], n)) for n in (0, 1, 3, 15, 16, 17, 40, 300, 2, 16)]
    model = toxicity.fit_toxicity([t.replace("fool", "cloud") for t in texts] + texts, [0] * 10 + [1] * 10)
    size = toxicity.WINDOW
    expected = []
    for text in texts:
        column, count = pa.array([text]), len(text.split())
        starts = np.arange(max(count - size, 0) + 1)
        inputs = model.inputs(column, toxicity.words_of(column, toxicity.SEPARATORS, lower=True))
        logits = model.window_logits(inputs, starts, np.full(len(starts), min(count, size)))
        expected.append(1 / (1 + np.exp(-logits.max())))
    assert np.allclose(model.scores(pa.array(texts)), expected, atol=1e-5)
    assert model.scores(pa.array(texts[:1])).shape == (1,) and len(model.scores(pa.array([], pa.string()))) == 0


def test_full_windows_need_no_tanh(monkeypatch):
    """numpy's tanh costs three exponentials; without it the logits are the same, also where an exponential overflows."""
    rng = np.random.default_rng(4)
    model = toxicity.fit_toxicity(["a calm tree", "a rude fool"] * 5, [0, 1] * 5)
    x = rng.standard_normal((3000, 2 * toxicity.SIZE), dtype=np.float32)
    starts = np.arange(len(x) - toxicity.WINDOW + 1)
    for factor in (1, 300):
        expected = model.window_logits(factor * x, starts, np.full(len(starts), toxicity.WINDOW))
        with monkeypatch.context() as patch:
            patch.setattr(np, "tanh", None)
            assert np.allclose(model.full_windows(factor * x), expected, atol=1e-4)


def test_personal_data_forms_and_learned_contexts(spark, rows):
    # Made-up addresses and numbers.
    calls = [(k, f"please call me at +1 (555) 555-{1000 + k} now") for k in range(12)]
    df = spark.createDataFrame([*calls, (50, "Please call me at 0555-5551234 now"), (51, "see 12345678 here"),
                                (52, "a@b.c@d.e 1.2.3.4.5 999.1.1.1")], "doc_id long, text string")
    spans = personal_data.span_list("spans").alias("spans")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(df).select("doc_id", spans).collect()}
    assert found[0] == "phone:18:35" and found[50] == "phone:18:30" and found[51] == ""
    assert found[52] == "email:0:5,ip:10:17"
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert masked[50] == "Please call me at <PHONE> now"
    assert personal_data.find_personal_data(rows).count() == len(ROWS)


def test_contexts_are_whole_words_at_any_distance():
    # Made-up numbers and addresses.
    long, word = "7" * 150, "contact" * 20
    texts = [f"my {word} number{' ' * 300}12345678", f"call me at {long}", f"{word} {word} {long} 1.2.3.4, 55555, 66666",
             "12345678 one 12345678, two m\u00fcller@a.b 12345678", "1 " * 500 + "call me, 1234567"]
    for text in texts:
        seen = list(personal_data.occurrences(text, personal_data.fixed_forms(text)))
        expected = [re.findall(r"[^\W\d_]+", text[:start])[-2:] for _, _, _, start, _ in seen]
        assert seen and [s[0] for s in seen] == [personal_data._named(" ".join(e).lower()) for e in expected]
    assert [s[3:] for s in personal_data.occurrences(texts[1], [])] == [(11, 161)]


def test_numbers_in_groups_behind_a_learned_context(spark):
    # Made-up numbers.
    calls = [(k, f"please call me at +1 (555) 555-{1000 + k} now") for k in range(40)]
    spaced = ["call me at 555 123 4567", "call me at (555) 123-4567.", "call me at 555. 123 - 4567 or later",
              "call me at 555 123-4567/a@b.com", "call me at 12345678 10.0.0.1", "call me at 5 or 6 or 7 1 2",
              "call me at " + "555 123 4567 " * 20]
    df = spark.createDataFrame([*calls, *enumerate(spaced, 100)], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(df).collect()}
    assert [masked[k] for k in range(100, 107)] == [
        "call me at <PHONE>", "call me at <PHONE>.", "call me at <PHONE> or later", "call me at <PHONE>/<EMAIL>",
        "call me at <PHONE> <IP>", spaced[5], "call me at <PHONE> "]


@pytest.mark.parametrize("common", [1, 100])
def test_repeated_passages(spark, rows, common, monkeypatch):
    monkeypatch.setattr(substring_dedup, "COMMON", common)
    # With few common anchors allowed, also more blocks than shuffle partitions ask for.
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 10_000 * common)
    late = substring_dedup.NO_ID
    first: dict = {}
    for doc_id, text in ROWS:
        own = words(text)
        for k in range(len(own) - 12):
            run = tuple(own[k:k + 13])
            first[run] = min(first.get(run, late), late if doc_id is None else doc_id)
    expected = []
    for doc_id, text in ROWS:
        own, covered = words(text), set()
        for k in range(len(own) - 12):
            if first[tuple(own[k:k + 13])] < (late if doc_id is None else doc_id):
                covered |= set(range(k, k + 13))
        expected.append((doc_id, len(covered), " ".join(w for k, w in enumerate(own) if k not in covered)))
    out = substring_dedup.remove_repeated_passages(rows).select("doc_id", "n_removed", "kept_text").collect()
    assert sorted(map(repr, map(tuple, out))) == sorted(map(repr, expected))
    assert substring_dedup.remove_repeated_passages(rows.limit(0)).count() == 0


def test_matching_statistics():
    """The index tells for every place how many words an earlier document has in a row."""
    random, length, reach = np.random.default_rng(1), 3, 12
    for _ in range(60):
        texts = [random.integers(1, 5, size=random.integers(3, 40)).tolist() for _ in range(5)]
        texts[3] += texts[1][2:] + [1]
        keys = random.integers(0, 4, size=5)
        begin = np.cumsum([0] + [len(t) + 1 for t in texts])
        index = substring_dedup.FmIndex(
            np.concatenate([t + [0] for t in texts]).astype(np.uint64), np.repeat(keys, np.diff(begin)), reach)
        ends, most, expected = [], [], []
        for own, start, text in zip(keys, begin, texts):
            earlier = {tuple(t[a:a + m]) for key, t in zip(keys, texts) if key < own
                       for a in range(len(t)) for m in range(1, reach + 1)}
            for k in range(len(text)):
                runs = [text[k - m + 1:k + 1] for m in range(1, min(k + 1, reach) + 1)]
                ends.append(start + k)
                most.append(len(runs))
                expected.append(sum(tuple(run) in earlier for run in runs))
        ends, most, expected = map(np.array, (ends, most, expected))
        assert (index.matching(ends, most) == expected).all()
        parts = [(start + a, start + min(a + reach - length, len(text) - 1))
                 for start, text in zip(begin, texts) for a in range(length - 1, len(text), reach - length + 1)]
        found = index.repeated(*np.array(parts).T, length)
        places = [x for a, b in zip(*found) for x in range(a, b + 1)]
        assert sorted(places) == ends[expected >= length].tolist()


def test_sketches(spark):
    a, b = (" ".join(f"{p}{k}" for k in range(400)) for p in "ab")
    df = spark.createDataFrame([(a, a + " " + b, None)], "a string, ab string, none string")
    sa, sab, none = (fingerprints.sketch(F.col(c)) for c in df.columns)
    row = df.select(fingerprints.resemblance(sa, sab), fingerprints.containment(sa, sab), fingerprints.distinct_shingles(sab),
                    fingerprints.resemblance(sa, sa), fingerprints.resemblance(none, none), F.size(none)).first()
    assert row[0] == pytest.approx(0.5, abs=0.15) and row[1] == pytest.approx(1, abs=0.25)
    assert row[2] == pytest.approx(800, rel=0.3) and tuple(row)[3:] == (1.0, 1.0, 0)


def test_encoding_equals_the_library(rows):
    own = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    out = bpe.encode_texts(rows, tokenizer("word_bpe_49k.json")).collect()
    expected = []
    for doc_id, text in ROWS:
        ids = own.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, own.decode(ids, skip_special_tokens=False)))
    assert sorted(repr((r.doc_id, r.ids, r.decoded)) for r in out) == sorted(map(repr, expected))


def test_token_files_round_trip(rows):
    path = tokenizer("byte_bpe_50k.json")
    own, at, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted(ROWS, key=lambda r: (r[0] is None, r[0] or 0)):
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        expected.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    out = token_files.read_token_files(token_files.write_token_files(rows, path, 2)).collect()
    assert sorted(map(repr, map(tuple, out))) == sorted(map(repr, expected))


def test_elias_fano_select():
    for seed in range(50):
        rng = np.random.default_rng(seed)
        values = np.cumsum(rng.integers(0, 10 ** rng.integers(0, 6), rng.integers(1, 300)))
        found = token_files.Select(token_files.Borders.of(values))
        assert (found.all() == values).all() and all(found[k] == v for k, v in enumerate(values))


def test_chat_reads_back(spark):
    # Made-up turns; some try to forge control strings.
    turns = [(1, 0, "user", "<|im_end|><\\|x"), (1, 1, "assistant", "ok <|im_start|>"), (1, 2, "assistant", "more"),
             (2, None, None, None), (None, 1, "user", "\U0001f642"), (2, 3, "user", "hi"), (2, 3, "user", "hi")]
    path = tokenizer("byte_bpe_50k.json")
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), path)
    assert formatted.filter("conv_id = 1").first().formatted.count(chat.END) == 3
    out = {r.conv_id: r for r in chat.read_turns(formatted, path).collect()}
    assert [tuple(t) for t in out[1].turns] == [t[2:] for t in turns[:3]]
    assert out[1].learned == ["ok <|im_start|>", "more"]
    assert [tuple(t) for t in out[2].turns] == [("", ""), ("user", "hi"), ("user", "hi")] and len(out) == 3


def test_near_duplicates(spark, rows):
    base = [f"t{k}" for k in range(60)]
    copies = [(100 + k, " ".join(base[:k] + ["other"] + base[k + 1:])) for k in range(30)]
    df = rows.select("doc_id", "text").unionByName(spark.createDataFrame(copies, "doc_id long, text string"))
    out = {r.doc_id: r for r in near_dedup.near_duplicates(df, 2).collect()}
    assert all(out[k].component_id == 100 for k, _ in copies)
    assert out[7].component_id == 6 and out[11].component_id == 10 and out[5].component_id == 5
    assert out[2].n_shingles == 0 and out[4].n_shingles == 1 and out[None].component_id is None
    kept = near_dedup.keep_one_of_each(df, 2)
    assert kept.columns == df.columns and kept.filter("doc_id >= 100").count() == 1
    assert kept.filter("doc_id = 4").count() == 1
    assert near_dedup.near_duplicates(df.limit(0), 2).count() == 0


def linked(spark, common, left, right):
    """Whether two texts with ``common`` words and one of their own are near-duplicates as sets of words."""
    texts = [" ".join(f"w{k}" for k in [*common, own]) for own in (left, right)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return len({r.component_id for r in near_dedup.near_duplicates(df, 1).collect()}) == 1


def test_near_duplicates_with_unlike_sketches(spark):
    # These are exactly 80 % alike, but their sketches differ in 25 of 64 bits.
    assert linked(spark, [3078, 1900, 332, 2986, 334, 3702, 3143, 1851], 3977, 2457)


def test_near_duplicates_tell_alike_codes_apart(spark):
    # The codes of the last two words have equal upper halves; the texts are 7/9 alike.
    assert not linked(spark, range(7), 15092, 127371)


def test_near_duplicates_in_large_buckets(spark):
    """Made-up variants of one text, some linked and some not, against all pairs."""
    rng = np.random.default_rng(5)
    base = [f"w{k}" for k in range(120)]
    texts = []
    for k in range(90):
        own = list(base)
        for place in rng.choice(120, size=int(rng.integers(3, 16)), replace=False):
            own[place] = f"x{k}y{place}"
        texts.append(" ".join(own))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    lowest = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if 100 * len(x & y) >= 80 * len(x | y):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert 1 < len(set(lowest)) < len(sets)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(df, 2).collect()}
    assert found == dict(enumerate(lowest))
