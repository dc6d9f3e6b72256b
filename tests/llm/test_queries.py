"""The text queries over whole tables with odd rows, against plain versions of what they return."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketframe.llm import queries

from ..conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LATE = math.inf
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def documents(spark, folder):
    return [(r.doc_id, r.text or "", r.source) for r in
            spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def same(out, expected) -> None:
    assert sorted(map(repr, map(tuple, out))) == sorted(map(repr, expected))


def digits_of(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def passes_luhn(digits: list[int]) -> bool:
    return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, str, int]]:
    found = [(m.start(), 0, "email", m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, "ip", m.end()) for m in IP.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
    found += [(m.start(), 2, "card", m.end()) for m in CARD.finditer(text)
              if 12 <= len(digits_of(m[0])) <= 19 and passes_luhn(digits_of(m[0]))]
    found += [(m.start(), 3, "phone", m.end()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def test_personal_data(spark, folder, documents):
    expected = []
    for doc_id, text, _ in documents:
        spans = fixed_spans(text)
        counts = [sum(s[1] == k for s in spans) for k in range(4)]
        expected.append((doc_id, *counts, sha(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in spans))))
    out = queries.personal_data_spans(spark, folder).collect()
    same([r[:6] for r in out], expected)
    # Learned contexts add spans and take none away.
    for row in out:
        spans = row.spans.split(",") if row.spans else []
        assert len(spans) >= row.n_email + row.n_ip + row.n_card + row.n_phone


def test_repeated_passages(spark, folder, documents):
    first: dict = {}
    split = [(LATE if d is None else d, d, WORD.findall(text)) for d, text, _ in documents]
    for key, _, own in split:
        for k in range(len(own) - 12):
            run = tuple(own[k:k + 13])
            first[run] = min(first.get(run, LATE), key)
    expected = []
    for key, doc_id, own in split:
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < key for j in range(k, k + 13)}
        expected.append((doc_id, len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone))))
    same(queries.repeated_passages(spark, folder).collect(), expected)


def test_near_duplicates(spark, folder, documents):
    sets = []
    for doc_id, text, _ in documents:
        own = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        sets.append((doc_id, set(zip(own, own[1:])) or ({tuple(own)} if own else set())))
    group = list(range(len(sets)))

    def root(k: int) -> int:
        while group[k] != k:
            k = group[k]
        return k

    holders = defaultdict(list)
    for k, (doc_id, own) in enumerate(sets):
        shared = defaultdict(int)
        for run in own if doc_id is not None else ():
            for other in holders[run]:
                shared[other] += 1
            holders[run].append(k)
        for other, both in shared.items():
            if 100 * both >= 80 * (len(own) + len(sets[other][1]) - both):
                group[root(k)] = root(other)
    lowest = {}
    for k, (doc_id, _) in enumerate(sets):
        if doc_id is not None:
            lowest[root(k)] = min(lowest.get(root(k), doc_id), doc_id)
    expected = [(d, len(own), None if d is None else lowest[root(k)], d is None or lowest[root(k)] == d)
                for k, (d, own) in enumerate(sets)]
    same(queries.near_duplicates(spark, folder).collect(), expected)


def test_mixing(spark, folder, documents):
    sizes = defaultdict(int)
    for _, text, source in documents:
        sizes[source] += len(WORD.findall(text))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    left, free, target = 1.5 * sum(sizes.values()), set(names), {}
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 2 * sizes[s]}
        if not full:
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    target |= share
    out = queries.mix_sources(spark, folder).collect()
    assert len(out) == len(documents) and all(r.taken <= 2 * r.size for r in out)
    # A source is told by its size, as the result has no name for it.
    allowed = {(sizes[s], round(target[s], 3)) for s in names}
    assert {(r.source_size, round(r.target, 3)) for r in out} == allowed
    assert sorted(map(tuple, out), key=repr) == sorted(map(tuple, queries.mix_sources(spark, folder).collect()), key=repr)


def test_tokens(spark, folder, documents):
    word, byte = (Tokenizer.from_file(queries.tokenizer_file(f)) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    expected, counts, offsets, at = [], [], [], 0
    for doc_id, text, _ in documents:
        ids = word.encode(text, add_special_tokens=False).ids
        expected.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(word.decode(ids, skip_special_tokens=False))))
        n = len(byte.encode(text, add_special_tokens=False).ids)
        counts.append((doc_id, len(text.encode()), n, n > 1024))
    same([r[:4] for r in queries.bpe_round_trip(spark, folder).collect()], expected)
    same([r[:4] for r in queries.token_counts_of(spark, folder).collect()], counts)
    for doc_id, text, _ in sorted(documents, key=lambda r: (r[0] is None, r[0] or 0)):
        ids = byte.encode(text, add_special_tokens=False).ids + [2]
        offsets.append((doc_id, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
    out = queries.token_offsets(spark, folder).collect()
    same([(r.doc_id, r.n_tokens, r.ids_crc32) for r in out], offsets)
    for row in sorted(out, key=lambda r: r.start):
        assert row.start == at
        at += row.n_tokens


def test_labels_of_held_out_documents_are_not_used(spark, folder, documents):
    out = queries.toxicity_scores(spark, folder).collect()
    same([(r.doc_id, r.held_out) for r in out],
         [(d, d is not None and zlib.crc32(str(d).encode()) % 5 == 0) for d, _, _ in documents])
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in out)
