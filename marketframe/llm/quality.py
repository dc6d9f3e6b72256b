"""Keep or drop documents by fixed rules and a hashed n-gram classifier.

The classifier is a logistic regression over hashed character 4-grams, words
and word pairs, each as its share of the text.  It is trained on labelled
documents, and a second fit on documents it hasn't seen turns its margins into
probabilities.  Scoring adds up looked-up weights in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .training import labelled_sample
from .words import (Words, byte_set, flat_bytes, mixed, ngrams, parts_of, per_text, whole,
                    words_of)

SYMBOLS = b"#*$%&|<>"
BITS = 17
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_PROBABILITY = 0.5


def _character_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the four bytes from each place on."""
    count = max(len(data) - 3, 0)
    grams = np.zeros(count, dtype=np.uint32)
    for k in range(4):
        grams |= data[k:k + count].astype(np.uint32) << np.uint32(8 * k)
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def _word_buckets(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - BITS)).astype(np.int64) + (1 << BITS)


@dataclass
class QualityModel:
    """Weights of the buckets, and slope and shift from margin to log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, column: pa.Array, words: Words) -> np.ndarray:
        data, offsets = flat_bytes(column)
        characters = self.weights[_character_buckets(data)]
        single = self.weights[_word_buckets(words.codes)]
        double = self.weights[_word_buckets(ngrams(words.codes, 2))]

        def mean(values: np.ndarray, a: int, b: int) -> float:
            return float(values[a:b].mean(dtype=np.float64)) if b > a else 0.0

        return np.array([
            mean(characters, a, b - 3) + mean(single, c, d) + mean(double, c, d - 1)
            for a, b, c, d in zip(offsets[:-1], offsets[1:], words.first[:-1], words.first[1:])])

    def probabilities(self, column: pa.Array, words: Words) -> np.ndarray:
        """Probability of good quality for each text."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(column, words) + self.shift, -30, 30)))


def _fit_line(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a one-variable logistic regression, by damped Newton steps."""
    # Smoothed targets keep the fit finite where the classes are apart.
    good, bad = (labels == 1).sum(), (labels == 0).sum()
    wanted = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (wanted - p) - 1e-3 * (line - [1.0, 0.0]))
        line = line + np.clip(step, -2, 2)
    return float(line[0]), float(line[1])


def fit_quality(texts: list[str], labels: list[int], steps: int = 100) -> QualityModel:
    """Train on three quarters of the texts and calibrate on the rest.

    Without texts of both labels every text is taken for good.
    """
    model = QualityModel(np.zeros(2 << BITS, dtype=np.float32), 1.0, 3.0)
    y = np.array(labels, dtype=np.float64)
    if len(set(labels)) < 2:
        return model
    column = pa.array(texts, pa.string())
    held = np.arange(len(texts)) % 4 == 3
    entries = []
    for k, text in enumerate(texts):
        if held[k]:
            continue
        one = pa.array([text], pa.string())
        codes = words_of(one).codes
        for buckets in (_character_buckets(flat_bytes(one)[0]), _word_buckets(codes),
                        _word_buckets(ngrams(codes, 2))):
            found, counts = np.unique(buckets, return_counts=True)
            entries.append((np.full(len(found), k), found.astype(np.int64),
                            counts / max(len(buckets), 1)))
    row, bucket, share = (np.concatenate(x) for x in zip(*entries))
    used, bucket = np.unique(bucket, return_inverse=True)
    # Both labels carry the same total weight.
    each = np.where(held, 0, np.where(y == 1, 0.5 / max((y[~held] == 1).sum(), 1),
                                      0.5 / max((y[~held] == 0).sum(), 1)))
    weight, mean, square = np.zeros(len(used)), np.zeros(len(used)), np.zeros(len(used))
    for t in range(1, steps + 1):
        margin = np.bincount(row, share * weight[bucket], len(texts))
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        slope = np.bincount(bucket, share * (each * (p - y))[row], len(used)) + 1e-7 * weight
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        weight -= 0.3 * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-7)
    model.weights[used] = weight
    known = held if len(set(y[held])) == 2 else ~held
    model.slope, model.shift = _fit_line(model.margins(column, words_of(column))[known], y[known])
    return model


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = 1000,
                  max_chars: int = 20_000) -> QualityModel:
    """Fit on at most ``rows`` labelled documents of each kind, up to ``max_chars`` long."""
    return fit_quality(*labelled_sample(documents, labels, "quality", rows, max_chars))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs twice or more."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def rule_counts(column: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """The figures that the fixed rules look at, for each text."""
    data, offsets = flat_bytes(column)
    letters = (data & 0xC0) != 0x80
    letters &= ~byte_set(b" \t\n\x0b\f\r")[data]
    lines = words_of(column, b"\n")
    worded = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    of = lines.texts()[worded]
    keys = mixed(lines.codes[worded] + mixed(of.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    window = ngrams(words.codes, 3) + mixed(words.texts()[:max(len(words.codes) - 2, 0)].astype(np.uint64))
    inside = np.flatnonzero(whole(words, 3))
    twice = inside[_repeated(window[inside])]
    covered = np.zeros(len(words.codes), dtype=bool)
    for k in range(3):
        covered[twice + k] = True
    n = len(offsets) - 1
    return {
        "n_words": words.counts().astype(np.int64), "word_chars": per_text(letters, offsets),
        "n_symbols": per_text(byte_set(SYMBOLS)[data], offsets),
        "n_dup_lines": np.bincount(of, minlength=n) - np.bincount(of[first], minlength=n),
        "n_repeat_words": per_text(covered, words.first)}


def quality_rules(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Judge every whole text of ``documents`` (doc_id, text).

    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in three-word runs that the text holds twice or more), base_failed,
    kept and probability.  ``base_failed`` means under 50 words, or over half
    of them repeated; ``kept`` is false then, else it asks for a probability of
    0.5 or more.  Null and empty texts have no words and fail.  Each row is
    judged on its own, so repeated rows get equal results.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = T.StructType([documents.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in counts],
                           T.StructField("base_failed", T.BooleanType()),
                           T.StructField("kept", T.BooleanType()),
                           T.StructField("probability", T.DoubleType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch, "text"):
                column = part.column("text")
                words = words_of(column)
                found = rule_counts(column, words)
                failed = ((found["n_words"] < LEAST_WORDS) | (
                    100 * found["n_repeat_words"] > MOST_REPEATED_PERCENT * found["n_words"]))
                good = model.probabilities(column, words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *[pa.array(found[c]) for c in counts], pa.array(failed),
                     pa.array(~failed & (good >= LEAST_PROBABILITY)), pa.array(good)],
                    names=schema.names)

    return documents.select("doc_id", "text").mapInArrow(judge, schema)
