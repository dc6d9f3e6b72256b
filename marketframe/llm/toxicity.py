"""Score texts for toxicity with a small bidirectional gated recurrent network.

A text is read in all its windows of ``WINDOW`` words, one starting at each word,
so every passage that fits a window is seen whole.  Training picks its examples
from every ``STEP``-th window.
A word enters as its own learned vector (zero for words unknown in training)
next to the mean of learned vectors of its hashed character trigrams.  Two
gated recurrent layers read the window in both directions, attention pools
their states, and the text's score is that of its most toxic window.  Training
and scoring are plain numpy; training alternates between choosing each text's
top window and fitting the network to those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from .training import labelled_sample
from .words import Words, flat_bytes, parts_of, words_of

WINDOW, STEP = 16, 8
SIZE = 8
TRIGRAMS = 4096
SLOTS = 1 << 17
#: Letters and digits of ASCII and all other bytes above it make up words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
BATCH = 1024
#: Full windows that are scored side by side; their states fit a processor's cache.
SIDE_BY_SIDE = 2048
#: Bytes of text whose words are looked at together.
PART = 1 << 20


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _falling(x: np.ndarray) -> None:
    """Replace ``x`` by 1 / (1 + e^x); numpy's exponential takes a third of the time of its tanh."""
    np.exp(x, out=x)
    x += 1
    np.reciprocal(x, out=x)


def window_starts(words: Words, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of every window; a text without words has one of length 0."""
    counts = words.counts()
    each = np.maximum(-(-(counts - WINDOW) // step), 0) + 1
    text = np.repeat(np.arange(len(counts)), each)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    start = np.minimum(turn * step, np.maximum(counts[text] - WINDOW, 0))
    return text, words.first[:-1][text] + start, np.minimum(counts[text], WINDOW)


def split_words(column: pa.Array) -> Iterator[tuple[pa.Array, Words]]:
    """Runs of texts of about ``PART`` bytes, and their words."""
    for part in parts_of(pa.RecordBatch.from_arrays([column], names=["text"]), "text", PART):
        yield part.column(0), words_of(part.column(0), SEPARATORS, lower=True)


def trigram_buckets(column: pa.Array) -> np.ndarray:
    """Bucket of the three bytes around each place of the texts, in lower case; spaces lie around a text."""
    data, offsets = flat_bytes(column)
    folded = data.astype(np.uint32)
    folded[(folded >= 65) & (folded <= 90)] += 32
    folded[folded < 48] = 32
    before, after = np.roll(folded, 1), np.roll(folded, -1)
    borders = offsets[:-1][np.diff(offsets) > 0]
    before[borders] = after[borders - 1] = 32
    packed = before | folded << np.uint32(8) | after << np.uint32(16)
    return ((packed * np.uint32(2654435761)) >> np.uint32(20)).astype(np.uint16)


@dataclass
class ToxicityModel:
    """Parameters of the network and the table that finds known words."""

    p: dict[str, np.ndarray]
    keys: np.ndarray = field(default_factory=lambda: np.zeros(SLOTS, dtype=np.uint64))
    rows: np.ndarray = field(default_factory=lambda: np.zeros(SLOTS, dtype=np.int32))

    def known(self, codes: np.ndarray) -> np.ndarray:
        """Row of each word's own vector; 0 for unknown words."""
        slot = (codes & np.uint64(SLOTS - 1)).astype(np.int64)
        return np.where(self.keys[slot] == codes, self.rows[slot], 0)

    def inputs(self, column: pa.Array, words: Words) -> np.ndarray:
        """Input vector of every word."""
        out = np.empty((len(words.codes), 2 * SIZE), dtype=np.float32)
        out[:, :SIZE] = self.p["word"][self.known(words.codes)]
        if len(words.codes):
            vectors = np.take(self.p["trigram"], trigram_buckets(column)[words.starts[0]:], axis=0)
            # What lies between two words counts for the first of them; it is short and fixed
            # within a text, and the last word of a text ends where the text does.
            edges = np.stack([words.starts, words.ends], axis=1).ravel() - words.starts[0]
            if edges[-1] == len(vectors):
                edges = edges[:-1]
            sums = np.add.reduceat(vectors, edges, axis=0)[::2]
            out[:, SIZE:] = sums / (words.ends - words.starts)[:, None]
        return out

    def window_logits(self, x: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Logit of every window of the inputs ``x``, by its first place and its length."""
        x = np.concatenate([x, np.zeros((WINDOW, 2 * SIZE), np.float32)])
        ahead, back = (x @ self.p["w" + d] + self.p["b" + d] for d in "fb")
        out = np.empty(len(start), dtype=np.float32)
        for at in range(0, len(start), BATCH):
            s, n = start[at:at + BATCH], length[at:at + BATCH]
            places = np.arange(WINDOW)[:, None] + s
            out[at:at + BATCH] = forward(self.p, ahead[places], back[places], n)[0]
        return out

    @np.errstate(over="ignore")
    def full_windows(self, x: np.ndarray) -> np.ndarray:
        """Logit of the ``WINDOW`` inputs from each place of ``x`` on, for all places that have so many.

        Gives what ``forward`` gives for full windows.  Neighbouring windows lie side by
        side, so each step reads a slice of the inputs' gates.  Gates are scaled so that
        ``_falling`` turns them into sigmoids and, doubled and less 1, hyperbolic tangents.
        What attention sees of a state comes with the next step's gates, from one product.
        """
        count = max(len(x) - WINDOW + 1, 0)
        scale = np.repeat(np.array([-1, -2], dtype=np.float32), [2 * SIZE, SIZE])[:, None]
        out = np.empty(count, dtype=np.float32)
        ways = []
        for d, places, part in (("f", range(WINDOW), slice(SIZE)), ("b", range(WINDOW - 1, -1, -1), slice(SIZE, None))):
            gates = scale * (self.p["w" + d].T @ x.T + self.p["b" + d][:, None])
            look = np.stack([self.p["heed"][part], self.p["out"][part]])
            ways.append((gates, np.concatenate([scale * self.p["u" + d].T, look]), look, places))
        for at in range(0, count, SIDE_BY_SIDE):
            size = min(SIDE_BY_SIDE, count - at)
            seen = np.zeros((WINDOW, 2, size), dtype=np.float32)
            own, gate = np.empty((3 * SIZE + 2, size), np.float32), np.empty((2 * SIZE, size), np.float32)
            new = np.empty((SIZE, size), np.float32)
            for gates, u, look, places in ways:
                state, before = np.zeros((SIZE, size), dtype=np.float32), None
                for t in places:
                    now = gates[:, at + t:at + t + size]
                    np.matmul(u, state, out=own)
                    if before is not None:
                        seen[before] += own[3 * SIZE:]
                    np.add(now[:2 * SIZE], own[:2 * SIZE], out=gate)
                    _falling(gate)
                    np.multiply(gate[SIZE:], own[2 * SIZE:3 * SIZE], out=new)
                    new += now[2 * SIZE:]
                    _falling(new)
                    new *= 2
                    new -= 1
                    state -= new
                    state *= gate[:SIZE]
                    state += new
                    before = t
                seen[before] += look @ state
            heed = np.exp(seen[:, 0] - seen[:, 0].max(axis=0))
            out[at:at + size] = (heed * seen[:, 1]).sum(axis=0) / heed.sum(axis=0) + self.p["bias"][0]
        return out

    def scores(self, column: pa.Array) -> np.ndarray:
        """Toxicity of every text, 0 to 1: that of its most toxic window."""
        words = words_of(column, SEPARATORS, lower=True)
        counts, top = words.counts(), np.empty(len(column))
        few = np.flatnonzero(counts < WINDOW)
        x = self.inputs(column, words)
        top[few] = self.window_logits(x, words.first[few], counts[few])
        many = np.flatnonzero(counts >= WINDOW)
        if len(many):
            logits = self.full_windows(x)
            # A text's last full window starts so many words before its end; later ones run into the next text.
            edges = np.stack([words.first[many], words.first[many + 1] - WINDOW + 1], axis=1).ravel()
            top[many] = np.maximum.reduceat(np.append(logits, -np.inf), edges)[::2]
        return 1 / (1 + np.exp(-np.clip(top, -30, 30)))


def _layer(u: np.ndarray, gates: np.ndarray, there: np.ndarray, order: range) -> tuple:
    """States of one gated recurrent layer, and what its gradient needs."""
    state = np.zeros((gates.shape[1], SIZE), dtype=np.float32)
    states = np.empty((len(gates), gates.shape[1], SIZE), dtype=np.float32)
    steps = {}
    for t in order:
        own = state @ u
        both = _sigmoid(gates[t, :, :2 * SIZE] + own[:, :2 * SIZE])
        keep, reset = both[:, :SIZE], both[:, SIZE:]
        new = np.tanh(gates[t, :, 2 * SIZE:] + reset * own[:, 2 * SIZE:])
        steps[t] = (state, own, keep, reset, new)
        state = np.where(there[t], new + keep * (state - new), state)
        states[t] = state
    return states, steps


def forward(p: dict, ahead: np.ndarray, back: np.ndarray, length: np.ndarray) -> tuple:
    """Logits of windows from their input gates (place, window, gate) in both directions."""
    places = np.arange(WINDOW)
    there = (places[:, None] < length)[:, :, None]
    left, left_steps = _layer(p["uf"], ahead, there, range(WINDOW))
    right, right_steps = _layer(p["ub"], back, there, range(WINDOW - 1, -1, -1))
    states = np.concatenate([left, right], axis=2)
    heed = np.where(there[:, :, 0], states @ p["heed"], -30)
    heed = np.exp(heed - heed.max(axis=0))
    heed /= heed.sum(axis=0)
    pooled = np.einsum("tb,tbk->bk", heed, states) * (length > 0)[:, None]
    return pooled @ p["out"] + p["bias"][0], (states, heed, pooled, there, left_steps, right_steps)


def _layer_gradient(u: np.ndarray, steps: dict, there: np.ndarray, order: range,
                    from_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    gates = np.zeros((len(from_states), from_states.shape[1], 3 * SIZE), dtype=np.float32)
    for_u, carried = np.zeros_like(u), np.zeros(from_states.shape[1:], dtype=np.float32)
    for t in reversed(order):
        state, own, keep, reset, new = steps[t]
        total = carried + from_states[t]
        inner = np.where(there[t], total, 0)
        d_new = inner * (1 - keep) * (1 - new * new)
        d_keep = inner * (state - new) * keep * (1 - keep)
        d_reset = d_new * own[:, 2 * SIZE:] * reset * (1 - reset)
        gates[t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
        d_own = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
        for_u += state.T @ d_own
        carried = (total - inner) + inner * keep + d_own @ u.T
    return gates, for_u


def gradient(p: dict, kept: tuple, error: np.ndarray) -> tuple[dict, np.ndarray, np.ndarray]:
    """Gradients of parameters and of both directions' input gates, from those of the logits."""
    states, heed, pooled, there, left_steps, right_steps = kept
    d_pooled = error[:, None] * p["out"]
    d_heed = np.einsum("bk,tbk->tb", d_pooled, states)
    d_heed = heed * (d_heed - (heed * d_heed).sum(axis=0))
    d_states = heed[:, :, None] * d_pooled + d_heed[:, :, None] * p["heed"]
    left, for_left = _layer_gradient(p["uf"], left_steps, there, range(WINDOW), d_states[:, :, :SIZE])
    right, for_right = _layer_gradient(p["ub"], right_steps, there, range(WINDOW - 1, -1, -1),
                                       d_states[:, :, SIZE:])
    return {"out": pooled.T @ error, "bias": np.array([error.sum()]), "uf": for_left, "ub": for_right,
            "heed": np.einsum("tb,tbk->k", d_heed, states)}, left, right


def _first_model(words: Words, labels: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """Random weights, and word vectors that start from how the labels of their texts differ."""
    text = words.texts()
    pairs = np.unique(np.stack([words.codes, text.astype(np.uint64)], axis=1), axis=0)
    codes, of = np.unique(pairs[:, 0], return_inverse=True)
    toxic = np.bincount(of, labels[pairs[:, 1].astype(np.int64)], len(codes))
    total = np.bincount(of, minlength=len(codes))
    rate = labels.mean()
    odds = np.log((toxic + 2 * rate) / (total - toxic + 2 * (1 - rate)) * (1 - rate) / rate)
    common = np.flatnonzero(total >= 3)
    # Where two words share a slot, the one seen in more texts stays.
    common = common[np.argsort(total[common], kind="stable")]

    def weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.3).astype(np.float32)

    word = weights(len(common) + 1, SIZE) * np.float32(0.1)
    word[1:, 0] = odds[common]
    word[0] = 0
    p = {"word": word, "trigram": weights(TRIGRAMS, SIZE), "heed": weights(2 * SIZE),
         "out": weights(2 * SIZE), "bias": np.array([-2.0], dtype=np.float32)}
    for d in "fb":
        p |= {"w" + d: weights(2 * SIZE, 3 * SIZE), "u" + d: weights(SIZE, 3 * SIZE),
              "b" + d: np.zeros(3 * SIZE, dtype=np.float32)}
    model = ToxicityModel(p)
    slot = (codes[common] & np.uint64(SLOTS - 1)).astype(np.int64)
    model.keys[slot], model.rows[slot] = codes[common], np.arange(1, len(common) + 1)
    return model


def fit_toxicity(texts: list[str], labels: list[int], rounds: int = 5, updates: int = 40,
                 noise: float = 1.0, tune: float = 0.1, seed: int = 5) -> ToxicityModel:
    """Train on texts and their 0/1 labels; without both labels every text scores low."""
    rng = np.random.default_rng(seed)
    y = np.array(labels, dtype=np.float64)
    column = pa.array(texts, pa.string())
    words = words_of(column, SEPARATORS, lower=True)
    if len(set(labels)) < 2 or not len(words.codes):
        return _first_model(words_of(pa.array(["a"])), np.array([0.5]), rng)
    model = _first_model(words, y, rng)
    p, rate = model.p, 0.01
    rows, buckets = model.known(words.codes), trigram_buckets(column)
    text, start, length = window_starts(words, STEP)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    t = 0
    # The first choice of windows goes by the strongest single word.
    odds = np.concatenate([p["word"][rows, 0], np.zeros(WINDOW, np.float32)])
    found = np.max([np.where(k < length, odds[start + k], -9) for k in range(WINDOW)], axis=0)
    for turn in range(rounds):
        order = np.lexsort([-found, text])
        top = order[np.unique(text[order], return_index=True)[1]]
        batches = max(1, len(top) // 100)
        for _ in range(-(-updates // batches)):
            for chosen in np.array_split(rng.permutation(top), batches):
                t += 1
                places = np.minimum(start[chosen] + np.arange(WINDOW)[:, None], len(rows) - 1)
                flat = places.ravel()
                size = words.ends[flat] - words.starts[flat]
                of = np.repeat(np.arange(len(flat)), size)
                at = buckets[np.arange(len(of)) - np.repeat(np.cumsum(size) - size - words.starts[flat], size)]
                share = (1 / size)[of][:, None].astype(np.float32)
                x = np.concatenate([p["word"][rows[flat]], np.add.reduceat(
                    p["trigram"][at] * share, np.cumsum(size) - size)], axis=1)
                # Noise keeps the network from learning texts by heart.
                x += np.float32(noise) * rng.standard_normal(x.shape, dtype=np.float32)
                shape = (*places.shape, 3 * SIZE)
                logits, kept = forward(p, (x @ p["wf"] + p["bf"]).reshape(shape),
                                       (x @ p["wb"] + p["bb"]).reshape(shape), length[chosen])
                error = ((_sigmoid(logits) - y[text[chosen]]) / len(chosen)).astype(np.float32)
                slopes, *gates = gradient(p, kept, error)
                into = np.zeros_like(x)
                for d, gate in zip("fb", gates):
                    gate = gate.reshape(-1, 3 * SIZE)
                    slopes |= {"w" + d: x.T @ gate, "b" + d: gate.sum(axis=0)}
                    into += gate @ p["w" + d].T
                slopes |= {"word": np.zeros_like(p["word"]), "trigram": np.zeros_like(p["trigram"])}
                np.add.at(slopes["word"], rows[flat], into[:, :SIZE])
                np.add.at(slopes["trigram"], at, into[of, SIZE:] * share)
                slopes["word"][0] = 0
                for k, slope in slopes.items():
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.01 * (slope * slope - square[k])
                    slow = tune if k in ("word", "trigram") else 1
                    p[k] -= (rate * slow * (mean[k] / (1 - 0.9 ** t))
                             / (np.sqrt(square[k] / (1 - 0.99 ** t)) + 1e-6)).astype(np.float32)
        if turn + 1 < rounds:
            found = np.concatenate([
                model.window_logits(model.inputs(part, own), *window_starts(own, STEP)[1:])
                for part, own in split_words(column)])
    return model


def train_toxicity(documents: DataFrame, labels: DataFrame, where: Column | None = None,
                   rows: int = 1000, max_chars: int = 20_000) -> ToxicityModel:
    """Fit on at most ``rows`` documents of each label, up to ``max_chars`` characters long.

    ``where`` limits the labels that may be learned from.
    """
    return fit_toxicity(*labelled_sample(documents, labels, "toxic", rows, max_chars, where))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, 0 to 1, to the rows of ``documents``; only ``text`` is looked at.

    All windows of every whole text are scored.  Null and empty texts get the
    score of a text without words, which is low.  Equal texts score alike; other
    columns stay as they are, and an empty table stays empty.
    """
    schema = T.StructType([*documents.schema.fields, T.StructField("toxicity", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch, "text", PART):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(model.scores(part.column("text")))], names=schema.names)

    return documents.mapInArrow(score, schema)
