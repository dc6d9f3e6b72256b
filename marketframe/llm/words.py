"""Words, lines and n-grams of many texts at once, as 64-bit codes in numpy arrays.

A text's words are its maximal runs of bytes outside a set of one-byte
separators.  Each gets a 64-bit code, equal for equal words, so operators can
compare, group and count words without making Python strings.  Texts are read
straight from Arrow buffers in chunks, so memory stays a small multiple of the
number of words, whatever the length of one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
CHUNK = 1 << 20

# An odd multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 2 * CHUNK), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def byte_set(members: bytes) -> np.ndarray:
    """Lookup table that is true for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


def lower_table() -> np.ndarray:
    """Byte table that lower-cases A-Z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column as one byte array, and each text's borders in it."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, borders, data = column.buffers()
    offsets = np.frombuffer(borders, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    flat = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    return flat, offsets - offsets[0]


def parts_of(batch: pa.RecordBatch, column: str, limit: int = 2 * CHUNK) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, one row at least."""
    _, offsets = flat_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        stop = min(max(stop, at + 1), batch.num_rows)
        yield batch.slice(at, stop - at)
        at = stop


def light_parts(batch: pa.RecordBatch, limit: int = 2 * CHUNK) -> Iterator[pa.RecordBatch]:
    """Halve a batch until every part has at most ``limit`` bytes or one row."""
    if batch.num_rows < 2 or batch.nbytes <= limit:
        yield batch
        return
    half = batch.num_rows // 2
    yield from light_parts(batch.slice(0, half), limit)
    yield from light_parts(batch.slice(half), limit)


class Words(NamedTuple):
    """Codes of all words in order, the byte spans they cover, and each text's first word."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def _chunk_end(data: np.ndarray, separator: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """First place from ``at + CHUNK`` on that is no inner byte of a word."""
    stop = at + CHUNK
    if stop >= len(data):
        return len(data)
    border = int(offsets[np.searchsorted(offsets, stop)])
    look = 256
    while stop < border:
        found = separator[data[stop:min(stop + look, border)]]
        if found.any():
            return stop + int(found.argmax())
        stop, look = min(stop + look, border), 2 * look
    return border


def words_of(column: pa.Array, separators: bytes = WHITE_SPACE,
             lower: bool = False) -> Words:
    """Split every text of ``column`` at ``separators``; null texts have no words."""
    data, offsets = flat_bytes(column)
    separator, fold = byte_set(separators), lower_table()
    codes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        stop = _chunk_end(data, separator, offsets, at)
        piece = data[at:stop]
        inside = ~separator[piece]
        before, after = np.empty_like(inside), np.empty_like(inside)
        before[0] = after[-1] = False
        before[1:], after[:-1] = inside[:-1], inside[1:]
        low, high = np.searchsorted(offsets, (at, stop))
        borders = offsets[low:high] - at
        before[borders] = False
        after[borders[borders > 0] - 1] = False
        first = np.flatnonzero(inside & ~before)
        last = np.flatnonzero(inside & ~after) + 1
        if lower:
            piece = fold[piece]
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(piece)),
                  out=sums[1:])
        codes.append(mixed((sums[last] - sums[first]) * _powers_of(_INVERSE, len(piece))[first]))
        starts.append(first + at)
        ends.append(last + at)
        at = stop
    codes = np.concatenate(codes) if codes else np.zeros(0, dtype=np.uint64)
    starts = np.concatenate(starts) if starts else np.zeros(0, dtype=np.int64)
    ends = np.concatenate(ends) if ends else np.zeros(0, dtype=np.int64)
    return Words(codes, starts, ends, np.searchsorted(starts, offsets))


def span_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit codes of spans of ``data``, equal for equal bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data))[starts])


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit codes over all their bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * _MIX
    codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(_BASE)
    return codes ^ (codes >> np.uint64(32))


def ngrams(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes of all runs of ``n`` neighbouring codes (texts' borders are not heeded)."""
    count = max(len(codes) - n + 1, 0)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + codes[k:k + count]
    return mixed(out)


def whole(words: Words, n: int) -> np.ndarray:
    """For each run of ``n`` words, whether it lies in one text."""
    count = max(len(words.codes) - n + 1, 0)
    last = np.repeat(words.first[1:], words.counts())[:count]
    return np.arange(count) + n <= last


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of true flags between each pair of neighbouring borders."""
    return np.array([np.count_nonzero(flags[a:b]) for a, b in zip(offsets[:-1], offsets[1:])],
                    dtype=np.int64)
