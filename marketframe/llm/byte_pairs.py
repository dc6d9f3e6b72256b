"""Encode texts with a byte-level tokenizer by merging all their pieces at the same time.

Texts are cut into pieces as the tokenizer's split pattern cuts them.  The bytes
of all distinct pieces lie end to end in one ragged array of symbols.  In each
step every piece joins its pair of lowest rank, wherever that occurs in it; pieces
without a pair to join are done.  No strings are built, and the ids are those that
the tokenizer library gives.

A pair of neighbouring bytes that occurs inside no vocabulary token can't be
joined over.  So a cut between the two is certain, and the fragments on both sides
are encoded on their own.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from .words import flat_bytes, mixed, span_codes

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Rank of a pair that is never joined.
NEVER = np.iinfo(np.int32).max
#: What the split pattern takes together with an apostrophe before it.
SHORT_ENDINGS = ("s", "t", "m", "d")
LONG_ENDINGS = ("re", "ve", "ll")
#: Settings of the two kinds of tokenizers: one keeps all bytes, with spaces at the start of
#: pieces; the other lower-cases words, drops white space and marks the ends of words.
SPACED = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
WORDS = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True}, {**SPACED, "use_regex": False}]}
WORD_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer stored in the file ``path``, without truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_values() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def joined_pairs(vocabulary: list[str], special: list[str], word_end: str) -> np.ndarray:
    """256 x 256 table: true where two bytes are neighbours inside some token."""
    value, pairs = byte_values(), np.zeros((256, 256), dtype=bool)
    tokens = [[value[c] for c in t.removesuffix(word_end)] for t in vocabulary if t not in special]
    for token in [*tokens, *[list(t.encode()) for t in special]]:
        pairs[token[:-1], token[1:]] = True
    return pairs


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point, as the tokenizer library's own patterns see it.

    From U+40000 on, Unicode has neither letters nor numbers nor spaces.
    """
    points = np.arange(0x40000, dtype="<u4")
    points = points[(points < 0xD800) | (points > 0xDFFF)]
    every = points.tobytes().decode("utf-32-le")
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for _, (first, end) in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(every):
            table[points[first:end]] = kind
    return table


def piece_starts(points: np.ndarray, borders: np.ndarray, spaced: bool) -> np.ndarray:
    """Whether a piece starts at each code point; ``borders`` are the places where texts start.

    Runs of one class make a piece.  If ``spaced``, a single space belongs to the run
    after it, and of longer white space before a run the last character stands
    apart.  Otherwise every number stands alone.
    """
    kind = character_classes()[points]
    start = np.ones(len(points) + 3, dtype=bool)
    start[1:len(points)] = kind[1:] != kind[:-1]
    fresh = np.zeros(len(points) + 3, dtype=bool)
    fresh[borders] = True
    fresh[len(points):] = True
    start |= fresh
    if spaced:
        before_run = np.flatnonzero((kind == SPACE) & start[1:len(points) + 1] & ~fresh[1:len(points) + 1])
        start[before_run] = True
        start[before_run[points[before_run] == 32] + 1] = False
    else:
        start[:len(points)] |= kind == NUMBER

    marks = np.flatnonzero((points == 39) & start[:len(points)] & ~fresh[1:len(points) + 1])
    text = np.concatenate([points, np.zeros(2, points.dtype)])
    short = marks[np.isin(text[marks + 1], [ord(e) for e in SHORT_ENDINGS])]
    start[short + 1], start[short + 2] = False, True
    pair = text[marks + 1].astype(np.int64) << 32 | text[marks + 2]
    long = marks[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in LONG_ENDINGS]) & ~fresh[marks + 2]]
    start[long + 1], start[long + 2], start[long + 3] = False, False, True
    return start[:len(points)]


class Pieces(NamedTuple):
    """Texts cut into pieces."""

    which: np.ndarray    # number of each piece in the list of distinct ones
    symbols: np.ndarray  # bytes of the distinct pieces, end to end, as symbols
    sizes: np.ndarray    # bytes in each distinct piece
    special: np.ndarray  # first piece, end and id of each special token
    first: np.ndarray    # number of each text's first piece, and of all pieces
    n_bytes: np.ndarray  # bytes of each text


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start``, ``start`` + 1, ... for each start, as many as its size says."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class BytePairs:
    """Encodes texts as the byte-level tokenizer in the file ``path`` does."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        parts = json.loads(self.tokenizer.to_str())
        model, added = parts["model"], parts["added_tokens"]
        self.spaced = parts["pre_tokenizer"] == SPACED
        if ((parts["pre_tokenizer"], parts["normalizer"]) not in ((SPACED, None), (WORDS, WORD_NORMALIZER))
                or model["type"] != "BPE" or model["ignore_merges"] or model["dropout"]
                or any(a["single_word"] or a["lstrip"] or a["rstrip"] or a["normalized"] for a in added)):
            raise ValueError(f"{path} holds a tokenizer of another kind")
        vocabulary, value, end = model["vocab"], byte_values(), model["end_of_word_suffix"] or ""
        self.special_ids = {a["content"].encode(): a["id"] for a in added}
        longest = sorted(self.special_ids, key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, longest))) if longest else None
        self.joined = joined_pairs([t for t in vocabulary if t.encode() not in self.special_ids], [], end)
        # Symbols of a byte inside a word and at its end.
        self.symbol = np.zeros((2, 256), dtype=np.int64)
        for character, byte in value.items():
            self.symbol[:, byte] = vocabulary[character], vocabulary[character + end]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = max(vocabulary.values()) + 1
        left, right, self.made = (np.array([vocabulary[x] for x in column]) for column in
                                  ([a for a, _ in merges], [b for _, b in merges], ["".join(m) for m in merges]))
        # Joining all occurrences at once is right if no pair outranks the making of its parts.
        rank = np.full(self.size, -1)
        rank[self.made] = np.arange(len(merges))
        if len(set(self.made)) < len(merges) or (np.maximum(rank[left], rank[right]) >= np.arange(len(merges))).any():
            raise ValueError(f"{path}: a token is made in two ways or used before it is made")
        keys = left * self.size + right
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, NEVER).astype(np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols."""
        key = left * self.size + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def merged(self, symbols: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Join the pairs of sequences that lie end to end in ``symbols``, none of them empty.

        Yields groups of finished sequences: their numbers, their sizes and their symbols end to end.
        """
        live = np.arange(len(sizes))
        rank = self.rank(symbols, np.append(symbols[1:], 0))
        rank[np.cumsum(sizes) - 1] = NEVER
        while len(live):
            lowest = np.minimum.reduceat(rank, np.cumsum(sizes) - sizes)
            going = lowest < NEVER
            if not going.all():
                inside = np.repeat(going, sizes)
                yield live[~going], sizes[~going], symbols[~inside]
                symbols, rank = symbols[inside], rank[inside]
                live, sizes, lowest = live[going], sizes[going], lowest[going]
                if not len(live):
                    break
            of = np.repeat(np.arange(len(live)), sizes)
            hit = np.flatnonzero(rank == lowest[of])
            # In a run of one symbol the pairs overlap: every second one is joined.
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, hit, 0))
            hit = hit[(hit - run) % 2 == 0]
            symbols[hit] = self.made[rank[hit]]
            stay = np.ones(len(symbols), dtype=bool)
            stay[hit + 1] = False
            symbols, rank = symbols[stay], rank[stay]
            owner = of[hit]
            sizes = sizes - np.bincount(owner, minlength=len(live))
            ends = np.cumsum(sizes)
            at = hit - np.arange(len(hit))
            before = at[at > (ends - sizes)[owner]] - 1
            last = at == ends[owner] - 1
            rank[at[last]] = NEVER
            touched = np.concatenate([before, at[~last]])
            rank[touched] = self.rank(symbols[touched], symbols[touched + 1])

    def pieces(self, column: pa.Array) -> Pieces:
        """Cut texts into pieces; equal ones are listed once."""
        n_bytes = np.diff(flat_bytes(column)[1])
        data, offsets, special = self._plain(column) if self.spaced else self._lower(column)
        if not len(data):
            none = np.zeros(0, dtype=np.int64)
            return Pieces(none, none, none, special, np.zeros_like(offsets), n_bytes)
        borders = np.unique(np.concatenate([offsets, special[:, :2].ravel()]))
        places = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype="<u4")
        start = np.zeros(len(data), dtype=bool)
        of_text = np.searchsorted(places, borders[borders < len(data)])
        start[places[piece_starts(points, of_text, self.spaced)]] = True
        last = np.append(start[1:], True)
        start[1:] |= ~self.joined[data[:-1], data[1:]]
        first = np.flatnonzero(start)
        sizes = np.diff(first, append=len(data))
        if not self.spaced:
            kept = character_classes()[points[np.searchsorted(places, first, side="right") - 1]] != SPACE
            first, sizes = first[kept], sizes[kept]
        last = last[first + sizes - 1]
        codes = span_codes(data, first, first + sizes)
        _, index, which = np.unique(np.where(last, codes, mixed(codes)), return_index=True, return_inverse=True)
        own = sizes[index]
        ends = np.zeros(own.sum(), dtype=np.int64)
        ends[np.cumsum(own) - 1] = last[index]
        special[:, :2] = np.searchsorted(first, special[:, :2])
        return Pieces(which, self.symbol[ends, data[spread(first[index], own)]], own, special,
                      np.searchsorted(first, offsets), n_bytes)

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and tokens of every text; a null text has none."""
        cut = self.pieces(column)
        counts = np.zeros(len(cut.sizes), dtype=np.int64)
        for which, sizes, _ in self.merged(cut.symbols, cut.sizes):
            counts[which] = sizes
        tokens = counts[cut.which]
        for a, b, _ in cut.special:
            tokens[a:b] = 0
            tokens[a] = 1
        return cut.n_bytes, np.diff(np.concatenate([[0], np.cumsum(tokens)])[cut.first])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's ids end."""
        cut = self.pieces(column)
        groups = [*self.merged(cut.symbols, cut.sizes)]
        starts, counts, at = np.zeros(len(cut.sizes), np.int64), np.zeros(len(cut.sizes), np.int64), 0
        for which, sizes, symbols in groups:
            starts[which], counts[which] = at + np.cumsum(sizes) - sizes, sizes
            at += len(symbols)
        table = np.concatenate([*[symbols for _, _, symbols in groups], cut.special[:, 2]])
        start, count = starts[cut.which], counts[cut.which]
        for k, (a, b, _) in enumerate(cut.special):
            count[a:b] = 0
            start[a], count[a] = at + k, 1
        return table[spread(start, count)], np.concatenate([[0], np.cumsum(count)])[cut.first[1:]]

    def _plain(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all texts, their borders, and start, end and id of every special token's string."""
        data, offsets = flat_bytes(column)
        found, whole = [], data.tobytes()
        if self.special and self.special.search(whole):
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                found += [(*m.span(), self.special_ids[m[0]]) for m in self.special.finditer(whole, a, b)]
        return data, offsets, np.array(found, dtype=np.int64).reshape(-1, 3)

    def _lower(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for texts in normal form and lower case; special tokens stay as they are."""
        done, found, at = [], [], 0
        for text in column.to_pylist():
            raw, out, last = (text or "").encode(), [], 0
            for match in self.special.finditer(raw) if self.special else ():
                out += [self._normal(raw[last:match.start()]), match[0]]
                end = at + sum(map(len, out))
                found.append((end - len(match[0]), end, self.special_ids[match[0]]))
                last = match.end()
            done.append(b"".join([*out, self._normal(raw[last:])]))
            at += len(done[-1])
        offsets = np.concatenate([[0], np.cumsum([len(d) for d in done], dtype=np.int64)])
        return (np.frombuffer(b"".join(done), dtype=np.uint8), offsets,
                np.array(found, dtype=np.int64).reshape(-1, 3))

    def _normal(self, raw: bytes) -> bytes:
        return raw.lower() if raw.isascii() else self.tokenizer.normalizer.normalize_str(raw.decode()).encode()


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The encoder of a tokenizer file, shared by all tasks of a worker process."""
    return BytePairs(path)
