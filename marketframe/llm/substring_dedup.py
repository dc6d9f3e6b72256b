"""Remove passages that an earlier document already holds, with an FM-index per shard.

A window is a run of ``length`` words.  Which documents share a window is found
by full-text search: each shard indexes its part of the corpus as a compressed
FM-index over word codes and streams the texts through it.  Backward search gives
their matching statistics: how many words up to a place an earlier document has in
a row.  Stretches where this reaches the length of a window are reported.

Searching every text in every shard would grow with the square of the corpus.
So windows are dealt to shards by content, and equal windows always meet: the
smallest hash of a few neighbouring words in a window is its anchor, and
windows go where their anchor does.  Only anchors that occur in two documents
matter, which leaves out most of the text before anything is indexed.  An anchor that
very many texts share is split further, by the windows themselves.  Within a
block of documents, equal stretches are sent once; the later ones repeat the first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .words import Words, mixed, ngrams, whole, words_of

#: Words in an anchor.
ANCHOR = 5
#: Windows with an anchor that counts more than this are dealt one by one.
COMMON = 100
#: Blocks of documents and shards: so many for each shuffle partition, and more where a block
#: would hold more bytes of text than this.
SPREAD, BLOCK_BYTES = 2, 16 << 20
#: Words that one backward search looks at; longer stretches are searched in overlapping parts.
REACH = 64
NO_ID = (1 << 63) - 1


class WaveletTree:
    """Rank over a sequence of small numbers, one bit vector for each of their bits.

    The bits of all numbers are stored from the highest down; after each, the
    sequence is reordered by that bit.  A vector is packed into 64-bit words
    with a running count for each, so it takes little over a bit per number.
    """

    def __init__(self, values: np.ndarray, top: int):
        self.levels, self.length = [], len(values)
        for shift in range(max(int(top).bit_length(), 1) - 1, -1, -1):
            bit = (values >> shift) & 1 == 1
            packed = np.zeros((len(values) >> 6) + 1, dtype=np.uint64)
            raw = np.packbits(bit, bitorder="little")
            packed.view(np.uint8)[:len(raw)] = raw
            counts = np.bitwise_count(packed).astype(np.int64)
            ones = np.cumsum(counts) - counts
            self.levels.append((shift, packed, ones, len(values) - int(counts.sum())))
            values = np.concatenate([values[~bit], values[bit]])
        # Where the run of each value begins after the last reordering.
        self.starts = np.searchsorted(self._keys(values, top), self._keys(np.arange(top + 1), top))

    @staticmethod
    def _keys(values: np.ndarray, top: int) -> np.ndarray:
        """Numbers with their bits in reverse, which is the order of the last level."""
        out = np.zeros_like(values)
        for shift in range(max(int(top).bit_length(), 1)):
            out = out << 1 | (values >> shift) & 1
        return out

    @staticmethod
    def _ones(packed: np.ndarray, ones: np.ndarray, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return ones[word] + np.bitwise_count(packed[word] & below)

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``value`` occurs before place ``at``."""
        for shift, packed, ones, zeros in self.levels:
            before = self._ones(packed, ones, at)
            at = np.where(value & (1 << shift), zeros + before, at - before)
        return at - self.starts[value]

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest number in each run of places from ``low`` to before ``high``."""
        out, ends = np.zeros(len(low), dtype=np.int64), np.stack([low, high])
        for shift, packed, ones, zeros in self.levels:
            before = self._ones(packed, ones, ends)
            without = ends - before
            none = without[0] == without[1]
            out += none.astype(np.int64) << shift
            ends = np.where(none, zeros + before, without)
        return out


class FmIndex:
    """Backward search in a text of word codes, each of which belongs to a document.

    Two wavelet trees hold the index: one over the words before the sorted
    suffixes, one over the suffixes' documents.  Suffixes are sorted by their
    first ``reach`` words, which is as far as a search goes.
    """

    def __init__(self, text: np.ndarray, document: np.ndarray, reach: int):
        codes, numbers = np.unique(text, return_inverse=True)
        rank, have, n = numbers.astype(np.int64), 1, len(text)
        order = np.argsort(rank)
        while have < reach:
            # From ranks by ``have`` words to ranks by up to twice as many.
            step = min(have, reach - have)
            after = np.zeros(n, dtype=np.int64)
            after[:n - step] = rank[step:] + 1
            both = rank * (n + 1) + after
            order = np.argsort(both)
            rank[order] = np.cumsum(np.diff(both[order], prepend=both[order[0]]) != 0)
            have += step
        self.numbers = numbers.astype(np.int32)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(numbers, minlength=len(codes)))])
        self.words = WaveletTree(numbers[order - 1], len(codes))
        names, owner = np.unique(document, return_inverse=True)
        self.owner = owner.astype(np.int32)
        self.documents = WaveletTree(owner[order], len(names))
        self.earliest = np.minimum.reduceat(owner[order], self.before[:-1])

    def matching(self, ends: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words up to each place in ``ends`` a document before its own has in a row.

        The search looks at ``most`` words, at least 1 and at most as many as suffixes are sorted by.
        """
        out = np.zeros(len(ends), dtype=np.int64)
        value, own = self.numbers[ends], self.owner[ends]
        at = np.flatnonzero(self.earliest[value] < own)
        found = np.stack([self.before[value[at]], self.before[value[at] + 1]])
        back = 1
        while len(at):
            out[at] = back
            more = most[at] > back
            if not more.all():
                at, found = at[more], found[:, more]
            value = self.numbers[ends[at] - back]
            size = found[1] - found[0]
            found = self.before[value] + self.words.rank(value, found)
            # While no match is lost, the documents that have one stay the same.
            fewer = np.flatnonzero(found[1] - found[0] < size)
            if len(fewer):
                alone = found[1, fewer] - found[0, fewer] < 2
                lost, rest = fewer[alone], fewer[~alone]
                lost = np.append(lost, rest[self.documents.least(*found[:, rest]) >= own[at[rest]]])
                keep = np.ones(len(at), dtype=bool)
                keep[lost] = False
                at, found = at[keep], found[:, keep]
            back += 1
        return out

    def repeated(self, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Stretches of places up to which a document before their own has ``length`` words in a row.

        Looked for between each ``first`` and ``last`` place, both included, as the result's are.  A
        search that reaches far back settles all places on its way, and one that
        ends early settles all places whose words include what it didn't find.
        """
        found = [(first[:0], first[:0])]
        from_last = np.ones(len(first), dtype=bool)
        while len(first):
            ends = np.where(from_last, last, first)
            words = self.matching(ends, np.where(from_last, last - first, 0) + length)
            hit = words >= length
            far, near = from_last & hit, ~from_last & hit
            found += [(ends[hit] - words[hit] + length, ends[hit])]
            last = np.where(far, last - words + length - 1, np.where(from_last, last - 1, last))
            first = np.where(from_last, first, np.where(hit, first + 1, first - words + length))
            # A stretch that begins with a hit but doesn't end in one is halved.
            middle = (first + last) // 2
            first, last, from_last = (
                np.concatenate([first, middle[near] + 1]),
                np.concatenate([np.where(near, middle, last), last[near]]),
                np.concatenate([near, near[near]]))
            left = first <= last
            first, last, from_last = first[left], last[left], from_last[left]
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def anchors_of(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and anchor of every window that lies in one text."""
    starts = np.flatnonzero(whole(words, length))
    hashes, size, least = ngrams(words.codes, ANCHOR), 1, None
    # The least hash over length - ANCHOR + 1 neighbours, by doubling.
    wanted, least = length - ANCHOR + 1, hashes
    while size < wanted:
        step = min(size, wanted - size)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        size += step
    return starts, least[starts]


def _sorted_block(table: pa.Table) -> pa.Table:
    """A block's documents in an order that every pass repeats."""
    return table.sort_by([("_key", "ascending"), ("text", "ascending")])


def _split(codes: np.ndarray, shards: int) -> list[tuple[int, np.ndarray]]:
    """Places of ``codes`` by shard."""
    shard = (codes % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    edges = np.flatnonzero(np.diff(shard[order], prepend=-1))
    return [(int(shard[x[0]]), x) for x in np.split(order, edges[1:]) if len(x)]


def _bytes(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([np.ascontiguousarray(a).tobytes() for a in arrays], pa.binary())


def _numbers(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=kind) for x in column.to_pylist()]


ANCHORS = "_shard int, _block int, codes binary"
SHARED = "_block int, codes binary, common binary"
STRETCHES = "_shard int, _block int, codes binary, sizes binary, keys binary, places binary, known binary"
MATCHES = "_block int, places binary, sizes binary"


def _send_anchors(length: int, shards: int) -> Callable[[pa.Table], pa.Table]:
    def send(table: pa.Table) -> pa.Table:
        block = table.column("_block")[0].as_py()
        words = words_of(_sorted_block(table).column("text").combine_chunks())
        starts, anchors = anchors_of(words, length)
        # An anchor counts once for each document, but twice at most in a block.
        text = words.texts()[starts]
        order = np.lexsort([text, anchors])
        anchors, text = anchors[order], text[order]
        once = np.diff(text, prepend=-1) != 0
        once[1:] |= anchors[1:] != anchors[:-1]
        anchors = anchors[once]
        anchors = anchors[np.concatenate([[True, True], anchors[2:] != anchors[:-2]])[:len(anchors)]]
        sent = _split(anchors, shards)
        return pa.table({"_shard": pa.array([s for s, _ in sent], pa.int32()),
                         "_block": pa.array([block] * len(sent), pa.int32()),
                         "codes": _bytes([anchors[x] for _, x in sent])})
    return send


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Tell each block which of its anchors occur in two documents, and which in many."""
    codes = _numbers(table.column("codes"), np.uint64)
    _, back, counts = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    counts = np.split(counts[back], np.cumsum([len(c) for c in codes])[:-1])
    return pa.table({
        "_block": table.column("_block"),
        "codes": _bytes([np.unique(c[(n > 1) & (n <= COMMON)]) for c, n in zip(codes, counts)]),
        "common": _bytes([np.unique(c[n > COMMON]) for c, n in zip(codes, counts)])})


def _send_stretches(length: int, shards: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    schema = pa.schema([("_shard", pa.int32()), ("_block", pa.int32()),
                        *[(c, pa.binary()) for c in ("codes", "sizes", "keys", "places", "known")]])

    def send(texts: pa.Table, found: pa.Table) -> pa.Table:
        if not texts.num_rows or not found.num_rows:
            return schema.empty_table()
        block, texts = texts.column("_block")[0].as_py(), _sorted_block(texts)
        words = words_of(texts.column("text").combine_chunks())
        starts, anchors = anchors_of(words, length)
        common = np.isin(anchors, np.concatenate(_numbers(found.column("common"), np.uint64)))
        wanted = common | np.isin(anchors, np.concatenate(_numbers(found.column("codes"), np.uint64)))
        if not wanted.any():
            return schema.empty_table()
        starts, windows = starts[wanted], ngrams(words.codes, length)[starts[wanted]]
        route = np.where(common[wanted], windows, anchors[wanted])
        text = words.texts()[starts]
        # Neighbouring windows that go the same way make one stretch.
        new = np.concatenate([[True], (np.diff(starts) != 1) | (route[1:] != route[:-1])
                              | (text[1:] != text[:-1])])
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(starts))) + length - 1
        places, route = starts[first], route[first]
        keys = texts.column("_key").to_numpy()[text[first]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(windows))])
        same = sums[first + sizes - length + 1] - sums[first] + mixed(windows[first] + sizes.astype(np.uint64))
        # Equal stretches of later documents in the block are known to repeat; only
        # those of the earliest document go through the index.
        order = np.lexsort([keys, same])
        head = np.concatenate([[True], np.diff(same[order]) != 0])
        lead = np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))
        known = np.empty(len(order), dtype=bool)
        known[order] = keys[order] > keys[order][lead]
        out = {c: [] for c in schema.names}
        for shard, x in _split(route, shards):
            own, later = x[~known[x]], x[known[x]]
            at = np.cumsum(sizes[own]) - sizes[own]
            span = np.arange(sizes[own].sum()) + np.repeat(places[own] - at, sizes[own])
            for name, value in zip(schema.names, (
                    shard, block, words.codes[span], sizes[own], keys[own], places[own],
                    np.stack([places[later], sizes[later]]))):
                out[name].append(value if name[0] == "_" else value.tobytes())
        return pa.table(out, schema=schema)
    return send


def _search_shard(length: int) -> Callable[[pa.Table], pa.Table]:
    reach = max(REACH, 2 * length)
    part = reach - length + 1

    def search(table: pa.Table) -> pa.Table:
        column = {c: _numbers(table.column(c), np.int64) for c in ("sizes", "keys", "places", "known")}
        sizes, keys, places = (np.concatenate(column[c]) for c in ("sizes", "keys", "places"))
        block = np.repeat(np.arange(table.num_rows), [len(x) for x in column["sizes"]])
        stretch = at = size = sizes[:0]
        if len(sizes) > 1:
            # One word that no text has stands after each stretch.
            begin = np.cumsum(sizes + 1) - sizes - 1
            text = np.zeros(sizes.sum() + len(sizes), dtype=np.uint64)
            inside = np.ones(len(text), dtype=bool)
            inside[begin + sizes] = False
            text[inside] = np.concatenate(_numbers(table.column("codes"), np.uint64))
            index = FmIndex(text, np.repeat(keys, sizes + 1), reach)
            parts = -(-(sizes - length + 1) // part)
            number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            first = np.repeat(begin + length - 1, parts) + part * number
            last = np.minimum(first + part, np.repeat(begin + sizes, parts)) - 1
            first, last = index.repeated(first, last, length)
            stretch = np.searchsorted(begin, last, side="right") - 1
            at, size = places[stretch] + first - begin[stretch] - length + 1, last - first + length
        order = np.argsort(block[stretch], kind="stable")
        edges = np.searchsorted(block[stretch][order], np.arange(1, table.num_rows))
        later = [known.reshape(2, -1) for known in column["known"]]
        return pa.table({
            "_block": table.column("_block"),
            "places": _bytes([np.concatenate([x, y[0]]) for x, y in zip(np.split(at[order], edges), later)]),
            "sizes": _bytes([np.concatenate([x, y[1]]) for x, y in zip(np.split(size[order], edges), later)])})
    return search


def _remove(schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def remove(texts: pa.Table, matches: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return schema.empty_table()
        texts = _sorted_block(texts)
        split = [t.encode().split() for t in texts.column("text").to_pylist()]
        first = np.concatenate([[0], np.cumsum([len(w) for w in split])])
        steps = np.zeros(first[-1] + 1, dtype=np.int64)
        if matches.num_rows:
            places, sizes = (np.concatenate(_numbers(matches.column(c), np.int64)) for c in ("places", "sizes"))
            np.add.at(steps, places, 1)
            np.add.at(steps, places + sizes, -1)
        kept = np.cumsum(steps)[:-1] == 0
        left = [b" ".join(compress(w, kept[a:b].tolist()) if not kept[a:b].all() else w)
                for w, a, b in zip(split, first[:-1], first[1:])]
        columns = {"doc_id": texts.column("doc_id"), "n_words": np.diff(first),
                   "n_removed": [int(b - a - np.count_nonzero(kept[a:b])) for a, b in zip(first[:-1], first[1:])],
                   "kept_sha256": [hashlib.sha256(t).hexdigest() for t in left], "kept_text": left}
        return pa.table({f.name: columns[f.name] if f.name == "doc_id" else pa.array(columns[f.name]).cast(f.type)
                         for f in schema})
    return remove


def remove_repeated_passages(documents: DataFrame, length: int = 13, full: bool = True) -> DataFrame:
    """Remove each word that lies in a run of ``length`` words which an earlier document has too.

    ``documents`` has doc_id and text.  A run counts if its sequence of words
    also starts in a document with a smaller doc_id; runs are judged on the
    input, not on what is left.  Returns doc_id, n_words, n_removed,
    kept_sha256 and, with ``full``, kept_text: the words left, joined by one space.  Null
    and empty texts have no words.  A null doc_id comes after all others, and
    rows with equal doc_id don't count as earlier than each other.  Shorter texts
    lose nothing; an empty table gives an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(SPREAD * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 -(-size // BLOCK_BYTES))
    rows = documents.select(
        F.pmod(F.xxhash64("doc_id", text), F.lit(shards)).cast("int").alias("_block"), "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_key"), text.alias("text"))
    anchors = rows.groupBy("_block").applyInArrow(_send_anchors(length, shards), ANCHORS)
    shared = anchors.groupBy("_shard").applyInArrow(_shared_anchors, SHARED)
    stretches = rows.groupBy("_block").cogroup(shared.groupBy("_block")).applyInArrow(
        _send_stretches(length, shards), STRETCHES)
    matches = stretches.groupBy("_shard").applyInArrow(_search_shard(length), MATCHES)
    schema = T.StructType([documents.schema["doc_id"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_sha256", T.StringType()),
                           *[T.StructField("kept_text", T.StringType())] * full])
    return rows.groupBy("_block").cogroup(matches.groupBy("_block")).applyInArrow(
        _remove(to_arrow_schema(schema)), schema)
