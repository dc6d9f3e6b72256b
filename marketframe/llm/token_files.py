"""Write token ids as one concatenated array with Elias-Fano document borders.

A token file is a table of blocks.  Each block holds the ids of a run of
documents, end to end in the narrowest unsigned type, and where each document
ends.  The ends are a rising sequence, so they are stored in Elias-Fano form:
the low bits of each value packed in a row, the high bits as a bit vector with
one set bit per value.  That takes about two bits more per document than the
least possible, and ``select`` finds any border from a small index of the set
bits, without a table of 64-bit offsets.  The ids of the documents, which rise
too, are kept in the same way.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from ..sources.workspace import Workspace
from .byte_pairs import byte_pairs
from .words import parts_of

#: Every so many bytes of the high bits, the index keeps the number of set bits before them.
STEP = 64
#: Place of the k-th set bit of every byte, 8 where there is none.
_PLACES = np.array([([k for k in range(8) if byte >> k & 1] + [8] * 8)[:8] for byte in range(256)], dtype=np.int64)


class Borders(NamedTuple):
    """A rising sequence in Elias-Fano form."""

    count: int
    low_bits: int
    low: bytes
    high: bytes

    @classmethod
    def of(cls, values: np.ndarray) -> Borders:
        values = np.asarray(values, dtype=np.int64)
        count, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(count, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(bits)) & 1
        high = np.zeros((top >> bits) + count + 1, dtype=np.uint8)
        high[(values >> bits) + np.arange(count)] = 1
        return cls(count, bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes())


class Select:
    """Finds the k-th value of an Elias-Fano sequence from an index of its set bits."""

    def __init__(self, borders: Borders):
        self.borders = borders
        high = np.frombuffer(borders.high, dtype=np.uint8)
        self.high = np.append(high, np.zeros(-len(high) % STEP, dtype=np.uint8)).reshape(-1, STEP)
        self.low = np.frombuffer(borders.low + bytes(8), dtype=np.uint8)
        ones = np.bitwise_count(self.high).sum(axis=1, dtype=np.int64)
        self.index = np.cumsum(ones) - ones

    def __getitem__(self, k: int | np.ndarray) -> int | np.ndarray:
        """The ``k``-th value, from 0, or those of an array of places."""
        k = np.asarray(k, dtype=np.int64)
        if k.size and not 0 <= k.min() <= k.max() < self.borders.count:
            raise IndexError(k)
        # The index finds the run of bytes that holds the bit, counts of its bytes find the byte.
        run = np.searchsorted(self.index, k.ravel(), side="right") - 1
        left, values = k.ravel() - self.index[run], np.empty(k.size, dtype=np.int64)
        for at in range(0, k.size, 1 << 14):
            part = slice(at, at + (1 << 14))
            upto = np.cumsum(np.bitwise_count(self.high[run[part]]), axis=1, dtype=np.int64)
            byte = (upto <= left[part, None]).sum(axis=1)
            before = np.where(byte > 0, np.take_along_axis(upto, np.maximum(byte - 1, 0)[:, None], axis=1)[:, 0], 0)
            place = _PLACES[self.high[run[part], byte], left[part] - before]
            values[part] = (run[part] * STEP + byte) * 8 + place - k.ravel()[part]
        width, bit = self.borders.low_bits, k.ravel() * self.borders.low_bits
        low = np.zeros(k.size, dtype=np.int64)
        for j in range(width):
            low |= (self.low[(bit + j) >> 3].astype(np.int64) >> ((bit + j) & 7) & 1) << j
        values = values << width | low
        return values.reshape(k.shape) if k.ndim else int(values[0])

    def all(self) -> np.ndarray:
        """All values in order."""
        return self[np.arange(self.borders.count)]


#: Borders and document ids are Elias-Fano sequences; ``first_doc`` is the first id, from which the
#: others are counted, and documents without an id come after those ``n_named`` that have one.
_SEQUENCE = pa.struct([("count", pa.int64()), ("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary())])
_BLOCKS = pa.schema([("block", pa.int64()), ("n_ids", pa.int64()), ("n_docs", pa.int64()), ("ends", _SEQUENCE),
                     ("first_doc", pa.int64()), ("n_named", pa.int64()), ("doc_ids", _SEQUENCE),
                     ("id_bytes", pa.int32()), ("ids", pa.binary())])
BLOCKS = from_arrow_schema(_BLOCKS)


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int,
                      workspace: Workspace | None = None, name: str = "tokens") -> DataFrame:
    """Encode (doc_id, text) rows and store them as table ``name`` in order of doc_id.

    ``end_id`` follows each document's ids.  Blocks are numbered in that order;
    null ids come last, repeated ids in order of their text, and a null text
    has the end id alone.  An empty table gives an empty file.  Returns the
    stored blocks.
    """
    work = workspace or Workspace(documents.sparkSession)
    width = 4 if byte_pairs(tokenizer).size > 1 << 16 or end_id >= 1 << 16 else 2
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_pairs(tokenizer)
        for batch in batches:
            for part in parts_of(batch, "text", 1 << 20):
                ids, ends = own.encode(part.column("text"))
                ids = np.insert(ids, ends, end_id).astype(f"<u{width}")
                named = part.column("doc_id").drop_null().to_numpy()
                first = int(named[0]) if len(named) else 0
                yield pa.RecordBatch.from_pylist([{
                    "block": part.column("_place")[0].as_py(), "n_ids": len(ids), "n_docs": len(ends),
                    "ends": Borders.of(ends + np.arange(1, len(ends) + 1))._asdict(), "first_doc": first,
                    "n_named": len(named), "doc_ids": Borders.of(named - first)._asdict(),
                    "id_bytes": width, "ids": ids.tobytes()}], schema=_BLOCKS)

    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("_place", F.monotonically_increasing_id()))
    return work.write(rows.mapInArrow(encode, BLOCKS), name)


def read_token_files(blocks: DataFrame) -> DataFrame:
    """Read stored blocks back: doc_id, start, n_tokens and ids_crc32 of every document.

    ``start`` counts the ids of all documents before it, over all blocks, and
    ``ids_crc32`` is over its ids as little-endian unsigned 32-bit integers.
    """
    # Blocks of one task share the upper bits of their numbers, so totals run within tasks, then over them.
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.select("block", "n_ids", F.shiftright("block", 33).alias("_task"))
    tasks = sizes.groupBy("_task").agg(F.sum("n_ids").alias("n_ids"), F.min("block").alias("block")).select(
        "_task", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("_others"))
    totals = sizes.join(tasks, "_task").select("block", (F.col("_others") + F.coalesce(F.sum("n_ids").over(
        Window.partitionBy("_task").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_before"))
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("block", "doc_id", "_start", "n_tokens", "ids_crc32")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                documents, named = np.arange(x["n_docs"]), np.arange(x["n_named"])
                ends = Select(Borders(**x["ends"]))[documents]
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(x["ids"], dtype=f"<u{x['id_bytes']}").astype("<u4")
                doc_ids = pa.array(Select(Borders(**x["doc_ids"]))[named] + x["first_doc"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), x["block"])),
                    pa.concat_arrays([doc_ids, pa.nulls(len(ends) - len(named), pa.int64())]),
                    pa.array(starts), pa.array(ends - starts),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())],
                    names=schema.names)

    return (blocks.mapInArrow(read, schema).join(totals, "block")
            .select("doc_id", (F.col("_start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32"))
