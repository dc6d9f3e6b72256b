"""Encode and decode texts with a byte-pair tokenizer, split at forced boundaries.

Texts are cut wherever no vocabulary token holds the two bytes on both sides of
the cut.  The fragments are encoded on their own and their ids concatenated,
which gives the ids of the whole text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .byte_pairs import byte_pairs, load_tokenizer
from .words import parts_of


@lru_cache(maxsize=2)
def token_names(path: str) -> dict[int, str]:
    """Token of every id of a tokenizer file."""
    tokenizer = load_tokenizer(path)
    if tokenizer.decoder is not None:
        raise ValueError("a tokenizer with a decoder of its own can't be decoded token by token")
    return {i: t for t, i in tokenizer.get_vocab().items()}


def digests(texts: list[str]) -> pa.Array:
    return pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string())


def encode_texts(documents: DataFrame, tokenizer: str, full: bool = True) -> DataFrame:
    """Encode and decode every whole text of ``documents`` (doc_id, text).

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space) and decoded_sha256; with ``full`` also ids (array) and decoded.  The
    ids are those that the tokenizer gives the whole text without adding
    special tokens.  Null and empty texts have no ids and decode to the empty
    text.  Repeated rows give repeated results; an empty table gives an empty one.
    """
    fields = [T.StructField("doc_id", documents.schema["doc_id"].dataType),
              T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]
    if full:
        fields += [T.StructField("ids", T.ArrayType(T.IntegerType())),
                   T.StructField("decoded", T.StringType())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, names = byte_pairs(tokenizer), token_names(tokenizer)
        for batch in batches:
            for part in parts_of(batch, "text", 1 << 20):
                ids, ends = own.encode(part.column("text"))
                texts = [ids[a:b].tolist() for a, b in zip([0, *ends[:-1]], ends)]
                # Without a decoder, the tokenizer decodes ids to their tokens joined by spaces.
                decoded = [" ".join([names[i] for i in text]) for text in texts]
                columns = [part.column("doc_id"), pa.array(np.diff(ends, prepend=0), pa.int64()),
                           digests([" ".join(map(str, text)) for text in texts]), digests(decoded)]
                if full:
                    columns += [pa.array(texts, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return documents.select("doc_id", "text").mapInArrow(encode, T.StructType(fields))
