"""Count tokens without encoding: pieces of texts are merged side by side and what is left of them is counted."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .byte_pairs import byte_pairs
from .words import parts_of

COUNTS = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Size in UTF-8 bytes and number of tokens of every whole text of ``documents``.

    Returns doc_id, n_bytes and n_tokens, one row for each row of ``documents``,
    repeated ones included; other columns are ignored.  Tokens are those that the
    tokenizer gives the text without adding any; a special token's string inside
    a text counts as that token.  Null and empty texts have 0 of both, and an
    empty table gives an empty one.
    """
    schema = T.StructType([documents.schema["doc_id"], *COUNTS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_pairs(tokenizer)
        for batch in batches:
            for part in parts_of(batch, "text", 1 << 20):
                n_bytes, n_tokens = own.counts(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                    names=schema.names)

    return documents.select("doc_id", "text").mapInArrow(count, schema)
