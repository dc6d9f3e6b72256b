"""Format conversations for chat training, assembled from token ids.

Each role and text is encoded on its own, and reserved ids that no text can
produce are spliced between them: start, role end, turn end.  The loss mask is
the running sum of +1 where an assistant's text begins and -1 where it ends.
For the written form, control strings that occur inside a text are escaped:
``<|`` gets a backslash after its ``<`` (and ``<\\|`` one more), which reading
takes away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from .words import light_parts, parts_of

#: Bytes of text that are encoded at once; the tokenizer's own results take some hundred times as much.
ENCODED_BYTES = 1 << 18
START, ROLE_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Make sure that ``text`` holds no control string; ``unescape`` reverts it."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


@lru_cache(maxsize=2)
def _plain_tokenizer(path: str) -> tuple[Tokenizer, int]:
    """A tokenizer that takes special tokens' strings for plain text, and the first free id."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, max(tokenizer.get_vocab().values()) + 1


FORMATTED = [T.StructField("ids", T.ArrayType(T.IntegerType())),
             T.StructField("loss_mask", T.ArrayType(T.ByteType())),
             T.StructField("formatted", T.StringType())]


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """One row (conv_id, ids, loss_mask, formatted) for each conversation in ``turns``.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn
    (null first), then role and text, so repeated and tied rows all stay, in a
    fixed order.  Null texts and roles count as empty; rows with a null conv_id form
    one conversation.  Texts are encoded row by row, before turns meet.  An
    empty table gives an empty result, and other columns are ignored.
    """
    pieces = T.StructType([*[turns.schema[c] for c in ("conv_id", "turn")],
                           *[T.StructField(c, T.StringType()) for c in ("role", "text")],
                           *[T.StructField(c, T.BinaryType()) for c in ("role_ids", "text_ids")]])
    joined = T.StructType([turns.schema["conv_id"], *FORMATTED])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, _ = _plain_tokenizer(tokenizer)

        def ids_of(texts: list[str]) -> list[bytes]:
            return [np.array(e.ids, dtype="<i4").tobytes() for e in own.encode_batch(texts, add_special_tokens=False)]

        for batch in batches:
            for part in parts_of(batch, "text", ENCODED_BYTES):
                roles, texts = ([escape(t or "") for t in part.column(c).to_pylist()] for c in ("role", "text"))
                distinct = sorted(set(roles))
                role_ids = dict(zip(distinct, ids_of(distinct)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), part.column("turn"), pa.array(roles, pa.string()),
                     pa.array(texts, pa.string()), pa.array([role_ids[r] for r in roles], pa.binary()),
                     pa.array(ids_of(texts), pa.binary())], names=pieces.names)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, start = _plain_tokenizer(tokenizer)
        marks = {k: np.array([start + n], dtype="<i4") for n, k in enumerate((START, ROLE_END, END))}
        for batch in batches:
            for row in range(batch.num_rows):
                segments, edges, written, at = [], [], [], 0
                for turn in batch.column("turns")[row].as_py():
                    role, text = (np.frombuffer(turn[c], dtype="<i4") for c in ("role_ids", "text_ids"))
                    segments += [marks[START], role, marks[ROLE_END], text, marks[END]]
                    written += [START, turn["role"], ROLE_END, turn["text"], END]
                    if turn["role"] == LEARNED_ROLE:
                        edges.append((at + len(role) + 2, at + len(role) + 2 + len(text)))
                    at += len(role) + len(text) + 3
                steps = np.zeros(at + 1, dtype=np.int8)
                for first, last in edges:
                    steps[first] += 1
                    steps[last] -= 1
                yield pa.RecordBatch.from_arrays([
                    batch.column("conv_id").slice(row, 1),
                    pa.array([np.concatenate(segments)], pa.list_(pa.int32())),
                    pa.array([np.cumsum(steps[:-1], dtype=np.int8)], pa.list_(pa.int8())),
                    pa.array(["".join(written)], pa.string())], names=joined.names)

    encoded = turns.select("conv_id", "turn", "role", "text").mapInArrow(encode, pieces)
    return (encoded.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "role_ids",
                                                      "text_ids"))).alias("turns"))
            .mapInArrow(assemble, joined))


def read_turns(formatted: DataFrame, tokenizer: str, keep: Sequence[str] = ()) -> DataFrame:
    """Read conversations back from their ids and loss mask.

    Returns conv_id, turns (array of role and text, unescaped), learned (the
    texts under the loss mask) and the columns ``keep``.
    """
    schema = T.StructType([
        formatted.schema["conv_id"],
        T.StructField("turns", T.ArrayType(T.StructType([T.StructField("role", T.StringType()),
                                                         T.StructField("text", T.StringType())]))),
        T.StructField("learned", T.ArrayType(T.StringType())), *[formatted.schema[c] for c in keep]])
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, start = _plain_tokenizer(tokenizer)

        def text_of(ids: np.ndarray) -> str:
            return unescape(own.decode(ids.tolist(), skip_special_tokens=False)) if len(ids) else ""

        for batch in (part for whole in batches for part in light_parts(whole)):
            turns, learned = [], []
            for ids, mask in zip(batch.column("ids"), batch.column("loss_mask")):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
                first, middle, last = (np.flatnonzero(ids == start + k) for k in range(3))
                turns.append([{"role": text_of(ids[a + 1:b]), "text": text_of(ids[b + 1:c])}
                              for a, b, c in zip(first, middle, last)])
                on = np.flatnonzero(np.diff(mask, prepend=0) > 0)
                off = np.flatnonzero(np.diff(mask, append=0) < 0) + 1
                learned.append([text_of(ids[a:b]) for a, b in zip(on, off)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(turns, turn),
                 pa.array(learned, pa.list_(pa.string())), *[batch.column(c) for c in keep]],
                names=schema.names)

    return formatted.select("conv_id", "ids", "loss_mask", *keep).mapInArrow(read, schema)
