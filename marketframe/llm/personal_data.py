"""Find personal data by fixed forms and by contexts learned from what those find.

Fixed forms find e-mail addresses, IP addresses, card numbers and phone
numbers.  These are the seeds.  The words just before a seed make a lexical
pattern; tokens with enough digits or an @ that no form took are candidates,
with patterns of their own.  So are numbers written in groups, such as
(555) 123 4567, whose digits are counted together.  Patterns and the strings they stand before form a
graph, on which Spark scores both sides in turn: a pattern by how sure its
strings are to be of one kind, a string by its best pattern.  Candidates behind
a pattern of high confidence are reported as that kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.workspace import Workspace
from .components import small
from .names import on_plain_names
from .words import parts_of

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[^ \t-\r]*[0-9@][^ \t-\r]*")
_GROUPS = re.compile(r"\+?(?<![0-9])[0-9]++(?:[ \t-\r().\[\]-]++[0-9]++)++")
_CLOSED = re.compile(r"[^()\[\]]*+[)\]]")
_SPACE = re.compile(r"[ \t-\r]")
_WORD = re.compile(r"[^\W\d_]+")

#: A candidate has so many digits, or an @.
LEAST_DIGITS = 5
#: A pattern counts from so many distinct strings on, and reports from this confidence on.
LEAST_STRINGS, LEAST_CONFIDENCE = 5, 0.8
ROUNDS = 2


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for match in _HOST.finditer(text):
        # The name reaches back over its characters, at most to the address before.
        at, look = match.start(), 64
        while True:
            piece = text[max(last, at - look):at]
            length = len(piece) - len(piece.rstrip(_LOCAL))
            if length < look or at - look <= last:
                break
            look *= 4
        if length:
            last = match.end()
            yield at - length, last


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of what the fixed forms find, in order of start and kind."""
    if not _HINT.search(text):
        return []
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    for match in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def candidates(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Start and end of tokens and of numbers in groups that may be personal data, beside ``found``."""
    if not _HINT.search(text):
        return []
    spans, taken, k = [], sorted((a, b) for a, _, b in found), 0
    for match in _TOKEN.finditer(text):
        start, end = match.span()
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k < len(taken) and taken[k][0] < end:
            continue
        string = match[0].strip("\"'.,;:!?()[]{}<>|*#$%&")
        if "@" in string[1:-1] or sum(map(str.isdigit, string)) >= LEAST_DIGITS:
            start += match[0].index(string)
            spans.append((start, start + len(string)))
    # Groups are joined over white space, but not over what a fixed form took.
    last = 0
    for start, end in [*taken, (len(text), len(text))]:
        for match in _GROUPS.finditer(text, last, max(last, start)):
            if _SPACE.search(match[0]) and sum(map(str.isdigit, match[0])) >= LEAST_DIGITS:
                spans.append(match.span())
        last = max(last, end)
    joined = []
    for start, end in sorted(spans):
        if joined and start < joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    # The bracket that opens the first group belongs to the number.
    return [(a - 1 if a and text[a - 1] in "([" and _CLOSED.match(text, a, b) else a, b) for a, b in joined]


def _named(string: str) -> str:
    """The string itself or, if it is long, a digest that stands for it in the graph."""
    return string if len(string) <= 100 else blake2b(string.encode(), digest_size=16).hexdigest()


def occurrences(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple]:
    """Pattern, string, kind (null for a candidate), start and end of each seed and candidate."""
    spans = [*found, *[(a, None, b) for a, b in candidates(text, found)]]
    # The last words before ``low``; so text without words is walked back over only once.
    low, known = 0, []
    for start, kind, end in sorted(spans, key=lambda s: s[0]):
        look = 64
        while True:
            at = max(low, start - look)
            words = _WORD.findall(text, at, start)
            # The first of the words may be cut, unless the walk is at its end.
            if at == low or len(words) > 2:
                break
            look *= 4
        words = [*known, *words][-2:] if at == low else words[-2:]
        if not _WORD.match(text, start):
            low, known = start, words
        if len(words) == 2:
            yield _named(" ".join(words).lower()), _named(text[start:end]), kind, start, end


def learn_patterns(graph: DataFrame, work: Workspace) -> DataFrame:
    """Patterns (pattern, kind) of high confidence, from distinct (pattern, string, kind) rows."""
    graph = work.write(graph.distinct(), "graph")
    sizes = graph.groupBy("pattern").agg(F.countDistinct("string").alias("_strings"))
    seeds = graph.filter("kind is not null").groupBy("string", "kind").agg(F.lit(1.0).alias("sure"))
    strings = seeds
    for _ in range(ROUNDS):
        # The constant in the divisor keeps rare patterns from being sure.
        patterns = work.write(
            graph.select("pattern", "string").distinct().join(strings, "string")
            .groupBy("pattern", "kind").agg(F.sum("sure").alias("_sum")).join(sizes, "pattern")
            .filter(F.col("_strings") >= LEAST_STRINGS)
            .select("pattern", "kind", (F.col("_sum") / (F.col("_strings") + 0.5)).alias("confidence")),
            "patterns")
        strings = (graph.select("pattern", "string").distinct().join(patterns, "pattern")
                   .select("string", "kind", F.col("confidence").alias("sure")).unionByName(seeds)
                   .groupBy("string", "kind").agg(F.max("sure").alias("sure")))
    best = Window.partitionBy("pattern").orderBy(F.desc("confidence"), "kind")
    return (patterns.filter(F.col("confidence") >= LEAST_CONFIDENCE)
            .withColumn("_n", F.row_number().over(best)).filter("_n = 1").select("pattern", "kind"))


SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("kind", T.IntegerType()),
                     T.StructField("end", T.IntegerType())])
_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_SEEN = pa.struct([("pattern", pa.string()), ("string", pa.string()), ("kind", pa.int32()),
                   ("start", pa.int32()), ("end", pa.int32())])


def find_personal_data(documents: DataFrame, keep: Sequence[str] = ("doc_id",),
                       workspace: Workspace | None = None) -> DataFrame:
    """Spans of personal data in every whole text of ``documents``.

    Returns the columns ``keep`` and the arrays ``base_spans`` (fixed forms)
    and ``spans`` (also what patterns found), sorted structs of start, kind
    (a place in ``KINDS``) and end, in characters, end exclusive.  Null and empty texts
    have none.  Every row gets its own result, repeated rows included; an empty
    table gives an empty one.
    """
    work = workspace or Workspace(documents.sparkSession)
    kept = [documents.schema[c] for c in keep]
    # The text travels once, also where it is kept.
    text = "text" if "text" in keep else "_text"
    read = documents.select(*keep) if text in keep else documents.select(*keep, F.col("text").alias(text))
    seen = T.StructType([T.StructField("pattern", T.StringType()), T.StructField("string", T.StringType()),
                         *[T.StructField(c, T.IntegerType()) for c in ("kind", "start", "end")]])
    schema = T.StructType([*kept, T.StructField("base_spans", T.ArrayType(SPAN)),
                           T.StructField("_seen", T.ArrayType(seen))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_of(batch, text):
                texts = [t or "" for t in part.column(text).to_pylist()]
                spans = [fixed_forms(t) for t in texts]
                seen = [list(occurrences(t, s)) for t, s in zip(texts, spans)]
                names = [f.name for f in _SEEN]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(k) for k in range(len(keep))],
                     pa.array([[dict(zip(("start", "kind", "end"), s)) for s in x] for x in spans],
                              pa.list_(_SPAN)),
                     pa.array([[dict(zip(names, s)) for s in x] for x in seen], pa.list_(_SEEN))],
                    names=schema.names)

    found = work.write(read.mapInArrow(find, schema)
                       .withColumn("_row", F.monotonically_increasing_id()), "found")
    seen_rows = found.select("_row", F.inline("_seen"))
    patterns = work.write(learn_patterns(seen_rows.select("pattern", "string", "kind"), work), "sure")
    more = work.write(
        seen_rows.filter("kind is null").drop("kind").join(small(patterns), "pattern")
        .groupBy("_row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("_more")), "more")
    return (found.join(small(more), "_row", "left")
            .withColumn("spans", F.when(F.col("_more").isNull(), F.col("base_spans"))
                        .otherwise(F.array_sort(F.concat("base_spans", "_more"))))
            .select(*keep, "base_spans", "spans"))


def span_list(spans: str) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_personal_data(documents: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """``documents`` with each span of personal data replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans are replaced as one, by the kind of the first.  Null texts stay null.
    """
    return on_plain_names(documents, ("text",), lambda rows: _masked(rows, workspace))


def _masked(documents: DataFrame, workspace: Workspace | None) -> DataFrame:
    schema = documents.schema
    place = documents.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column(place).to_pylist(), batch.column(len(schema)).to_pylist()):
                out, at = [], 0
                for s in spans if text else ():
                    if s["start"] >= at:
                        out += [text[at:s["start"]], f"<{KINDS[s['kind']].upper()}>"]
                    at = max(at, s["end"])
                texts.append("".join([*out, text[at:]]) if out else text)
            columns = batch.columns[:len(schema)]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    found = find_personal_data(documents, documents.columns, workspace)
    return found.drop("base_spans").mapInArrow(mask, schema)
