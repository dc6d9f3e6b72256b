"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint is a bottom-k sketch: the ``SIZE`` smallest distinct 64-bit
hashes of all shingles.  Two sketches merge into the sketch of both texts
together, and they estimate how alike two texts are, how much of one the other
contains, and how many distinct shingles a text has.  Everything here is a
column expression over built-in functions, so it runs inside the plan of the
query that uses it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Hashes in a sketch; an estimate of likeness is off by 0.04 on average.
SIZE = 128
#: Words in a shingle.
WORDS = 5
_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def _bound(value: Column, use) -> Column:
    """``use`` of ``value``, which is evaluated once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_array(text: Column) -> Column:
    """Words of ``text``, split at ASCII white space; null has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))
    return _bound(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>"))
                  .otherwise(F.split(t, "[\\x20\\x09-\\x0D]+")))


def shingles(text: Column, words: int = WORDS) -> Column:
    """Hash of the shingle that ends at each word.

    A shingle is the last ``words`` words up to there; the first ones are shorter, so a
    text of any length has as many shingles as words.
    """
    def of(hashes: Column) -> Column:
        return F.transform(hashes, lambda _, i: F.xxhash64(F.slice(
            hashes, F.greatest(i - (words - 2), F.lit(1)), F.least(i + 1, F.lit(words)))))

    return _bound(F.transform(word_array(text), lambda w: F.xxhash64(w)), of)


def sketch(text: Column, size: int = SIZE, words: int = WORDS) -> Column:
    """Sorted array of the ``size`` smallest distinct shingle hashes; empty without words.

    Equal texts have equal sketches.  Null counts as the empty text.
    """
    return F.slice(F.sort_array(F.array_distinct(shingles(text, words))), 1, size)


def merge(left: Column, right: Column, size: int = SIZE) -> Column:
    """Sketch of everything that ``left`` or ``right`` was made from."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, size)


def resemblance(left: Column, right: Column, size: int = SIZE) -> Column:
    """Estimated share of shingles that both texts have, of those that either has.

    0 to 1, exact for texts of fewer than ``size`` shingles together; two
    texts without words are fully alike.
    """
    both = merge(left, right, size)
    return _bound(both, lambda b: F.when(F.size(b) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(b, left), right)) / F.size(b)))


def distinct_shingles(own: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = F.element_at(own, -1).cast("double") / float(1 << 64) + 0.5
    return F.when(F.size(own) < size, F.size(own).cast("double")).otherwise((size - 1) / share)


def containment(left: Column, right: Column, size: int = SIZE) -> Column:
    """Estimated share of the left text's shingles that the right text has; 1 if it has none."""
    alike = resemblance(left, right, size)
    total = distinct_shingles(left, size) + distinct_shingles(right, size)
    return F.when(F.size(left) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), alike / (1 + alike) * total / distinct_shingles(left, size)))


def as_text(own: Column) -> Column:
    """The sketch as one string of hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(own, lambda h: F.lpad(F.hex(h), 16, "0")), "")
