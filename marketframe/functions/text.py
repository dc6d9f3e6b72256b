"""Text cleaning and market-capitalization parsing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the company directory uses for a missing value.
NA_SENTINEL = "n/a"

# A plain decimal number: optional sign, then digits with an optional fraction,
# or a fraction alone (".19"), as a numeric cast of the database would accept.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Multipliers of the market-capitalization suffixes (case-sensitive).
CAP_SUFFIX_MULTIPLIERS = {"B": 1e9, "M": 1e6}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinel(c: str | Column, sentinel: str = NA_SENTINEL) -> Column:
    """Null where the value is exactly ``sentinel``; other values are kept as they are."""
    return F.nullif(col_of(c), F.lit(sentinel))


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.btrim(col_of(c), F.lit(" "))


def parse_market_cap(c: str | Column) -> Column:
    """US dollars from a market-cap text such as ``$1.5B`` or ``$250M``.

    The last character selects the multiplier (``B`` 1e9, ``M`` 1e6, anything
    else gives null) and the first character is dropped whatever it is; the
    text between them must be a plain decimal number, otherwise the result is
    null instead of an error.  The input is expected to be trimmed already.
    """
    t = col_of(c)
    n = F.char_length(t)
    body = F.substring(t, 2, n - 2)
    multiplier = F.when(F.right(t, F.lit(1)) == F.lit("B"), F.lit(CAP_SUFFIX_MULTIPLIERS["B"])) \
        .when(F.right(t, F.lit(1)) == F.lit("M"), F.lit(CAP_SUFFIX_MULTIPLIERS["M"]))
    number = F.when((n >= 3) & body.rlike(PLAIN_DECIMAL), body.try_cast("double"))
    return multiplier * number
