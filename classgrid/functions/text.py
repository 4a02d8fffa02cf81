"""Column expressions for the field rules shared by every schedule job.

All but :func:`canonical_text` are built-in Spark expressions, so they run
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters that Trim removes from both ends: every code point up to U+0020
# (space, tab, carriage return and the other control characters).
TRIM_CHARACTERS = "".join(chr(code) for code in range(0x21))

# Int: optional sign, then ASCII digits only. Range is checked by the cast.
INT_PATTERN = r"^[+-]?[0-9]+\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020, as Java's ``trim`` does.

    Spark's own ``trim`` only removes spaces, so tabs and carriage returns
    would survive it.
    """
    return F.btrim(col_(c), F.lit(TRIM_CHARACTERS))


def is_int(c: Column | str) -> Column:
    """True when the text is an optional sign and ASCII digits within 32-bit range.

    Padded, decimal and empty text is not an Int. Never null.
    """
    return F.coalesce(to_int(c).isNotNull(), F.lit(False))


def to_int(c: Column | str) -> Column:
    """The text as an ``int`` when it is an Int, else null (never an error under ANSI)."""
    c = col_(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def pieces(c: Column | str) -> Column:
    """Split at each single space, dropping trailing empty pieces.

    ``'Oak  101'`` gives ``['Oak', '', '101']`` and ``'Oak 101 '`` gives
    ``['Oak', '101']``.
    """
    return F.split(F.rtrim(col_(c), F.lit(" ")), " ", -1)


def piece(c: Column | str, index: int) -> Column:
    """The piece at a 0-based index, or null when there are fewer pieces."""
    return F.get(pieces(c), index)


def has_piece(c: Column | str, index: int) -> Column:
    """True when the field has a piece at the 0-based index. Never null."""
    return F.coalesce(F.size(pieces(c)) > index, F.lit(False))


def room_rule(location: Column | str) -> Column:
    """The location names a room after the hall.

    A second piece exists and, trimmed, is neither empty nor ``ARR`` in any
    case. Never null.
    """
    room = trim_text(piece(location, 1))
    return F.coalesce((room != "") & (F.upper(room) != "ARR"), F.lit(False))


def hall_of(location: Column | str) -> Column:
    return trim_text(piece(location, 0))


def room_of(location: Column | str) -> Column:
    return trim_text(piece(location, 1))


def starts_with_any(c: Column | str, prefixes: tuple[str, ...]) -> Column:
    """Whether the trimmed, upper-cased text starts with any prefix. Never null."""
    norm = F.upper(trim_text(c))
    test = F.lit(False)
    for p in prefixes:
        test = test | norm.startswith(p)
    return F.coalesce(test, F.lit(False))


def words(c: Column | str) -> Column:
    """The longest runs of characters above U+0020."""
    return F.regexp_extract_all(col_(c), F.lit(r"[^\x00-\x20]+"), 0)


@F.pandas_udf(StringType())
def canonical_text(texts: pd.Series) -> pd.Series:
    """Lower-cased text in Unicode's composed form, for which Spark has no expression of its own."""
    return texts.str.lower().str.normalize("NFC")
