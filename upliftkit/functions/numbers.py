"""Column expressions for number checks and parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_DOUBLE = 1.7976931348623157e308

#: A plain ASCII decimal number: optional sign, digits with an optional
#: fraction (or a bare fraction), optional exponent. No hex, no suffixes,
#: no NaN or infinity words.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a finite number; false for null, NaN and infinities (never null)."""
    x = col_of(c)
    return F.coalesce(x.between(-_MAX_DOUBLE, _MAX_DOUBLE), F.lit(False))




def all_finite(cols) -> Column:
    return reduce(lambda a, b: a & b, [is_finite(c) for c in cols])




def trim_space(c: str | Column) -> Column:
    """Strip white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+\z", "")


def drop_one_cr(c: str | Column) -> Column:
    """Drop one trailing carriage return, as left by files written with CRLF line ends."""
    x = col_of(c)
    return F.when(x.endswith("\r"), x.substr(F.lit(1), F.length(x) - 1)).otherwise(x)


def decimal_value(text: str | Column) -> Column:
    """The double written by ``text`` if it is a plain decimal number, else null.

    The text must already be trimmed. Values beyond the double range become
    infinities; callers that need finite values combine this with ``is_finite``.
    """
    t = col_of(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))

