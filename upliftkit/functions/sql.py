"""SQL text building blocks, for operators written as one Spark SQL statement.

Operators with many column expressions (a dozen features times several
checks) are written as SQL text and run with ``spark.sql(text, t=df)``:
Catalyst sees the same plan as with the DataFrame API, and the driver builds
it in one call instead of one call per expression node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from upliftkit.functions.numbers import DECIMAL_PATTERN

MAX_DOUBLE = "1.7976931348623157E308"


def q(name: str) -> str:
    """A quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def lit(text: str) -> str:
    """A quoted SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def finite(expr: str) -> str:
    """True for a finite number; false for null, NaN and infinities."""
    return f"coalesce({expr} BETWEEN -{MAX_DOUBLE} AND {MAX_DOUBLE}, false)"


def decimal_value(text: str) -> str:
    """The double written by ``text`` if it is a plain decimal number, else null."""
    return f"CASE WHEN {text} RLIKE r'{DECIMAL_PATTERN}' THEN try_cast({text} AS DOUBLE) END"


def utc_day(time: str) -> str:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return f"CAST(to_utc_timestamp({time}, current_timezone()) AS DATE)"


def run(df: DataFrame, text: str, **frames: DataFrame) -> DataFrame:
    """Run SQL ``text`` in which ``{t}`` names ``df`` (and ``{name}`` each of ``frames``)."""
    return df.sparkSession.sql(text, t=df, **frames)
