"""Reading the stored experiment table with its declared schema."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from upliftkit.schema import DEFAULT_ROLES, Roles, trial_schema


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def check_schema(df: DataFrame, expected, location: str) -> DataFrame:
    """Select the declared columns in declared order, failing on a missing or mistyped one.

    Nullability is not compared: Parquet files written by other tools mark
    every column nullable.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {actual[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{location}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def read_table(spark: SparkSession, path: str, expected) -> DataFrame:
    """Read a Parquet table and check it against a declared schema."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"cannot read table at {path}: {err}") from err
    return check_schema(df, expected, path)


def check_files(spark: SparkSession, path: str, expected) -> None:
    """Check each file of a table by its own footer.

    Spark takes a table's schema from some of its files and fills a column that
    others lack with nulls; this names the file instead.
    """
    files = [unquote(f) for f in spark.read.parquet(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda f: check_schema(spark.read.parquet(f), expected, f), files))


def read_trial_table(spark: SparkSession, path: str, roles: Roles = DEFAULT_ROLES, every_file: bool = False) -> DataFrame:
    """The experiment table: every row unchanged, columns in declared order.

    Null, NaN and infinite features are kept; nothing is dropped, deduplicated
    or reordered. Fails naming ``path`` when it cannot be read, and names the
    column when one is missing or has another type; with ``every_file`` also
    when only one of the table's files is at fault.
    """
    table = read_table(spark, path, trial_schema(roles))
    if every_file:
        check_files(spark, path, trial_schema(roles))
    return table
