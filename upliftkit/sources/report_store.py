"""The stored report bundle: eight small CSV tables the report pages read.

Two forms are supported. A *line store* is a table with one row per text line
of each stored file, ``(line_id, location, file_name, line_no, line)``; a
*bundle folder* is what ``write_bundle`` produces: one CSV folder per table,
written next to the previous versions and made current by replacing a small
pointer, so readers never see a mix of two bundles.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from upliftkit.functions.numbers import decimal_value, drop_one_cr, trim_space

#: Bundle tables in load order, with the file each is stored in.
BUNDLE_FILES = {
    "visit_rate": "visit_rate.csv",
    "conversion_rate": "conversion_rate.csv",
    "conv_given_visit": "conv_given_visit.csv",
    "decile_table": "decile_table.csv",
    "qini_table": "qini_table.csv",
    "policy_table": "policy_table.csv",
    "pca_df": "pca_df.csv",
    "corr": "corr.csv",
}

#: The three per-arm rate tables every report page needs.
REQUIRED_TABLES = ("visit_rate", "conversion_rate", "conv_given_visit")



def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_D, _I, _L, _S = T.DoubleType(), T.IntegerType(), T.LongType(), T.StringType()

#: Declared schemas of the tables ``write_bundle`` stores.
BUNDLE_SCHEMAS = {
    "visit_rate": _schema(("treatment", _I), ("visit", _D)),
    "conversion_rate": _schema(("treatment", _I), ("conversion", _D)),
    "conv_given_visit": _schema(("treatment", _I), ("conversion", _D)),
    "decile_table": _schema(
        ("decile", _I), ("users", _L), ("treated_conversion_rate", _D), ("control_conversion_rate", _D), ("realized_uplift", _D)
    ),
    "qini_table": _schema(("top_pct", _I), ("incremental_conversions", _D), ("random_baseline", _D), ("qini_over_random", _D)),
    "policy_table": _schema(("policy", _S), ("incremental_conversions", _D)),
    "pca_df": _schema(("unit_id", _L), ("f0", _D), ("f1", _D), ("PC1", _D), ("PC2", _D), ("conversion", _I)),
    "corr": _schema(("variable", _S), ("treatment", _D), ("visit", _D), ("conversion", _D), ("exposure", _D)),
}


class MissingReportFile(FileNotFoundError):
    """A report file that must exist (or hold data) does not."""


def _file_lines(lines: DataFrame, location: str, file_name: str) -> DataFrame:
    return lines.where((F.col("location") == location) & (F.col("file_name") == file_name)).select(
        "line_no", drop_one_cr("line").alias("text")
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("line_no") > 1) & (F.col("text") != ""))


def file_inventory(lines: DataFrame, locations) -> list:
    """``(location, file_name, n_rows)`` for every stored file at ``locations`` (one small aggregate)."""
    text = drop_one_cr("line")
    inv = (
        lines.where(F.col("location").isin(*locations))
        .groupBy("location", "file_name")
        .agg(F.count_if((F.col("line_no") > 1) & (text != "")).alias("n_rows"))
    )
    return inv.collect()


def read_result_table(lines: DataFrame, location: str = "store/current", file_name: str = "corr.csv") -> DataFrame:
    """``(line_no, column_name, value, number)``: one row per data line and column of a stored CSV.

    The header names the columns (an empty first name becomes ``variable``);
    ``number`` is the value read as a decimal number, else null. A data line
    whose field count differs from the header's fails the job; a missing file
    fails naming it; a header-only file gives no rows.
    """
    f = _file_lines(lines, location, file_name)
    header = f.where(F.col("line_no") == 1).select("text").collect()
    if not header:
        raise MissingReportFile(f"report file {location}/{file_name} does not exist")
    names = header[0].text.split(",")
    if names and names[0] == "":
        names[0] = "variable"
    fields = F.split(F.col("text"), ",", -1)
    checked = F.when(
        F.size(fields) == len(names), fields
    ).otherwise(
        F.raise_error(F.format_string(f"{location}/{file_name} line %d: expected {len(names)} fields", F.col("line_no")))
    )
    exploded = _data_lines(f).select("line_no", F.posexplode(checked).alias("pos", "value"))
    name_arr = F.array(*[F.lit(n) for n in names])
    return exploded.select(
        F.col("line_no").cast("int").alias("line_no"),
        F.element_at(name_arr, F.col("pos") + 1).alias("column_name"),
        "value",
        decimal_value(trim_space("value")).alias("number"),
    )


def read_arm_metric(lines: DataFrame, location: str = "store/current") -> DataFrame:
    """``(metric, treatment, value)`` from the three per-arm rate files, keyed by treatment value.

    The first field of a data line is the arm, the second the rate; header
    names are ignored. A missing file fails naming it; a header-only file
    contributes nothing.
    """
    present = {(r.location, r.file_name) for r in file_inventory(lines, [location])}
    parts = []
    for name in REQUIRED_TABLES:
        file_name = BUNDLE_FILES[name]
        if (location, file_name) not in present:
            raise MissingReportFile(f"report file {location}/{file_name} does not exist")
        fields = F.split(F.col("text"), ",", -1)
        parts.append(
            _data_lines(_file_lines(lines, location, file_name)).select(
                F.lit(name).alias("metric"),
                trim_space(fields[0]).try_cast("int").alias("treatment"),
                trim_space(fields[1]).try_cast("double").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def choose_bundle_location(lines: DataFrame, primary: str, fallback: str) -> tuple[str, dict[str, int]]:
    """Pick where the whole bundle is read from, and the row count of each table there.

    Every table comes from ``primary`` when all eight files exist there and
    the three rate tables have rows; otherwise every table comes from
    ``fallback``, which must hold the three rate tables with rows.
    """
    inv = file_inventory(lines, [primary, fallback])
    at = {loc: {r.file_name: r.n_rows for r in inv if r.location == loc} for loc in (primary, fallback)}
    p = at[primary]
    primary_ok = all(f in p for f in BUNDLE_FILES.values()) and all(
        p.get(BUNDLE_FILES[t], 0) > 0 for t in REQUIRED_TABLES
    )
    if primary_ok:
        return primary, {t: p[f] for t, f in BUNDLE_FILES.items()}
    fb = at[fallback]
    for t in REQUIRED_TABLES:
        f = BUNDLE_FILES[t]
        if fb.get(f, 0) == 0:
            state = "is empty" if f in fb else "does not exist"
            raise MissingReportFile(f"required report file {fallback}/{f} {state}")
    return fallback, {t: fb[f] for t, f in BUNDLE_FILES.items() if f in fb}


def load_report_bundle(lines: DataFrame, primary: str = "store/stale", fallback: str = "local/precomputed") -> DataFrame:
    """``(table_name, location, n_rows)`` for each table of the bundle as it would be loaded."""
    location, counts = choose_bundle_location(lines, primary, fallback)
    text = drop_one_cr("line")
    files = F.create_map(*[x for t, f in BUNDLE_FILES.items() if t in counts for x in (F.lit(f), F.lit(t))])
    at = lines.where((F.col("location") == location) & F.col("file_name").isin(*[BUNDLE_FILES[t] for t in counts]))
    return at.groupBy("file_name").agg(F.count_if((F.col("line_no") > 1) & (text != "")).alias("n_rows")).select(
        files[F.col("file_name")].alias("table_name"), F.lit(location).alias("location"), "n_rows"
    )


def load_report_tables(lines: DataFrame, primary: str = "store/stale", fallback: str = "local/precomputed") -> DataFrame:
    """``(table_name, location, line_no, column_name, value)``: every field of the report tables, as written.

    All tables come from ``primary``, unless one fails there: its file is
    missing, a data line has another number of fields than the header, or a
    rate table has no data line. Then all come from ``fallback``, where only
    tables other than the rate tables may be missing.
    """
    names = {f: t for t, f in BUNDLE_FILES.items()}
    known = lines.where(F.col("location").isin(primary, fallback) & F.col("file_name").isin(*names)).select(
        "location", "file_name", F.col("line_no").cast("int").alias("line_no"), F.split(drop_one_cr("line"), ",", -1).alias("fields")
    )
    filled = (F.size("fields") > 1) | (F.col("fields")[0] != "")
    headers = known.where("line_no = 1").select("location", "file_name", F.col("fields").alias("header"))
    data = known.where((F.col("line_no") > 1) & filled).join(headers, ["location", "file_name"])
    state = headers.join(
        data.groupBy("location", "file_name").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.size("fields") != F.size("header")).alias("uneven")
        ),
        ["location", "file_name"],
        "left",
    )
    stored = {(r.location, r.file_name): r for r in state.collect()}

    def failure(location: str, table: str) -> str | None:
        found = stored.get((location, BUNDLE_FILES[table]))
        if found is None:
            return "does not exist"
        if found.uneven:
            return "has lines with another number of fields than its header"
        return "is empty" if table in REQUIRED_TABLES and not found.n else None

    location = primary
    if any(failure(primary, t) for t in BUNDLE_FILES):
        location = fallback
        for t in BUNDLE_FILES:
            why = failure(fallback, t)
            if why and (t in REQUIRED_TABLES or why != "does not exist"):
                raise MissingReportFile(f"report file {fallback}/{BUNDLE_FILES[t]} {why}")
    table_name = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("file_name")]
    fields = data.where(F.col("location") == location).select(
        table_name.alias("table_name"), "location", "line_no", "header", F.posexplode("fields").alias("at", "value")
    )
    name = F.when((F.col("at") == 0) & (F.col("header")[0] == ""), "variable").otherwise(F.col("header")[F.col("at")])
    return fields.select("table_name", "location", "line_no", name.alias("column_name"), "value")


# Bundle folders.

_POINTER = "_current"


def _number(text):
    """Read a stored number, also when a writer left it as ``np.float64(x)``."""
    inner = F.regexp_extract(text, r"^\s*(?:np\.float64\()?\s*([^()]*?)\s*\)?\s*$", 1)
    return decimal_value(inner)


def write_bundle(tables: dict[str, DataFrame], folder: str) -> str:
    """Write the bundle as CSV with headers and make it current in one step.

    The tables go to a fresh version folder; only when all are written is the
    small pointer added; the latest pointer counts. Earlier versions stay until removed by their owner.
    Tables are small (the sample is bounded by its size parameter), so each is
    written as a single file.
    """
    spark = next(iter(tables.values())).sparkSession
    version = uuid.uuid4().hex
    base = f"{folder.rstrip('/')}/v-{version}"
    for name, df in tables.items():
        df.coalesce(1).write.mode("error").option("header", True).csv(f"{base}/{BUNDLE_FILES[name]}")
    # A pointer is only ever added, so the older bundle stays in effect until the new one takes over.
    spark.createDataFrame([(f"{time.time_ns():020d} {version}",)], "version string").coalesce(1).write.mode("append").text(
        f"{folder.rstrip('/')}/{_POINTER}"
    )
    return base


def current_bundle(spark: SparkSession, folder: str) -> str:
    """The folder of the bundle version currently in effect."""
    try:
        version = spark.read.text(f"{folder.rstrip('/')}/{_POINTER}").collect()
    except AnalysisException as err:
        raise MissingReportFile(f"no report bundle at {folder}") from err
    if not version:
        raise MissingReportFile(f"no report bundle at {folder}")
    return f"{folder.rstrip('/')}/v-{max(r.value for r in version).split()[-1]}"


def read_bundle_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table, parsed with its declared schema (numbers via ``_number``)."""
    schema = BUNDLE_SCHEMAS[name]
    path = f"{base}/{BUNDLE_FILES[name]}"
    try:
        raw = spark.read.option("header", True).schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])).csv(path)
    except AnalysisException as err:
        raise MissingReportFile(f"report file {path} does not exist") from err
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(_number(c).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_bundle(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All eight tables of the current bundle version in ``folder``."""
    base = current_bundle(spark, folder)
    return {name: read_bundle_table(spark, base, name) for name in BUNDLE_FILES}


def bundle_lines(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """The current bundle in ``folder`` as report lines at ``location``, for the loaders of stored lines.

    Each file is small and written in one part, whose lines are read in order.
    """
    base, parts = current_bundle(spark, folder), []
    for file_name in BUNDLE_FILES.values():
        text = spark.read.text(f"{base}/{file_name}", wholetext=True)
        parts.append(text.select(F.lit(file_name).alias("file_name"), F.posexplode(F.split("value", "\n")).alias("at", "line")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(F.lit(location).alias("location"), "file_name", (F.col("at") + 1).alias("line_no"), "line")
