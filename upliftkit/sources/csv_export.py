"""The raw CSV export: classify each text line, type the valid records, quarantine the rest.

Input is a table of lines ``(line_id, file_name, line_no, line)``. Every step
is a narrow, per-line column expression, so the export is processed in
parallel over all its lines with no shuffle; only the per-file summary
aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upliftkit.functions.sql import decimal_value, finite, lit, q, run
from upliftkit.schema import DEFAULT_ROLES, Roles

EMPTY, HEADER, VALID, INVALID = "empty", "header", "valid", "invalid"


def header_text(roles: Roles = DEFAULT_ROLES) -> str:
    """The export's header line: features, then treatment, conversion, visit, exposure."""
    return ",".join(list(roles.features) + [roles.treatment, roles.label, roles.visit, roles.exposure])


def classify_lines(lines: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Add ``kind`` (empty, header, valid, invalid), ``reason`` and the typed values.

    A line is valid when, split on every comma, it has one field per column;
    each feature, trimmed of spaces and tabs, is a plain decimal number with a
    finite value; and each flag is such a number equal to 0 or 1 (so ``1.0``
    counts as 1). The work is staged (text, fields, parsed values, checks) so
    each value is parsed once and the generated code stays small.
    """
    names = list(roles.features) + [roles.treatment, roles.label, roles.visit, roles.exposure]
    n_feat = len(roles.features)
    values = ", ".join(
        f"{decimal_value(f'btrim(get(_fields, {i}), ' + chr(39) + ' ' + chr(9) + chr(39) + ')')} AS _v{i}"
        for i in range(len(names))
    )
    checks = [f"WHEN _n <> {len(names)} THEN format_string('expected %d fields, found %d', {len(names)}, _n)"]
    for i, name in enumerate(names):
        if i < n_feat:
            checks.append(f"WHEN NOT {finite(f'_v{i}')} THEN {lit(name + ' is not a finite decimal number')}")
        else:
            checks.append(f"WHEN NOT coalesce(_v{i} IN (0.0D, 1.0D), false) THEN {lit(name + ' is not 0 or 1')}")
    typed = ", ".join(
        f"IF(kind = 'valid', {f'CAST(_v{i} AS INT)' if i >= n_feat else f'_v{i}'}, NULL) AS {q(name)}"
        for i, name in enumerate(names)
    )
    text = f"IF(endswith(line, {lit(chr(13))}), substr(line, 1, length(line) - 1), line)"
    return run(
        lines,
        f"""
        WITH t AS (SELECT line_id, file_name, line_no, {text} AS _text FROM {{t}}),
        f AS (SELECT *, split(_text, ',', -1) AS _fields FROM t),
        v AS (SELECT line_id, file_name, line_no, _text, size(_fields) AS _n, {values} FROM f),
        r AS (SELECT *, CASE {' '.join(checks)} END AS _reason FROM v),
        k AS (
          SELECT *, CASE WHEN _text = '' THEN 'empty' WHEN _text = {lit(header_text(roles))} THEN 'header'
                         WHEN _reason IS NULL THEN 'valid' ELSE 'invalid' END AS kind
          FROM r
        )
        SELECT line_id, file_name, line_no, kind, IF(kind = 'invalid', _reason, NULL) AS reason, {typed} FROM k
        """,
    )


def typed_records(classified: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Valid lines as experiment rows. ``unit_id`` is the line id: unique and stable across reruns."""
    names = list(roles.features) + [roles.treatment, roles.label, roles.visit, roles.exposure]
    return classified.where(F.col("kind") == VALID).select(F.col("line_id").alias(roles.unit_id), *names)


def quarantined(classified: DataFrame) -> DataFrame:
    """Invalid lines with where they came from and why they were rejected."""
    return classified.where(F.col("kind") == INVALID).select("line_id", "file_name", "line_no", "reason")


def csv_load_summary(lines: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(file_name, lines, headers, empty, valid, invalid)``: what the load did with each export file."""
    c = classify_lines(lines, roles)
    k: Column = F.col("kind")
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(k == HEADER).alias("headers"),
        F.count_if(k == EMPTY).alias("empty"),
        F.count_if(k == VALID).alias("valid"),
        F.count_if(k == INVALID).alias("invalid"),
    )


def ingest(lines: DataFrame, table_dir: str, quarantine_dir: str, roles: Roles = DEFAULT_ROLES) -> None:
    """Write the typed experiment table and the quarantine as Parquet.

    Both writes replace their folder; since ids come from the lines, a rerun
    after a failure writes exactly the same rows, with none lost or doubled.
    """
    # Persisted so both writes share one classification pass (and the
    # filters on ``kind`` stay above it instead of re-inlining the parsing).
    c = classify_lines(lines, roles).persist()
    try:
        typed_records(c, roles).write.mode("overwrite").parquet(table_dir)
        quarantined(c).write.mode("overwrite").parquet(quarantine_dir)
    finally:
        c.unpersist()


# Reference SQL (DuckDB).

_NAMES = [f"f{i}" for i in range(12)] + ["treatment", "conversion", "visit", "exposure"]
_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _dk_value(i: int) -> str:
    field = f"regexp_replace(regexp_replace(fs[{i + 1}], '^[ \\t]+', ''), '[ \\t]+$', '')"
    return f"CASE WHEN regexp_full_match({field}, '{_DEC}') THEN TRY_CAST({field} AS DOUBLE) END"


_CLASSIFY_CTE = (
    "WITH t AS (\n  SELECT line_id, file_name, line_no,\n"
    "         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text\n"
    "  FROM trial_csv\n), s AS (\n  SELECT *, string_split(text, ',') AS fs FROM t\n), v AS (\n  SELECT line_id, file_name, line_no, text, len(fs) AS nf,\n"
    + ",\n".join(f"         {_dk_value(i)} AS {n}" for i, n in enumerate(_NAMES))
    + "\n  FROM s\n), k AS (\n  SELECT *, CASE WHEN text = '' THEN 'empty' WHEN text = '"
    + ",".join(_NAMES)
    + "' THEN 'header' WHEN nf = 16 AND "
    + " AND ".join(f"coalesce(isfinite({n}), false)" for n in _NAMES[:12])
    + " AND "
    + " AND ".join(f"coalesce({n} IN (0, 1), false)" for n in _NAMES[12:])
    + " THEN 'valid' ELSE 'invalid' END AS kind FROM v\n)\n"
)

CSV_LOAD_SUMMARY_SQL = _CLASSIFY_CTE + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS headers,
       count(*) FILTER (WHERE kind = 'empty') AS empty, count(*) FILTER (WHERE kind = 'valid') AS valid,
       count(*) FILTER (WHERE kind = 'invalid') AS invalid
FROM k GROUP BY file_name
"""

INGEST_TRIAL_CSV_SQL = _CLASSIFY_CTE + (
    "SELECT line_id AS unit_id, "
    + ", ".join(f"{n}" for n in _NAMES[:12])
    + ", "
    + ", ".join(f"CAST({n} AS INTEGER) AS {n}" for n in _NAMES[12:])
    + " FROM k WHERE kind = 'valid'"
)
