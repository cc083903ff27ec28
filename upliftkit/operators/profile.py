"""Profiling the experiment table: size, arm split, class imbalance, missing values, repeats.

Repeated rows are real observations: these operators count them and never
remove them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from upliftkit.functions.sql import finite, lit, q, run
from upliftkit.schema import DEFAULT_ROLES, Roles

_FEATURE_NAME = re.compile(r"^f[0-9]+$")


def feature_columns(df: DataFrame, prefix_pattern: re.Pattern = _FEATURE_NAME) -> list[str]:
    """Columns named ``f`` followed by digits, in table order."""
    return [c for c in df.columns if prefix_pattern.match(c)]


def dataset_shape(df: DataFrame) -> DataFrame:
    """``(n_rows, n_columns, n_features)``: rows counted with repeats; columns from the schema."""
    return run(
        df,
        f"SELECT count(1) AS n_rows, CAST({len(df.columns)} AS INT) AS n_columns, "
        f"CAST({len(feature_columns(df))} AS INT) AS n_features FROM {{t}}",
    )


def arm_distribution(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(treatment, users, share)``: rows per arm and the arm's share of all rows.

    The share divides by the total of the (tiny) aggregated table through an
    unpartitioned window, which only ever sees one row per arm.
    """
    t = q(roles.treatment)
    return run(
        df,
        f"SELECT {t}, users, users / sum(users) OVER () AS share FROM "
        f"(SELECT CAST({t} AS INT) AS {t}, count(1) AS users FROM {{t}} GROUP BY 1)",
    )


def outcome_prevalence(df: DataFrame, cols=None, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(name, positives, rate, median)`` for each binary column.

    The median is Spark's exact percentile, which keeps one counter per
    distinct value, so it is cheap on 0/1 columns.
    """
    cols = list(cols or (roles.treatment, roles.label, roles.visit, roles.exposure))
    aggs = ["count(1) AS _n"] + [
        f"count_if({q(c)} = 1) AS _p{i}, median(CAST({q(c)} AS DOUBLE)) AS _m{i}" for i, c in enumerate(cols)
    ]
    rows = ", ".join(
        f"struct({lit(c)} AS name, _p{i} AS positives, try_divide(CAST(_p{i} AS DOUBLE), _n) AS rate, _m{i} AS median)"
        for i, c in enumerate(cols)
    )
    return run(df, f"SELECT inline(array({rows})) FROM (SELECT {', '.join(aggs)} FROM {{t}})")


def missing_values(df: DataFrame) -> DataFrame:
    """``(name, n_missing)`` for every column: nulls, and NaN in floating columns."""
    floating = (T.DoubleType, T.FloatType)
    aggs = []
    for i, f in enumerate(df.schema.fields):
        test = f"{q(f.name)} IS NULL" + (f" OR isnan({q(f.name)})" if isinstance(f.dataType, floating) else "")
        aggs.append(f"count_if({test}) AS _m{i}")
    rows = ", ".join(f"struct({lit(f.name)} AS name, _m{i} AS n_missing)" for i, f in enumerate(df.schema.fields))
    return run(df, f"SELECT inline(array({rows})) FROM (SELECT {', '.join(aggs)} FROM {{t}})")


def exact_duplicates(df: DataFrame, cols=None, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(n_rows, n_distinct, n_duplicates)`` over the data columns, ignoring the id.

    Grouping treats null as equal to null and NaN as equal to NaN. Partial
    aggregation collapses repeats before the exchange, so a single hot row (a
    default profile held by a third of the table) costs one row per map task.
    """
    cols = ", ".join(q(c) for c in (cols or roles.data_columns))
    return run(
        df,
        f"SELECT n_rows, n_distinct, n_rows - n_distinct AS n_duplicates FROM ("
        f"SELECT CAST(coalesce(sum(k), 0) AS BIGINT) AS n_rows, count(1) AS n_distinct FROM ("
        f"SELECT count(1) AS k FROM {{t}} GROUP BY {cols}))",
    )


def feature_duplicates(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(n_groups, n_extra_rows)``: feature vectors seen with more than one flag combination.

    ``n_groups`` counts feature vectors that occur in more than one distinct
    data row; ``n_extra_rows`` is distinct data rows minus distinct vectors.
    """
    feats = ", ".join(q(f) for f in roles.features)
    data = ", ".join(q(c) for c in roles.data_columns)
    return run(
        df,
        f"SELECT count_if(k > 1) AS n_groups, CAST(coalesce(sum(k), 0) - count(1) AS BIGINT) AS n_extra_rows FROM ("
        f"SELECT count(1) AS k FROM (SELECT DISTINCT {data} FROM {{t}}) GROUP BY {feats})",
    )


def approx_distinct_feature_vectors(
    df: DataFrame, rsd: float = 0.008, roles: Roles = DEFAULT_ROLES
) -> DataFrame:
    """``(n_rows, approx_distinct)``: HyperLogLog++ estimate of distinct feature vectors.

    One pass with fixed-size sketches per task and no shuffle of rows. Each
    vector is hashed together with a mask of its null positions, so vectors
    that differ only in where a value is missing stay apart. A relative
    standard deviation of 0.8% (32k registers) keeps the estimate well within
    2% of the exact count.
    """
    feats = [q(f) for f in roles.features]
    mask = " + ".join(f"IF({f} IS NULL, {1 << i}, 0)" for i, f in enumerate(feats))
    key = f"xxhash64({', '.join(feats)}, {mask})"
    return run(df, f"SELECT count(1) AS n_rows, approx_count_distinct({key}, {rsd}) AS approx_distinct FROM {{t}}")


DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def approx_feature_quantiles(
    df: DataFrame, quantiles=DECILES, accuracy: int = 10000, roles: Roles = DEFAULT_ROLES
) -> DataFrame:
    """``(feature, quantile, value)``: approximate quantiles of each feature's finite values.

    One global aggregation of Greenwald-Khanna sketches (``percentile_approx``),
    one per feature; the rank error is at most ``1 / accuracy`` of the count.
    """
    qs = "array(" + ", ".join(f"CAST({float(x)} AS DOUBLE)" for x in quantiles) + ")"
    aggs = ", ".join(
        f"percentile_approx(IF({finite(q(f))}, {q(f)}, NULL), {qs}, {accuracy}) AS _q{i}"
        for i, f in enumerate(roles.features)
    )
    rows = ", ".join(
        f"struct({lit(f)} AS feature, CAST({float(x)} AS DOUBLE) AS quantile, _q{i}[{j}] AS value)"
        for i, f in enumerate(roles.features)
        for j, x in enumerate(quantiles)
    )
    return run(df, f"SELECT * FROM (SELECT inline(array({rows})) FROM (SELECT {aggs} FROM {{t}})) WHERE value IS NOT NULL")


# Reference SQL (DuckDB).

DATASET_SHAPE_SQL = """
SELECT count(*) AS n_rows, CAST(17 AS INTEGER) AS n_columns, CAST(12 AS INTEGER) AS n_features
FROM ad_trial
"""

ARM_DISTRIBUTION_SQL = """
SELECT treatment, count(*) AS users, count(*) / sum(count(*)) OVER () AS share
FROM ad_trial GROUP BY treatment
"""

OUTCOME_PREVALENCE_SQL = """
SELECT name, positives, positives / CAST(n AS DOUBLE) AS rate, med AS median FROM (
  SELECT 'treatment' AS name, count(*) FILTER (WHERE treatment = 1) AS positives, count(*) AS n,
         quantile_cont(treatment::DOUBLE, 0.5) AS med FROM ad_trial
  UNION ALL SELECT 'conversion', count(*) FILTER (WHERE conversion = 1), count(*),
         quantile_cont(conversion::DOUBLE, 0.5) FROM ad_trial
  UNION ALL SELECT 'visit', count(*) FILTER (WHERE visit = 1), count(*),
         quantile_cont(visit::DOUBLE, 0.5) FROM ad_trial
  UNION ALL SELECT 'exposure', count(*) FILTER (WHERE exposure = 1), count(*),
         quantile_cont(exposure::DOUBLE, 0.5) FROM ad_trial
)
"""

MISSING_VALUES_SQL = "UNION ALL\n".join(
    [
        "SELECT 'unit_id' AS name, count(*) FILTER (WHERE unit_id IS NULL) AS n_missing FROM ad_trial\n"
    ]
    + [
        f"SELECT 'f{i}', count(*) FILTER (WHERE f{i} IS NULL OR isnan(f{i})) FROM ad_trial\n"
        for i in range(12)
    ]
    + [
        f"SELECT '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM ad_trial\n"
        for c in ("treatment", "conversion", "visit", "exposure")
    ]
)

_DATA_COLS = ", ".join([f"f{i}" for i in range(12)] + ["treatment", "conversion", "visit", "exposure"])
_FEATURE_COLS = ", ".join(f"f{i}" for i in range(12))

EXACT_DUPLICATES_SQL = f"""
SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT {_DATA_COLS} FROM ad_trial)) AS n_distinct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_DATA_COLS} FROM ad_trial)) AS n_duplicates
FROM ad_trial
"""

FEATURE_DUPLICATES_SQL = f"""
WITH d AS (SELECT DISTINCT {_DATA_COLS} FROM ad_trial),
g AS (SELECT {_FEATURE_COLS}, count(*) AS k FROM d GROUP BY ALL)
SELECT count(*) FILTER (WHERE k > 1) AS n_groups, CAST(sum(k) - count(*) AS BIGINT) AS n_extra_rows FROM g
"""
