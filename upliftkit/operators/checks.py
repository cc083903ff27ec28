"""Checks on the experiment and on live requests, and the features that drive uplift.

Distributions are compared through the distinct values of each feature with
their counts, so a default value that a tenth of all rows hold is one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upliftkit.functions.sql import finite, lit, q, run
from upliftkit.operators.ordering import grouped_running
from upliftkit.schema import DEFAULT_ROLES, FEATURES, Roles
from upliftkit.sources.requests import parse_requests


def audit_trial_table(trial: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(rule, violations, blocks_training)``: how many rows break each rule of the experiment.

    A wrong assignment or conversion label blocks training; the rest only
    warns. A row can break several rules.
    """

    def bad(column: str) -> str:
        return f"NOT coalesce({q(column)} IN (0, 1), false)"

    rules = {
        "bad_treatment": bad(roles.treatment),
        "bad_conversion": bad(roles.label),
        "bad_visit": bad(roles.visit),
        "bad_exposure": bad(roles.exposure),
        "bad_features": f"NOT ({' AND '.join(finite(q(f)) for f in roles.features)})",
        "exposed_control": f"{q(roles.exposure)} = 1 AND {q(roles.treatment)} = 0",
        "conversion_without_visit": f"{q(roles.label)} = 1 AND {q(roles.visit)} = 0",
    }
    counts = ", ".join(f"count_if({rule}) AS {name}" for name, rule in rules.items())
    return run(
        trial,
        f"""
        SELECT rule, violations, violations > 0 AND rule IN ('bad_treatment', 'bad_conversion') AS blocks_training
        FROM (SELECT stack({len(rules)}, {', '.join(f"'{r}', {r}" for r in rules)}) AS (rule, violations) FROM (SELECT {counts} FROM {{t}}))
        """,
    )


def randomization_check(trial: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(feature, control_mean, treated_mean, standardized_difference)``: are the arms comparable?

    The difference is in standard deviations, pooled over the arms; null when
    an arm has fewer than two values or the feature does not vary.
    """
    parts, rows = [], []
    for i, f in enumerate(roles.features):
        for arm in (0, 1):
            value = f"IF({finite(q(f))} AND {q(roles.treatment)} = {arm}, {q(f)}, NULL)"
            parts.append(f"avg({value}) AS m{arm}_{i}, IF(min({value}) = max({value}) AND count({value}) > 1, 0.0D, var_samp({value})) AS v{arm}_{i}")
        rows.append(f"{lit(f)}, m0_{i}, m1_{i}, v0_{i}, v1_{i}")
    aggregates = ", ".join(parts)
    return run(
        trial,
        f"""
        SELECT feature, control_mean, treated_mean,
               IF(v0 + v1 > 0, (treated_mean - control_mean) / sqrt((v1 + v0) / 2), NULL) AS standardized_difference
        FROM (SELECT stack({len(rows)}, {', '.join(rows)}) AS (feature, control_mean, treated_mean, v0, v1)
              FROM (SELECT {aggregates} FROM {{t}}))
        """,
    )


def _values(rows: DataFrame, features, keep: str) -> DataFrame:
    """``(feature, value, ...)`` for every finite feature value, with the columns ``keep``."""
    pairs = ", ".join(f"{lit(f)}, {q(f)}" for f in features)
    text = f"SELECT * FROM (SELECT {keep}, stack({len(features)}, {pairs}) AS (feature, value) FROM {{t}}) WHERE {finite('value')}"
    return run(rows, text)


def feature_drift(trial: DataFrame, requests: DataFrame, features=FEATURES) -> DataFrame:
    """How far each feature's distribution in live requests has moved from the experiment.

    ``distance`` is the largest difference between the two sides' shares of
    values up to any number (Kolmogorov-Smirnov). Only valid requests count,
    redeliveries once.
    """
    # One struct for all values, aggregated after parsing: otherwise each value would parse the body again.
    parsed = parse_requests(requests.select("request_id", "body"), features)
    live = parsed.groupBy("request_id", "body").agg(F.min(F.struct("is_valid", *features)).alias("r")).select("r.*").where("is_valid")
    both = _values(trial, features, "1 AS t, 0 AS r").unionByName(_values(live, features, "0 AS t, 1 AS r"))
    counts = both.groupBy("feature", "value").agg(F.sum("t").alias("t"), F.sum("r").alias("r"))
    return run(
        grouped_running(counts, ["feature"], [F.col("value").asc()], ("t", "r")),
        f"""
        WITH totals AS (SELECT feature, max(cum_t) AS nt, max(cum_r) AS nr FROM {{t}} GROUP BY feature),
        found AS (
          SELECT c.feature, min(IF(nt > 0 AND 2 * cum_t >= nt, value, NULL)) AS trial_median,
                 min(IF(nr > 0 AND 2 * cum_r >= nr, value, NULL)) AS request_median,
                 max(abs(try_divide(cum_t, nt) - try_divide(cum_r, nr))) AS distance, max(nt) AS nt, max(nr) AS nr
          FROM {{t}} c JOIN totals s ON c.feature = s.feature GROUP BY c.feature)
        SELECT feature, coalesce(nt, 0L) AS trial_values, coalesce(nr, 0L) AS request_values, trial_median, request_median, distance
        FROM (SELECT explode(array({', '.join(lit(f) for f in features)})) AS feature) LEFT JOIN found USING (feature)
        """,
    )


#: Low bits of a double without which values count together in the first of two passes.
COARSE_BITS = 42


def _value_counts(rows: DataFrame, features, whole: dict[str, list[float]]) -> DataFrame:
    """``(feature, value, size)`` of the finite values, rounded towards zero to about three digits unless they round to one of ``whole``."""
    features = list(features)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = []
            for f in features:
                value = batch[f].to_numpy("f8", na_value=np.nan)
                value = value[np.isfinite(value)] + 0.0
                coarse = (value.view("i8") >> COARSE_BITS << COARSE_BITS).view("f8")
                found, size = np.unique(np.where(np.isin(coarse, whole.get(f, [])), value, coarse), return_counts=True)
                counts.append((np.full(len(found), f, "O"), found, size))
            yield pd.DataFrame(dict(zip(("feature", "value", "size"), map(np.concatenate, zip(*counts)))))

    counts = rows.select(*[F.col(q(f)).cast("double").alias(f) for f in features]).mapInPandas(count, "feature string, value double, size long")
    return counts.groupBy("feature", "value").agg(F.sum("size").alias("size"))


def _by_rank(rows: DataFrame, features, find: str) -> list:
    """What the query ``find`` picks by rank from the running counts of the features' exact values.

    Rounding keeps the order, so the rounded values show where the wanted
    ones lie. Only values there are then told apart, and the sorted table
    stays small.
    """
    whole: dict[str, list[float]] = {}
    for r in run(grouped_running(_value_counts(rows, features, whole), ["feature"], [F.col("value").asc()], ("size",)), find).collect():
        whole.setdefault(r.feature, []).append(r.value)
    return run(grouped_running(_value_counts(rows, features, whole), ["feature"], [F.col("value").asc()], ("size",)), find).collect()


def feature_deciles(rows: DataFrame, features=FEATURES) -> dict[str, list[float]]:
    """The exact deciles of each feature's finite values, ascending and each once: at most nine numbers a feature."""
    found = _by_rank(
        rows,
        features,
        """
        WITH totals AS (SELECT feature, max(cum_size) AS all_size FROM {t} GROUP BY feature)
        SELECT c.feature, value FROM {t} c JOIN totals s ON c.feature = s.feature
        WHERE least(9, 10 * cum_size div all_size) > (10 * (cum_size - size) div all_size)
        """,
    )
    deciles: dict[str, list[float]] = {f: [] for f in features}
    for feature, value in found:
        deciles[feature].append(value)
    return {f: sorted(values) for f, values in deciles.items()}


def feature_medians(rows: DataFrame, features=FEATURES) -> dict[str, tuple[float, float]]:
    """The lower median of each feature's finite values, and the share of them at or below it; features without any are left out."""
    found = _by_rank(
        rows,
        features,
        """
        WITH totals AS (SELECT feature, max(cum_size) AS all_size FROM {t} GROUP BY feature)
        SELECT feature, m.value, m.share FROM (
          SELECT c.feature, min(struct(value, cum_size / all_size AS share)) AS m FROM {t} c JOIN totals s ON c.feature = s.feature
          WHERE 2 * cum_size >= all_size GROUP BY c.feature)
        """,
    )
    medians = {r.feature: (r.value, r.share) for r in found}
    return {f: medians[f] for f in features if f in medians}


def uplift_drivers(trial: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Features ranked by how well one threshold separates users whom the ad moves much from the others.

    The candidate thresholds of a feature are its exact deciles. ``gain`` is
    the squared difference of the two sides' uplifts (in percentage points),
    weighted by the sides' shares.
    """
    t, y = q(roles.treatment), q(roles.label)
    marks = f"IF({t} = 1, 1, 0) AS nt, IF({t} = 0, 1, 0) AS nc, IF({t} = 1 AND {y} = 1, 1, 0) AS yt, IF({t} = 0 AND {y} = 1, 1, 0) AS yc"
    sums = ("size", "nt", "nc", "yt", "yc")
    counts = _values(trial, roles.features, f"1 AS size, {marks}").groupBy("feature", "value").agg(*[F.sum(c).alias(c) for c in sums])
    place = f"array_position(array({', '.join(lit(f) for f in roles.features)}), feature)"
    return run(
        grouped_running(counts, ["feature"], [F.col("value").asc()], sums),
        f"""
        WITH totals AS (SELECT feature, {', '.join(f'max(cum_{c}) AS all_{c}' for c in sums)} FROM {{t}} GROUP BY feature),
        sides AS (
          SELECT c.feature, value AS threshold, cum_size / all_size AS share,
                 100 * (try_divide(cum_yt, cum_nt) - try_divide(cum_yc, cum_nc)) AS uplift_low,
                 100 * (try_divide(all_yt - cum_yt, all_nt - cum_nt) - try_divide(all_yc - cum_yc, all_nc - cum_nc)) AS uplift_high
          FROM {{t}} c JOIN totals s ON c.feature = s.feature
          WHERE least(9, 10 * cum_size div all_size) > (10 * (cum_size - size) div all_size)
        ), best AS (
          SELECT feature, max(named_struct('gain', gain, 'first', -threshold, 'threshold', threshold, 'low', uplift_low, 'high', uplift_high)) AS b
          FROM (SELECT *, share * (1 - share) * power(uplift_low - uplift_high, 2) AS gain FROM sides) WHERE gain IS NOT NULL GROUP BY feature
        )
        SELECT feature, b.threshold, b.low AS uplift_low, b.high AS uplift_high, b.gain,
               CAST(row_number() OVER (ORDER BY b.gain DESC, {place}) AS INT) AS rank
        FROM best
        """,
    )


# Reference SQL (DuckDB).

AUDIT_TRIAL_TABLE_SQL = "WITH r AS (" + " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER ({broken}) AS violations FROM ad_trial"
    for rule, broken in {
        **{f"bad_{c}": f"{c} IS NULL OR {c} NOT IN (0, 1)" for c in ("treatment", "conversion", "visit", "exposure")},
        "bad_features": " OR ".join(f"f{i} IS NULL OR NOT isfinite(f{i})" for i in range(12)),
        "exposed_control": "exposure = 1 AND treatment = 0",
        "conversion_without_visit": "conversion = 1 AND visit = 0",
    }.items()
) + ") SELECT *, violations > 0 AND rule IN ('bad_treatment', 'bad_conversion') AS blocks_training FROM r"

_LONG_SQL = "v AS (" + " UNION ALL ".join(
    f"SELECT 'f{i}' AS feature, {i} AS place, f{i} AS v, treatment, conversion FROM ad_trial WHERE isfinite(f{i})" for i in range(12)
) + ")"

RANDOMIZATION_CHECK_SQL = f"""
WITH {_LONG_SQL},
m AS (SELECT feature, avg(v) FILTER (treatment = 0) AS control_mean, avg(v) FILTER (treatment = 1) AS treated_mean,
             var_samp(v) FILTER (treatment = 0) + var_samp(v) FILTER (treatment = 1) AS s FROM v GROUP BY feature)
SELECT feature, control_mean, treated_mean, (treated_mean - control_mean) / sqrt(nullif(s, 0) / 2) AS standardized_difference FROM m
"""

UPLIFT_DRIVERS_SQL = f"""
WITH {_LONG_SQL},
r AS (SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS k, count(*) OVER (PARTITION BY feature) AS n FROM v),
d AS (SELECT DISTINCT feature, n, v AS threshold FROM r, range(1, 10) t(j) WHERE k = (j * n + 9) // 10),
s AS (SELECT feature, place, threshold, avg((v <= threshold)::INT) AS share,
             100 * (avg(conversion) FILTER (v <= threshold AND treatment = 1) - avg(conversion) FILTER (v <= threshold AND treatment = 0)) AS uplift_low,
             100 * (avg(conversion) FILTER (v > threshold AND treatment = 1) - avg(conversion) FILTER (v > threshold AND treatment = 0)) AS uplift_high
      FROM d JOIN v USING (feature) GROUP BY ALL),
g AS (SELECT *, share * (1 - share) * (uplift_low - uplift_high) ** 2 AS gain FROM s),
b AS (SELECT * FROM g WHERE gain IS NOT NULL QUALIFY row_number() OVER (PARTITION BY feature ORDER BY gain DESC, threshold) = 1)
SELECT feature, threshold, uplift_low, uplift_high, gain, row_number() OVER (ORDER BY gain DESC, place)::INT AS rank FROM b
"""
