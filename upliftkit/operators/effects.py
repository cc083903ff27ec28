"""Average treatment effects over the funnel: visit, conversion, conversion given visit.

Arms are by assignment (``treatment``), never by exposure. Rates are percentages
and differences percentage points. Every operator is one global aggregation
(partial aggregation per partition, one tiny exchange), so it scales with the
table and never moves user rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from upliftkit.functions.sql import lit, q, run
from upliftkit.schema import DEFAULT_ROLES, Roles

VISIT_RATE = "Visit Rate"
CONVERSION_RATE = "Conversion Rate"
CONVERSION_GIVEN_VISIT = "Conversion | Visit"


def _pct(num: str, den: str) -> str:
    return f"try_divide(100.0D * CAST({num} AS DOUBLE), CAST({den} AS DOUBLE))"


def _per_arm(df: DataFrame, value: str, name: str, roles: Roles) -> DataFrame:
    t = q(roles.treatment)
    return run(df, f"SELECT CAST({t} AS INT) AS {t}, {value} AS {q(name)} FROM {{t}} GROUP BY 1")


def visit_rate(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(treatment, visit)``: percentage of the arm's rows that visited."""
    return _per_arm(df, _pct(f"sum({q(roles.visit)})", "count(1)"), "visit", roles)


def conversion_rate(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(treatment, conversion)``: percentage of the arm's rows that converted."""
    return _per_arm(df, _pct(f"sum({q(roles.label)})", "count(1)"), "conversion", roles)


def conversion_given_visit(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(treatment, conversion)``: percentage of visitors who converted; null without visits."""
    v, c = q(roles.visit), q(roles.label)
    return _per_arm(df, _pct(f"count_if({v} = 1 AND {c} = 1)", f"count_if({v} = 1)"), roles.label, roles)


def _funnel_sql(roles: Roles) -> str:
    """Per-arm counts in one aggregation, then the three stage rates side by side."""
    t, v, c = q(roles.treatment), q(roles.visit), q(roles.label)
    counts = []
    for arm in (0, 1):
        counts += [
            f"count_if({t} = {arm}) AS n{arm}",
            f"count_if({t} = {arm} AND {v} = 1) AS v{arm}",
            f"count_if({t} = {arm} AND {c} = 1) AS c{arm}",
            f"count_if({t} = {arm} AND {v} = 1 AND {c} = 1) AS cv{arm}",
        ]
    stages = ((VISIT_RATE, "v", "n"), (CONVERSION_RATE, "c", "n"), (CONVERSION_GIVEN_VISIT, "cv", "v"))
    rows = ", ".join(
        f"struct({lit(metric)} AS metric, {_pct(num + '0', den + '0')} AS control, {_pct(num + '1', den + '1')} AS treated)"
        for metric, num, den in stages
    )
    return f"SELECT inline(array({rows})) FROM (SELECT {', '.join(counts)} FROM {{t}})"


def funnel_table(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(metric, control, treated)``: the three stage rates with arms side by side."""
    return run(df, _funnel_sql(roles))


def average_treatment_effect(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(metric, control, treated, ate_pp)``: treated minus control, in percentage points.

    The third stage conditions on a post-treatment outcome (the visit), so its
    difference is descriptive, not causal.
    """
    return run(df, f"SELECT *, treated - control AS ate_pp FROM ({_funnel_sql(roles)})")


def relative_lift(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(metric, lift_pct)``: ``(treated - control) / control * 100``; 0 when the control rate is 0."""
    return run(
        df,
        f"SELECT CASE metric WHEN {lit(VISIT_RATE)} THEN 'Visit Lift' ELSE 'Conversion Lift' END AS metric, "
        f"CASE WHEN control = 0 THEN 0.0D ELSE try_divide(treated - control, control) * 100 END AS lift_pct "
        f"FROM ({_funnel_sql(roles)}) WHERE metric IN ({lit(VISIT_RATE)}, {lit(CONVERSION_RATE)})",
    )


def users_per_extra_conversion(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(ate_pp, users)``: users to show the ad for one extra conversion, ``100 / ate_pp``.

    Null unless the effect on conversion is positive.
    """
    return run(
        df,
        f"SELECT ate_pp, CASE WHEN ate_pp > 0 THEN try_divide(100.0D, ate_pp) END AS users FROM ("
        f"SELECT treated - control AS ate_pp FROM ({_funnel_sql(roles)}) WHERE metric = {lit(CONVERSION_RATE)})",
    )


def correlation_matrix(df: DataFrame, cols=None, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(variable, *cols)``: Pearson correlation matrix over all rows.

    Computed from one pass of sums (count, sums, sums of squares and cross
    products), so it is a single global aggregation. Entries that involve a
    constant column are null, the diagonal included.
    """
    cols = list(cols or (roles.treatment, roles.visit, roles.label, roles.exposure))
    x = [f"CAST({q(c)} AS DOUBLE)" for c in cols]
    aggs = ["CAST(count(1) AS DOUBLE) AS n"]
    for i in range(len(cols)):
        aggs.append(f"sum({x[i]}) AS s_{i}")
        for j in range(i, len(cols)):
            aggs.append(f"sum({x[i]} * {x[j]}) AS p_{i}_{j}")

    def var(i: int) -> str:
        return f"(n * p_{i}_{i} - s_{i} * s_{i})"

    def corr(i: int, j: int) -> str:
        lo, hi = min(i, j), max(i, j)
        ok = f"{var(i)} > 0 AND {var(j)} > 0"
        if i == j:
            return f"CASE WHEN {ok} THEN 1.0D END"
        cov = f"(n * p_{lo}_{hi} - s_{lo} * s_{hi})"
        return f"CASE WHEN {ok} THEN try_divide({cov}, sqrt({var(i)}) * sqrt({var(j)})) END"

    rows = ", ".join(
        "struct(" + ", ".join([f"{lit(a)} AS variable"] + [f"{corr(i, j)} AS {q(b)}" for j, b in enumerate(cols)]) + ")"
        for i, a in enumerate(cols)
    )
    return run(df, f"SELECT inline(array({rows})) FROM (SELECT {', '.join(aggs)} FROM {{t}})")


# Reference SQL (DuckDB, tables registered as views under their names).

VISIT_RATE_SQL = """
SELECT treatment, 100.0 * CAST(sum(visit) AS DOUBLE) / count(*) AS visit
FROM ad_trial GROUP BY treatment
"""

CONVERSION_RATE_SQL = """
SELECT treatment, 100.0 * CAST(sum(conversion) AS DOUBLE) / count(*) AS conversion
FROM ad_trial GROUP BY treatment
"""

CONVERSION_GIVEN_VISIT_SQL = """
SELECT treatment,
       CASE WHEN sum(visit) > 0
            THEN 100.0 * CAST(sum(CASE WHEN visit = 1 AND conversion = 1 THEN 1 ELSE 0 END) AS DOUBLE)
                 / sum(CASE WHEN visit = 1 THEN 1 ELSE 0 END) END AS conversion
FROM ad_trial GROUP BY treatment
"""

_ARM_RATES_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE treatment = 0) AS n0,
         count(*) FILTER (WHERE treatment = 1) AS n1,
         count(*) FILTER (WHERE treatment = 0 AND visit = 1) AS v0,
         count(*) FILTER (WHERE treatment = 1 AND visit = 1) AS v1,
         count(*) FILTER (WHERE treatment = 0 AND conversion = 1) AS c0,
         count(*) FILTER (WHERE treatment = 1 AND conversion = 1) AS c1,
         count(*) FILTER (WHERE treatment = 0 AND visit = 1 AND conversion = 1) AS cv0,
         count(*) FILTER (WHERE treatment = 1 AND visit = 1 AND conversion = 1) AS cv1
  FROM ad_trial
), f AS (
  SELECT 'Visit Rate' AS metric,
         CASE WHEN n0 > 0 THEN 100.0 * v0 / n0 END AS control,
         CASE WHEN n1 > 0 THEN 100.0 * v1 / n1 END AS treated FROM c
  UNION ALL
  SELECT 'Conversion Rate', CASE WHEN n0 > 0 THEN 100.0 * c0 / n0 END,
         CASE WHEN n1 > 0 THEN 100.0 * c1 / n1 END FROM c
  UNION ALL
  SELECT 'Conversion | Visit', CASE WHEN v0 > 0 THEN 100.0 * cv0 / v0 END,
         CASE WHEN v1 > 0 THEN 100.0 * cv1 / v1 END FROM c
)
"""

FUNNEL_TABLE_SQL = _ARM_RATES_SQL + "SELECT metric, control, treated FROM f"

AVERAGE_TREATMENT_EFFECT_SQL = _ARM_RATES_SQL + "SELECT metric, control, treated, treated - control AS ate_pp FROM f"

RELATIVE_LIFT_SQL = _ARM_RATES_SQL + """
SELECT CASE metric WHEN 'Visit Rate' THEN 'Visit Lift' ELSE 'Conversion Lift' END AS metric,
       CASE WHEN control = 0 THEN 0.0 ELSE (treated - control) / control * 100 END AS lift_pct
FROM f WHERE metric IN ('Visit Rate', 'Conversion Rate')
"""

USERS_PER_EXTRA_CONVERSION_SQL = _ARM_RATES_SQL + """
SELECT treated - control AS ate_pp,
       CASE WHEN treated - control > 0 THEN 100.0 / (treated - control) END AS users
FROM f WHERE metric = 'Conversion Rate'
"""

CORRELATION_MATRIX_SQL = """
WITH s AS (
  SELECT CAST(count(*) AS DOUBLE) AS n,
         sum(treatment::DOUBLE) AS s0, sum(visit::DOUBLE) AS s1,
         sum(conversion::DOUBLE) AS s2, sum(exposure::DOUBLE) AS s3,
         sum(treatment::DOUBLE * treatment) AS p00, sum(treatment::DOUBLE * visit) AS p01,
         sum(treatment::DOUBLE * conversion) AS p02, sum(treatment::DOUBLE * exposure) AS p03,
         sum(visit::DOUBLE * visit) AS p11, sum(visit::DOUBLE * conversion) AS p12,
         sum(visit::DOUBLE * exposure) AS p13, sum(conversion::DOUBLE * conversion) AS p22,
         sum(conversion::DOUBLE * exposure) AS p23, sum(exposure::DOUBLE * exposure) AS p33
  FROM ad_trial
), v AS (
  SELECT *, n * p00 - s0 * s0 AS v0, n * p11 - s1 * s1 AS v1,
         n * p22 - s2 * s2 AS v2, n * p33 - s3 * s3 AS v3 FROM s
), m AS (
  SELECT *,
    CASE WHEN v0 > 0 AND v1 > 0 THEN (n * p01 - s0 * s1) / (sqrt(v0) * sqrt(v1)) END AS c01,
    CASE WHEN v0 > 0 AND v2 > 0 THEN (n * p02 - s0 * s2) / (sqrt(v0) * sqrt(v2)) END AS c02,
    CASE WHEN v0 > 0 AND v3 > 0 THEN (n * p03 - s0 * s3) / (sqrt(v0) * sqrt(v3)) END AS c03,
    CASE WHEN v1 > 0 AND v2 > 0 THEN (n * p12 - s1 * s2) / (sqrt(v1) * sqrt(v2)) END AS c12,
    CASE WHEN v1 > 0 AND v3 > 0 THEN (n * p13 - s1 * s3) / (sqrt(v1) * sqrt(v3)) END AS c13,
    CASE WHEN v2 > 0 AND v3 > 0 THEN (n * p23 - s2 * s3) / (sqrt(v2) * sqrt(v3)) END AS c23,
    CASE WHEN v0 > 0 THEN 1.0 END AS d0, CASE WHEN v1 > 0 THEN 1.0 END AS d1,
    CASE WHEN v2 > 0 THEN 1.0 END AS d2, CASE WHEN v3 > 0 THEN 1.0 END AS d3
  FROM v
)
SELECT 'treatment' AS variable, d0 AS treatment, c01 AS visit, c02 AS conversion, c03 AS exposure FROM m
UNION ALL SELECT 'visit', c01, d1, c12, c13 FROM m
UNION ALL SELECT 'conversion', c02, c12, d2, c23 FROM m
UNION ALL SELECT 'exposure', c03, c13, c23, d3 FROM m
"""
