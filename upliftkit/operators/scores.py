"""Decisions on stored model scores: uplift, show-ad recommendation, segments, the endpoint's response.

All of these are narrow, per-row column expressions on one pass over the
scores; only the de-duplication of re-sent batches shuffles, on
``(unit_id, model_tag)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from upliftkit.functions import decisions
from upliftkit.functions.sql import run
from upliftkit.operators.holdout import distinct_scores


def uplift_score(arm_scores: DataFrame) -> DataFrame:
    """``(unit_id, model_tag, uplift_score)``: ``p_treated - p_control``, unrounded; null with a null probability."""
    return run(distinct_scores(arm_scores), "SELECT unit_id, model_tag, p_treated - p_control AS uplift_score FROM {t}")


def recommend_treatment(arm_scores: DataFrame, threshold: float = 0.0) -> DataFrame:
    """``(unit_id, model_tag, recommend_show_ad)``: strictly positive uplift (above ``threshold``)."""
    rec = decisions.recommend_sql(threshold=threshold)
    return run(distinct_scores(arm_scores), f"SELECT unit_id, model_tag, {rec} AS recommend_show_ad FROM {{t}}")


def segment_users(arm_scores: DataFrame) -> DataFrame:
    """``(unit_id, model_tag, segment)`` by the four ordered targeting rules."""
    return run(distinct_scores(arm_scores), f"SELECT unit_id, model_tag, {decisions.segment_sql()} AS segment FROM {{t}}")


def score_given_probabilities(arm_scores: DataFrame) -> DataFrame:
    """The endpoint's five response fields for each stored score; decisions before rounding."""
    fields = ", ".join(decisions.response_sql())
    return run(distinct_scores(arm_scores), f"SELECT unit_id, model_tag, {fields} FROM {{t}}")


def segment_mix(arm_scores: DataFrame) -> DataFrame:
    """``(model_tag, segment, users, recommended)``: segment sizes per model version.

    Scores with a null (or NaN) probability are left out.
    """
    return run(
        distinct_scores(arm_scores),
        f"""
        SELECT model_tag, segment, count(1) AS users, count_if(rec) AS recommended FROM (
          SELECT model_tag, {decisions.segment_sql()} AS segment, {decisions.recommend_sql()} AS rec FROM {{t}}
          WHERE p_treated IS NOT NULL AND p_control IS NOT NULL AND NOT isnan(p_treated) AND NOT isnan(p_control)
        ) GROUP BY model_tag, segment
        """,
    )


# Reference SQL (DuckDB).

_DISTINCT_SCORES = "WITH s AS (SELECT DISTINCT unit_id, model_tag, p_treated, p_control FROM arm_scores)\n"

_USABLE_SQL = "p_treated IS NOT NULL AND p_control IS NOT NULL AND NOT isnan(p_treated) AND NOT isnan(p_control)"

_SEGMENT_SQL = """CASE WHEN p_treated IS NULL OR p_control IS NULL OR isnan(p_treated) OR isnan(p_control) THEN NULL
     WHEN p_treated - p_control > 0.001 THEN 'Persuadable'
     WHEN p_treated - p_control < -0.001 AND (p_treated > 0.2 OR p_control > 0.2) THEN 'Sleeping Dog / Do Not Target'
     WHEN p_treated < 0.2 AND p_control < 0.2 THEN 'Lost Cause'
     ELSE 'Neutral / Low Impact' END"""

_RECOMMEND_SQL = """CASE WHEN p_treated IS NULL OR p_control IS NULL OR isnan(p_treated) OR isnan(p_control) THEN NULL
     ELSE p_treated - p_control > 0 END"""

UPLIFT_SCORE_SQL = _DISTINCT_SCORES + "SELECT unit_id, model_tag, p_treated - p_control AS uplift_score FROM s"

RECOMMEND_TREATMENT_SQL = _DISTINCT_SCORES + f"SELECT unit_id, model_tag, {_RECOMMEND_SQL} AS recommend_show_ad FROM s"

SEGMENT_USERS_SQL = _DISTINCT_SCORES + f"SELECT unit_id, model_tag, {_SEGMENT_SQL} AS segment FROM s"

SCORE_GIVEN_PROBABILITIES_SQL = _DISTINCT_SCORES + f"""
SELECT unit_id, model_tag,
       CASE WHEN {_USABLE_SQL} THEN round(p_treated, 6) END AS p_treated,
       CASE WHEN {_USABLE_SQL} THEN round(p_control, 6) END AS p_control,
       CASE WHEN {_USABLE_SQL} THEN round(p_treated - p_control, 6) END AS uplift_score,
       {_RECOMMEND_SQL} AS recommend_show_ad,
       {_SEGMENT_SQL} AS segment
FROM s
"""

SEGMENT_MIX_SQL = _DISTINCT_SCORES + f"""
SELECT model_tag, {_SEGMENT_SQL} AS segment, count(*) AS users,
       count(*) FILTER (WHERE p_treated - p_control > 0) AS recommended
FROM s WHERE {_USABLE_SQL} GROUP BY ALL
"""
