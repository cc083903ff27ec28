"""The scored holdout every evaluation runs on: stored probabilities joined to outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upliftkit.schema import DEFAULT_ROLES, Roles

DEFAULT_MODEL_TAG = "tl-2026-02-b"


def distinct_scores(arm_scores: DataFrame) -> DataFrame:
    """One row per ``(unit_id, model_tag)``: re-sent copies of a scored batch count once."""
    return arm_scores.dropDuplicates(["unit_id", "model_tag"])


def join_holdout_scores(
    trial: DataFrame,
    arm_scores: DataFrame,
    model_tag: str | None = DEFAULT_MODEL_TAG,
    roles: Roles = DEFAULT_ROLES,
) -> DataFrame:
    """``(unit_id, treatment, conversion, p_treated, p_control, score)`` for one model version.

    Scores with a null probability, and scores without a matching user, are
    dropped. ``score = p_treated - p_control``, unrounded. With
    ``model_tag=None`` every version is kept and ``model_tag`` is a column.
    The tag filter reaches the Parquet scan; the de-duplication and the join
    share one hash partitioning on ``unit_id``.
    """
    s = arm_scores
    if model_tag is not None:
        s = s.where(F.col("model_tag") == model_tag)
    s = s.where(F.col("p_treated").isNotNull() & F.col("p_control").isNotNull())
    keys = ["unit_id"] if model_tag is not None else ["unit_id", "model_tag"]
    s = s.select(*keys, "p_treated", "p_control").dropDuplicates(keys)
    users = trial.select(
        F.col(roles.unit_id).alias("unit_id"),
        F.col(roles.treatment).cast("int").alias("treatment"),
        F.col(roles.label).cast("int").alias("conversion"),
    )
    joined = s.join(users, "unit_id")
    out = [*keys, "treatment", "conversion", "p_treated", "p_control"]
    return joined.select(*out, (F.col("p_treated") - F.col("p_control")).alias("score"))


HOLDOUT_SQL_CTE = """
WITH s AS (
  SELECT DISTINCT unit_id, p_treated, p_control FROM arm_scores
  WHERE model_tag = 'tl-2026-02-b' AND p_treated IS NOT NULL AND p_control IS NOT NULL
), h AS (
  SELECT s.unit_id, a.treatment, a.conversion, s.p_treated, s.p_control,
         s.p_treated - s.p_control AS score
  FROM s JOIN ad_trial a USING (unit_id)
)
"""

JOIN_HOLDOUT_SCORES_SQL = HOLDOUT_SQL_CTE + "SELECT * FROM h"

BUCKETED_HOLDOUT_SQL = """
SELECT unit_id, s.model_tag, a.treatment, a.conversion, s.p_treated, s.p_control, s.p_treated - s.p_control AS score
FROM (SELECT DISTINCT unit_id, model_tag, p_treated, p_control FROM arm_scores) s JOIN ad_trial a USING (unit_id)
WHERE s.p_treated IS NOT NULL AND s.p_control IS NOT NULL
"""
