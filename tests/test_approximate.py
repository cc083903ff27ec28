"""Approximate AUC and Qini table against the exact operators, within the stated error."""

from __future__ import annotations

import math

import pytest

from tests.conftest import data_dir
from upliftkit.operators import approximate, evaluation
from upliftkit.plans import analysis


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_auc_within_a_thousandth(spark, scale):
    scored = analysis.scored_holdout(spark, data_dir(scale))
    exact = {r.treatment: r.auc for r in evaluation.auc_by_arm(scored).collect()}
    approx = {r.treatment: r.auc for r in approximate.approx_auc_by_arm(scored).collect()}
    assert exact.keys() == approx.keys()
    for arm in exact:
        if exact[arm] is None:
            assert approx[arm] is None
        else:
            assert abs(exact[arm] - approx[arm]) <= 0.001


@pytest.mark.parametrize("tag", ["tl-2026-01-a", "tl-2026-02-b", "tl-2026-03-shadow"])
def test_approx_qini_uses_a_nearby_cutoff(spark, tag):
    scored = analysis.scored_holdout(spark, data_dir("sf0.01"), tag)
    curve = {r.rank: r.qini for r in evaluation.cumulative_qini(scored).collect()}
    n = len(curve)
    tol = math.ceil(0.001 * n)
    for r in approximate.approx_qini_table(scored).collect():
        k = (r.top_pct * (n - 1)) // 100 + 1
        near = [curve[j] for j in range(max(1, k - tol), min(n, k + tol) + 1)]
        assert any(abs(q - r.incremental_conversions) < 1e-9 for q in near), (r.top_pct, k)
        assert r.random_baseline == pytest.approx(curve[n] * r.top_pct / 100)


def test_approx_auc_with_heavily_tied_scores(spark):
    # Two fifths of the scores are equal, and most converters lie just above them.
    rows = []
    for i in range(20_000):
        tied = i % 5 < 2
        p = 0.5 if tied else 0.5001 + i * 1e-9 if i % 5 == 2 else i / 40_000
        rows.append((i, i % 2, int(i % 5 == 2 and i % 3 == 0 or i % 50 == 0), p, p))
    scored = spark.createDataFrame(rows, "unit_id long, treatment int, conversion int, p_treated double, p_control double")
    scored = scored.selectExpr("*", "p_treated - p_control AS score")
    exact = {r.treatment: r.auc for r in evaluation.auc_by_arm(scored).collect()}
    for r in approximate.approx_auc_by_arm(scored).collect():
        assert abs(exact[r.treatment] - r.auc) <= 0.001
