"""Ranking, bins, Qini measures and AUC on small worked examples and invariances."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from upliftkit.operators import evaluation
from upliftkit.plans import analysis

# Ten ranked users: (unit_id = rank, score, treatment, conversion, bin of 5, Q).
TEN = [
    (1, 0.9, 1, 1, 1, 1.0),
    (2, 0.8, 0, 0, 1, 1.0),
    (3, 0.7, 1, 1, 2, 2.0),
    (4, 0.5, 1, 0, 2, 2.0),
    (5, 0.5, 0, 0, 3, 2.0),
    (6, 0.5, 1, 1, 3, 3.0),
    (7, 0.1, 0, 1, 4, 5 / 3),
    (8, 0.0, 1, 0, 4, 4 / 3),
    (9, -0.1, 1, 0, 5, 1.0),
    (10, -0.2, 0, 0, 5, 1.5),
]


@pytest.fixture()
def ten(spark):
    rows = [(u, t, y, s, s, s) for u, s, t, y, _, _ in TEN]
    df = spark.createDataFrame(rows, "unit_id long, treatment int, conversion int, score double, p_treated double, p_control double")
    return df.repartition(3)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_rank_bins_and_qini(ten, parts):
    ranks = {r.unit_id: r.rank for r in evaluation.rank_by_uplift(ten, parts).collect()}
    assert ranks == {u: u for u, *_ in TEN}
    bins = {r.unit_id: r.bin for r in evaluation.uplift_bins(ten, 5, parts).collect()}
    assert bins == {u: b for u, _, _, _, b, _ in TEN}
    q = {r.rank: r.qini for r in evaluation.cumulative_qini(ten, num_partitions=parts).collect()}
    for u, *_, want in TEN:
        assert q[u] == pytest.approx(want)


def test_bin_without_controls_has_null_uplift(ten):
    rows = {r.decile: r for r in evaluation.uplift_by_bin(ten).collect()}
    assert rows[2].control_conversion_rate is None and rows[2].realized_uplift is None
    assert rows[1].treated_conversion_rate == 100.0 and rows[1].users == 2


def test_auc_of_each_arm(ten):
    auc = {r.treatment: r.auc for r in evaluation.auc_by_arm(ten).collect()}
    assert auc[1] == pytest.approx(17 / 18)
    assert auc[0] == pytest.approx(1 / 3)


def test_roc_ends_at_one(ten):
    roc = evaluation.roc_curve(ten).collect()
    for arm in (0, 1):
        pts = sorted((r.threshold, r.fpr, r.tpr) for r in roc if r.treatment == arm)
        assert pts[0][1:] == (1.0, 1.0)


def test_policy_and_qini_tables(ten):
    pol = {r.policy: r.incremental_conversions for r in evaluation.policy_table(ten).collect()}
    assert pol["Treat-none (0%)"] == 0.0
    assert pol["Target top 10%"] == pytest.approx(1.0)
    assert pol["Target top 100%"] == pytest.approx(1.5)
    qt = {r.top_pct: r for r in evaluation.qini_table(ten).collect()}
    assert qt[100].qini_over_random == pytest.approx(0.0)
    assert qt[50].incremental_conversions == pytest.approx(2.0)
    share = {r.top_pct: r.share for r in evaluation.capture_share(ten).collect()}
    assert share[100] == pytest.approx(1.0)


def test_bin_sizes_for_millions_of_rows(spark):
    n = 2_795_919
    ranks = spark.range(1, n + 1).select(F.col("id").alias("rank"))
    sizes = ranks.groupBy(evaluation.bin_of_rank(F.col("rank"), n, 5).alias("b")).count().collect()
    assert sorted((r.b, r["count"]) for r in sizes) == [
        (1, 559184), (2, 559184), (3, 559183), (4, 559184), (5, 559184)
    ]


def test_qini_coefficient_of_a_ten_point_curve(spark):
    curve = [1379.759153, 1713.068308, 1870.608586, 1919.777634, 2003.473419, 2009.564056,
             2017.616120, 1998.986680, 2018.393309, 2771.100175]
    rows = [(10 * (i + 1), q, q - 2771.100175 * (i + 1) / 10) for i, q in enumerate(curve)]
    qini = spark.createDataFrame(rows, "top_pct int, incremental_conversions double, qini_over_random double")
    r = evaluation.qini_coefficient(qini).collect()[0]
    assert r.area == pytest.approx(446.129648, abs=1e-5)
    assert r.normalized == pytest.approx(0.160994, abs=1e-6)


def _depth(line: str) -> int:
    """Column of a plan node's branch marker ('+-' or ':-')."""
    found = [p for p in (line.find("+-"), line.find(":-")) if p >= 0]
    return min(found) if found else -1


def test_user_rows_never_meet_in_one_task(ten):
    """Only aggregated tables (one row per range partition) pass a single-partition exchange."""
    for df in (evaluation.rank_by_uplift(ten), evaluation.cumulative_qini(ten), evaluation.qini_table(ten)):
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                depth = _depth(line)
                subtree = []
                for below in lines[i + 1 :]:
                    if _depth(below) <= depth:
                        break
                    subtree.append(below)
                assert any("Aggregate" in b for b in subtree), "\n".join(lines[i : i + 3])
        plan = "\n".join(lines)
        assert "PythonUDF" not in plan and "MapInPandas" not in plan and "ArrowEvalPython" not in plan


def test_version_summary_agrees_with_the_single_measures(spark):
    folder = data_dir("sf0.01")
    found = {r.model_tag: r for r in analysis.evaluate_model_version(spark, folder).collect()}
    assert len(found) == 3
    for tag in ("tl-2026-02-b", "tl-2026-03-shadow"):
        r, auc = found[tag], {x.treatment: x.auc for x in analysis.auc_by_arm(spark, folder, tag).collect()}
        policies = {x.policy: x.incremental_conversions for x in analysis.policy_table(spark, folder, tag).collect()}
        assert r.users == analysis.join_holdout_scores(spark, folder, tag).count()
        assert (r.auc_treated, r.auc_control) == (pytest.approx(auc[1]), pytest.approx(auc[0]))
        assert (r.q_total, r.q_top10) == (pytest.approx(policies["Target top 100%"]), pytest.approx(policies["Target top 10%"]))
        assert r.qini_coefficient == pytest.approx(analysis.qini_coefficient(spark, folder, tag).first().normalized)
