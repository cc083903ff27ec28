"""Certainty of effects and uplift trees, against NumPy, plain resampling and brute force on small made-up tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import synthetic
from upliftkit.operators import campaigns, inference, uplift_tree


@pytest.fixture(scope="module")
def users():
    return synthetic.experiment(3000)


def test_ranges_hold_the_middle_of_plain_resamples(spark, users):
    rows = users.head(400)
    out = {(r.metric, r.quantity): r for r in inference.effect_intervals(spark.createDataFrame(rows)).collect()}
    assert len(out) == 11
    rng = np.random.default_rng(1)
    t, y, v = (rows[c].to_numpy() for c in ("treatment", "conversion", "visit"))
    lifts, bought = [], []
    for _ in range(4000):
        i = rng.integers(0, len(rows), len(rows))
        rates = [y[i][t[i] == arm].mean() for arm in (0, 1)]
        lifts.append(100 * (rates[1] - rates[0]) / rates[0])
        bought.append(100 * y[i][(t[i] == 1) & (v[i] == 1)].mean())
    for key, values in ((("Conversion Rate", "lift"), lifts), (("Conversion | Visit", "treated"), bought)):
        r = out[key]
        assert r.low < r.value < r.high
        for outside in (np.mean(np.array(values) < r.low), np.mean(np.array(values) > r.high)):
            assert 0.01 < outside < 0.05
    again = inference.effect_intervals(spark.createDataFrame(rows).repartition(5)).collect()
    assert {(r.metric, r.quantity): r for r in again} == out


def test_ranges_of_missing_arms_and_visits(spark, users):
    treated = spark.createDataFrame(users.head(50)).where("treatment = 1").withColumn("visit", F.lit(0)).withColumn("conversion", F.lit(0))
    out = {(r.metric, r.quantity): tuple(r[2:]) for r in inference.effect_intervals(treated).collect()}
    assert out["Visit Rate", "treated"] == (0, 0, 0)
    assert out["Visit Rate", "control"] == out["Visit Rate", "lift"] == out["Conversion | Visit", "treated"] == (None, None, None)
    assert {tuple(r[2:]) for r in inference.effect_intervals(treated.limit(0)).collect()} == {(None, None, None)}


def test_adjusted_effect_matches_a_fit_of_all_rows(spark, users):
    # Of three features, one repeats another and one never changes; they must not matter, nor must units.
    rows = users.assign(f9=users.f0 * 3 - 7, f10=5.0, f11=users.f2 * 1e6 + 1e5)
    ok = rows[np.isfinite(rows[synthetic.FEATURES]).all(axis=1)]
    got = {r.outcome: r for r in inference.adjusted_effect(spark.createDataFrame(rows)).collect()}
    for outcome in ("visit", "conversion"):
        for names, prefix in (([f"f{i}" for i in range(9)], ""), ([], "plain_")):
            x = np.column_stack([np.ones(len(ok)), ok.treatment, ok[names]]).astype(float)
            y = ok[outcome].to_numpy(float)
            inverse = np.linalg.inv(x.T @ x)
            beta = inverse @ x.T @ y
            error = np.sqrt((inverse @ (x.T * (y - x @ beta) ** 2) @ x @ inverse)[1, 1])
            assert got[outcome][prefix + "effect_pp"] == pytest.approx(100 * beta[1])
            assert got[outcome][prefix + "std_error_pp"] == pytest.approx(100 * error)
    assert got["conversion"].std_error_pp < got["conversion"].plain_std_error_pp
    none = inference.adjusted_effect(spark.createDataFrame(rows).where("treatment = 1")).collect()
    assert [tuple(r) for r in none] == [("visit", *[None] * 6), ("conversion", *[None] * 6)]


def test_exposure_effect_of_full_exposure_is_the_plain_effect(spark, users):
    rows = spark.createDataFrame(users.assign(exposure=users.treatment))
    got = {r.outcome: r for r in inference.exposure_effect(rows).collect()}
    means = users.groupby("treatment")[["visit", "conversion"]].mean()
    for outcome, r in got.items():
        assert r.exposure_gap == 1 and r.effect_pp == pytest.approx(100 * (means[outcome][1] - means[outcome][0]))
    unseen = inference.exposure_effect(rows.withColumn("exposure", F.lit(0))).collect()
    assert [tuple(r) for r in unseen] == [(o, 0.0, None, None, None, None) for o in ("visit", "conversion")]
    assert [tuple(r) for r in inference.exposure_effect(rows.limit(0)).collect()] == [(o, *[None] * 5) for o in ("visit", "conversion")]


def brute_tree(rows: pd.DataFrame) -> dict:
    rows = rows[np.isfinite(rows[synthetic.FEATURES]).all(axis=1)]
    n, totals = len(rows), rows.treatment.value_counts()
    cuts = {f: sorted({np.sort(rows[f])[(j * n + 9) // 10 - 1] for j in range(1, 10)}) for f in synthetic.FEATURES}

    def uplift(part):
        return 100 * (part.conversion[part.treatment == 1].mean() - part.conversion[part.treatment == 0].mean())

    out, nodes = {}, {1: rows}
    while nodes:
        node, part = nodes.popitem()
        best = (0, None, None)
        for f in synthetic.FEATURES if node < 8 else ():
            for cut in cuts[f]:
                sides = part[part[f] <= cut], part[part[f] > cut]
                if all((s.treatment == arm).sum() >= 0.05 * totals[arm] for s in sides for arm in (0, 1)):
                    gain = len(sides[0]) * len(sides[1]) / len(part) ** 2 * (uplift(sides[0]) - uplift(sides[1])) ** 2
                    if gain > best[0] + 1e-12:
                        best = gain, f, cut
        out[node] = (*best[1:], len(part), pytest.approx(uplift(part)))
        if best[1]:
            nodes |= {2 * node: part[part[best[1]] <= best[2]], 2 * node + 1: part[part[best[1]] > best[2]]}
    return out


def test_tree_matches_trying_all_splits(spark, users):
    # Few different values make ties; f1 decides whom the ad helps.
    rows = users.assign(f4=users.f4.round(), f5=1.0, f6=users.f6.clip(lower=0))
    got = {r.node: tuple(r[1:]) for r in uplift_tree.uplift_tree(spark.createDataFrame(rows)).collect()}
    assert got == brute_tree(rows)
    assert got[1][0] == "f1" and abs(got[1][1]) < 0.3


def test_budget_is_spent_from_the_best_value_on(spark):
    scores = [(1, 0.5), (2, 0.4), (3, 0.4), (4, -0.1), (5, 0.9), (6, 0.1)]
    scored = spark.createDataFrame([(i, 0.5 + s / 2, 0.5 - s / 2, s) for i, s in scores], "unit_id long, p_treated double, p_control double, score double")
    prices = spark.createDataFrame([(1, 5), (2, 2), (3, 2), (4, 1), (5, 30), (6, 1)], "unit_id long, price int")
    choose = lambda budget: {r.unit_id: r.spent for r in campaigns.budget_policy(scored, prices, budget).collect()}
    assert choose(None) == {2: 2, 3: 4}
    # User 5 is next in value but too dear, so nobody after them is chosen.
    assert choose(30) == {2: 2, 3: 4, 1: 9, 6: 10} and choose(1) == {}
    doubled = campaigns.budget_policy(scored, prices.withColumn("price", F.col("price") * 2), 60)
    assert {r.unit_id for r in doubled.collect()} == {1, 2, 3, 6}
    trial = spark.createDataFrame([(1, 1, 1), (2, 1, 1), (3, 0, 1), (6, 0, 0), (4, 1, 1)], "unit_id long, treatment int, conversion int")
    assert tuple(campaigns.audience_gain(trial, doubled).first()) == (4, 1.0)


def test_test_groups_are_stable_and_independent(spark):
    scores = spark.range(4000).selectExpr("id AS unit_id", "'m' AS model_tag", "id % 7 / 7D AS p_treated", "0.5D AS p_control").unionByName(
        spark.range(5).selectExpr("id AS unit_id", "'m' AS model_tag", "id % 7 / 7D AS p_treated", "0.5D AS p_control")
    )
    one, two = ({r.unit_id: r for r in campaigns.policy_test_groups(scores, "m", test).collect()} for test in ("a", "b"))
    assert len(one) == 4000
    for group in ("policy", "treat all"):
        own = [i for i, r in one.items() if r.test_group == group]
        assert 0.45 < len(own) / 4000 < 0.55
        assert 0.45 < sum(two[i].test_group == "policy" for i in own) / len(own) < 0.55
    assert all(r.show_ad == (r.test_group == "treat all" or i % 7 / 7 > 0.5) for i, r in one.items())


def test_left_out_groups_are_counted_where_the_users_are(spark, users):
    scored = spark.createDataFrame(users).selectExpr("unit_id", "treatment", "conversion", "IF(unit_id % 2 = 0, 'a', 'b') AS model_tag", "f0 AS score", "0.5D AS p_treated", "0.5D AS p_control")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = campaigns.qini_uncertainty(scored)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    users_by_group = next(i for i, line in enumerate(plan) if "posexplode" in line)
    assert "BroadcastHashJoin" in next(line for line in reversed(plan[:users_by_group]) if "Join" in line)
