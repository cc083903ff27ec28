"""Decision rules of the endpoint: recommendation, segments, rounding order."""

from __future__ import annotations

import pytest

from upliftkit.operators import scores

# (p_treated, p_control, recommend, segment): boundary cases of the ordered rules.
CASES = [
    (0.081558, 0.087148, False, "Lost Cause"),
    (0.804435, 0.824758, False, "Sleeping Dog / Do Not Target"),
    (0.30, 0.10, True, "Persuadable"),
    (0.001, 0.0, True, "Lost Cause"),
    (0.5005, 0.5, True, "Neutral / Low Impact"),
    (0.2, 0.2, False, "Neutral / Low Impact"),
    (0.10, 0.20, False, "Neutral / Low Impact"),
    (0.10, 0.25, False, "Sleeping Dog / Do Not Target"),
]


@pytest.fixture()
def stored(spark):
    rows = [(i, "m", pt, pc) for i, (pt, pc, _, _) in enumerate(CASES)]
    rows += [(100, "m", None, 0.3), (101, "m", float("nan"), 0.3), (0, "m", CASES[0][0], CASES[0][1])]
    return spark.createDataFrame(rows, "unit_id long, model_tag string, p_treated double, p_control double")


def test_segments_and_recommendations(stored):
    got = {r.unit_id: r for r in scores.score_given_probabilities(stored).collect()}
    for i, (_, _, rec, seg) in enumerate(CASES):
        assert got[i].recommend_show_ad is rec, i
        assert got[i].segment == seg, i
    assert len(got) == len(CASES) + 2, "repeated (unit_id, model_tag) rows count once"
    for i in (100, 101):
        assert got[i].segment is None and got[i].recommend_show_ad is None and got[i].uplift_score is None


def test_rounding_comes_after_decisions(stored):
    got = {r.unit_id: r for r in scores.score_given_probabilities(stored).collect()}
    assert got[1].uplift_score == pytest.approx(-0.020323, abs=2e-6)
    assert got[1].p_treated == 0.804435


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([(1, "m", 0.3, 0.2)], "unit_id long, model_tag string, p_treated double, p_control double")
    r = scores.recommend_treatment(df, threshold=0.1 + 1e-12).collect()[0]
    assert r.recommend_show_ad is False


def test_segment_mix_counts_each_unit_once(stored):
    mix = {(r.model_tag, r.segment): (r.users, r.recommended) for r in scores.segment_mix(stored).collect()}
    assert sum(u for u, _ in mix.values()) == len(CASES)
    assert mix[("m", "Lost Cause")] == (2, 1)
