"""Report bundle round trip, and approximate profiling against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from upliftkit.operators import profile, projection
from upliftkit.plans import analysis, tables
from upliftkit.sources import report_store


def test_bundle_round_trip(spark, scratch_dir):
    folder = data_dir("sf0.01")
    out = f"{scratch_dir}/bundle"
    counts = {r.table_name: r.n_rows for r in analysis.build_report_bundle(spark, folder, out_dir=out).collect()}
    valid = projection.valid_rows(tables.trial(spark, folder)).count()
    assert counts == {
        "visit_rate": 2, "conversion_rate": 2, "conv_given_visit": 2, "corr": 4,
        "pca_df": min(5000, valid), "decile_table": 5, "qini_table": 10, "policy_table": 7,
    }
    stored = report_store.read_bundle(spark, out)
    want = sorted(analysis.qini_table(spark, folder).collect())
    got = sorted(stored["qini_table"].collect())
    for a, b in zip(got, want):
        assert a.top_pct == b.top_pct and a.incremental_conversions == pytest.approx(b.incremental_conversions)
    first = report_store.current_bundle(spark, out)
    analysis.build_report_bundle(spark, folder, out_dir=out)
    assert report_store.current_bundle(spark, out) != first


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_approx_distinct_within_two_percent(spark, scale):
    trial = tables.trial(spark, data_dir(scale))
    exact = trial.select(*[f"f{i}" for i in range(12)]).distinct().count()
    got = profile.approx_distinct_feature_vectors(trial).collect()[0]
    assert got.n_rows == trial.count()
    assert abs(got.approx_distinct - exact) <= 0.02 * exact


def test_approx_quantiles_rank_error(spark):
    trial = tables.trial(spark, data_dir("sf0.01"))
    got = profile.approx_feature_quantiles(trial).collect()
    for r in got:
        col = F.col(r.feature)
        finite = trial.where(col.isNotNull() & ~F.isnan(col) & (F.abs(col) < float("inf")))
        n = finite.count()
        below = finite.where(col <= r.value).count()
        above = finite.where(col >= r.value).count()
        assert below >= (r.quantile - 0.001) * n and above >= (1 - r.quantile - 0.001) * n, r
