"""Feature drift and principal components on small made-up tables."""

from __future__ import annotations

import json

import numpy as np
import pytest

from tests.synthetic import FEATURES, experiment
from upliftkit.operators import checks, projection


def requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, body string")


def test_drift_matches_a_comparison_of_all_values(spark):
    trial = experiment(300)
    live = trial[FEATURES].iloc[100:200].copy()
    live["f2"] += 1.5
    # Made-up request bodies: valid ones, a redelivery, and one that is cut off.
    bodies = [(i, json.dumps(r)) for i, r in enumerate(live.to_dict("records"))]
    found = checks.feature_drift(spark.createDataFrame(trial), requests(spark, [*bodies, bodies[3], (999, '{"f0": 1')]))
    for r in found.collect():
        a = np.sort(trial[r.feature][np.isfinite(trial[r.feature])])
        b = np.sort(live[r.feature])
        at = np.concatenate([a, b])
        distance = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert (r.trial_values, r.request_values) == (len(a), len(b))
        assert (r.trial_median, r.request_median) == (a[(len(a) + 1) // 2 - 1], b[(len(b) + 1) // 2 - 1])
        assert r.distance == pytest.approx(distance)


def test_drift_without_requests(spark):
    found = checks.feature_drift(spark.createDataFrame(experiment(50)), requests(spark, [(1, "[]")])).collect()
    assert len(found) == 12
    assert all(r.request_values == 0 and r.request_median is None and r.distance is None for r in found)


def test_standardized_components(spark):
    trial = experiment(400)
    trial["f4"] = 0.1
    trial["f5"] = 3 * trial["f0"] + trial["f5"]
    df = spark.createDataFrame(trial)
    comps = projection.fit_components(projection.valid_rows(df), standardize=True)
    x = trial[FEATURES][np.isfinite(trial[FEATURES]).all(axis=1)].to_numpy()
    x = (x - x.mean(axis=0)) / np.where(np.arange(12) == 4, 1, x.std(axis=0, ddof=1))
    values = np.linalg.eigvalsh(np.cov(x.T))[::-1]
    rows = projection.component_loadings(df, comps, 12).collect()
    for j in range(12):
        own = [r for r in rows if r.component == j + 1]
        assert sum(r.loading**2 for r in own) == pytest.approx(1)
        assert own[0].variance_share == pytest.approx(values[j] / values.sum(), abs=1e-9)
    placed = projection.pca_projection(df, 3, comps=comps).toPandas()
    assert placed[["PC1", "PC2", "PC3"]].var().to_numpy() == pytest.approx(values[:3])
