"""PCA projection against a brute-force NumPy computation, and the sample's membership."""

from __future__ import annotations

import numpy as np

from tests.conftest import data_dir
from tests.oracle import duck
from upliftkit.operators import projection
from upliftkit.plans import tables


def test_components_match_numpy(spark):
    trial = tables.trial(spark, data_dir("odd"))
    got = projection.pca_projection(trial).toPandas().set_index("unit_id").sort_index()
    rows = projection.valid_rows(trial).toPandas().set_index("unit_id").sort_index()
    x = rows[[f"f{i}" for i in range(12)]].to_numpy()
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:2]].T
    for v in top:
        if v[np.argmax(np.abs(v))] < 0:
            v *= -1
    want = xc @ top.T
    for j, name in enumerate(("PC1", "PC2")):
        tol = 1e-6 * want[:, j].std()
        assert np.abs(got[name].to_numpy() - want[:, j]).max() <= tol
    assert abs(got["PC1"].mean()) < 1e-9 * got["PC1"].std() + 1e-9
    assert abs(np.corrcoef(got["PC1"], got["PC2"])[0, 1]) < 1e-6


def test_sample_membership(spark):
    folder = data_dir("sf0.01")
    got = projection.projection_sample(tables.trial(spark, folder), 500).toPandas()
    want = duck(folder).execute(projection.PROJECTION_SAMPLE_MEMBERS_SQL.replace("LIMIT 5000", "LIMIT 500")).fetchdf()
    assert sorted(got["unit_id"]) == sorted(want["unit_id"])
