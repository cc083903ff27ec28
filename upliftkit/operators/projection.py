"""Principal-component projection of the features, and a labelled sample of it for charts.

The covariance matrix comes from one global aggregation of Spark's
numerically stable ``covar_samp`` over the valid rows; its eigenvectors (a
12 x 12 problem, sized by the number of features, not by the data) are found
with NumPy on the driver; the projection is then a per-row linear expression
with literal coefficients, inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from upliftkit.functions.sql import finite, q, run
from upliftkit.schema import DEFAULT_ROLES, Roles


@dataclass(frozen=True)
class Components:
    """Feature means and scales, and unit principal directions (rows), largest variance first."""

    features: tuple[str, ...]
    means: np.ndarray
    scales: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray

    def project_sql(self, k: int = 2) -> list[str]:
        """The first ``k`` components, ``PC1`` to ``PCk``, as SQL linear expressions of the centred features."""
        out = []
        for j in range(k):
            terms = " + ".join(
                f"({q(f)} - ({float(m)!r}D)) * ({float(w)!r}D)" for f, m, w in zip(self.features, self.means, self.vectors[j] / self.scales)
            )
            out.append(f"{terms} AS PC{j + 1}")
        return out


def valid_rows(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Rows whose features are all finite and non-null."""
    return run(df, f"SELECT * FROM {{t}} WHERE {' AND '.join(finite(q(f)) for f in roles.features)}")


def fit_components(df: DataFrame, roles: Roles = DEFAULT_ROLES, standardize: bool = False) -> Components:
    """Principal directions of the features of ``df`` (already restricted to valid rows).

    Two aggregations: the means, then sums of products of the centred
    features (centring first keeps the sums free of cancellation). Features
    are centred, not scaled, unless ``standardize``; a constant feature has no
    part in any direction with variance. Each direction is signed so that its
    entry of largest absolute value is positive.
    """
    feats = list(roles.features)
    d = len(feats)
    first = run(df, f"SELECT count(1) AS n, {', '.join(f'IF(min({q(f)}) = max({q(f)}), min({q(f)}), avg({q(f)})) AS m{i}' for i, f in enumerate(feats))} FROM {{t}}").collect()[0]
    n = first["n"]
    means = np.array([first[f"m{i}"] if first[f"m{i}"] is not None else 0.0 for i in range(d)], dtype=float)
    centred = [f"({q(f)} - ({float(m)!r}D))" for f, m in zip(feats, means)]
    sums = [f"sum({centred[i]} * {centred[j]}) AS c{i}_{j}" for i in range(d) for j in range(i, d)]
    r = run(df, f"SELECT {', '.join(sums)} FROM {{t}}").collect()[0]
    cov = np.zeros((d, d))
    if n and n > 1:
        for i in range(d):
            for j in range(i, d):
                v = r[f"c{i}_{j}"]
                cov[i, j] = cov[j, i] = 0.0 if v is None else v / (n - 1)
    scales = np.ones(d)
    if standardize:
        scales = np.sqrt(np.diag(cov))
        scales[scales == 0] = 1.0
        cov = cov / np.outer(scales, scales)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order].T
    for j in range(d):
        if vecs[j][np.argmax(np.abs(vecs[j]))] < 0:
            vecs[j] = -vecs[j]
    return Components(tuple(feats), means, scales, vecs, vals)


def component_loadings(df: DataFrame, comps: Components, k: int = 3) -> DataFrame:
    """``(component, feature, loading, variance_share)`` of the first ``k`` components; ``df`` only gives the session."""
    total = float(comps.variances.sum())
    rows = [
        (j + 1, f, float(w), float(comps.variances[j]) / total if total else None)
        for j in range(k)
        for f, w in zip(comps.features, comps.vectors[j])
    ]
    return df.sparkSession.createDataFrame(rows, "component int, feature string, loading double, variance_share double")


def pca_projection(
    df: DataFrame, k: int = 2, roles: Roles = DEFAULT_ROLES, standardize: bool = False, comps: Components | None = None
) -> DataFrame:
    """``(unit_id, PC1, ..., PCk)`` for every row with finite features; repeats included.

    The components are fitted on these rows unless ``comps`` gives them.
    """
    rows = valid_rows(df, roles)
    comps = comps or fit_components(rows, roles, standardize)
    return run(rows, f"SELECT {q(roles.unit_id)}, {', '.join(comps.project_sql(k))} FROM {{t}}")


def projection_sample(df: DataFrame, n: int = 5000, seed: int = 42, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``(unit_id, f0, f1, PC1, PC2, conversion)`` for a fixed-size reproducible sample.

    The sample is the ``n`` valid rows with the smallest sampling key
    (lowercase hex MD5 of ``'<seed>:<unit_id>'``, ties by ``unit_id``); the
    components are fitted on all valid rows. Choosing the ``n`` smallest keys
    is a bounded top-k: each task keeps at most ``n`` rows.
    """
    rows = valid_rows(df, roles)
    comps = fit_components(rows, roles)
    uid = q(roles.unit_id)
    f0, f1 = q(roles.features[0]), q(roles.features[1])
    return run(
        rows,
        f"SELECT {uid}, {f0}, {f1}, {', '.join(comps.project_sql(2))}, CAST({q(roles.label)} AS INT) AS conversion "
        f"FROM {{t}} ORDER BY md5(concat('{seed}:', CAST({uid} AS STRING))), {uid} LIMIT {int(n)}",
    )


# Reference SQL (DuckDB) for the sample's membership and raw columns.

PROJECTION_SAMPLE_MEMBERS_SQL = """
SELECT unit_id, f0, f1, conversion FROM ad_trial
WHERE """ + " AND ".join(f"f{i} IS NOT NULL AND isfinite(f{i})" for i in range(12)) + """
ORDER BY md5('42:' || CAST(unit_id AS VARCHAR)), unit_id LIMIT 5000
"""
