"""Approximate evaluation for very large holdouts: no exact global sort.

Both operators cut the score range at approximate quantiles (Greenwald-Khanna
sketches through ``percentile_approx``), assign rows to buckets with MLlib's
``Bucketizer`` (a binary search per row, in the JVM), and aggregate per
bucket. Only the bucket table, whose size is the ``n_buckets`` parameter,
reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upliftkit.operators.evaluation import QINI_PCTS, _arm_score


def _splits(edges) -> list[float]:
    """Bucket bounds in which every edge value has a bucket of its own.

    A score that many rows share is an edge, so its ties never mix with its
    neighbours; what lies between two edges is a small share of the rows.
    """
    inner = {float(e) for e in edges if e is not None and math.isfinite(e)}
    inner |= {up for e in inner if math.isfinite(up := math.nextafter(e, math.inf))}
    return [-math.inf, *sorted(inner), math.inf]


def approx_auc_by_arm(scored: DataFrame, n_buckets: int = 4000, accuracy: int = 100_000) -> DataFrame:
    """``(treatment, auc)``: per-arm ROC AUC from per-bucket class counts.

    Equal scores always share a bucket, so tied pairs count one half exactly
    as in the exact AUC; only distinct scores merged into one bucket are
    treated as ties, which with equal-count buckets moves the AUC by about
    ``1 / n_buckets``.
    """
    qs = [i / n_buckets for i in range(1, n_buckets)]
    s = _arm_score(scored).alias("s")
    base = scored.select(F.col("treatment").cast("int").alias("treatment"), s, F.col("conversion"))
    edges = {r.treatment: r.e for r in base.groupBy("treatment").agg(F.percentile_approx("s", qs, accuracy).alias("e")).collect()}
    parts = []
    for arm, e in edges.items():
        rows = base.where(F.col("treatment") == arm)
        bucketed = Bucketizer(splits=_splits(e), inputCol="s", outputCol="_b", handleInvalid="keep").transform(rows)
        parts.append(bucketed)
    if not parts:
        return scored.sparkSession.createDataFrame([], "treatment int, auc double")
    allb = parts[0]
    for p in parts[1:]:
        allb = allb.unionByName(p)
    per = allb.groupBy("treatment", "_b").agg(
        F.count_if(F.col("conversion") == 1).alias("pos"), F.count_if(F.col("conversion") != 1).alias("neg")
    )
    from pyspark.sql import Window

    w = Window.partitionBy("treatment").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(w), F.lit(0))
    contrib = per.select("treatment", "pos", "neg", (F.col("pos") * (below + F.col("neg") / F.lit(2.0))).alias("c"))
    a = contrib.groupBy("treatment").agg(F.sum("c").alias("c"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("c") / (F.col("p").cast("double") * F.col("n")))
    return a.select("treatment", auc.alias("auc"))


def _sums(df: DataFrame, cond) -> tuple[int, int, int, int, int]:
    t, y = F.col("treatment"), F.col("conversion")
    r = df.agg(
        F.count_if(cond).alias("n"),
        F.count_if(cond & (t == 1)).alias("nt"),
        F.count_if(cond & (t == 0)).alias("nc"),
        F.count_if(cond & (t == 1) & (y == 1)).alias("yt"),
        F.count_if(cond & (t == 0) & (y == 1)).alias("yc"),
    ).collect()[0]
    return r.n, r.nt, r.nc, r.yt, r.yc


def _q(nt, nc, yt, yc) -> float:
    return yt - (yc * nt / nc if nc > 0 else 0.0)


def approx_qini_table(
    scored: DataFrame, pcts=QINI_PCTS, n_buckets: int = 4000, accuracy: int = 100_000, rel_error: float = 0.001
) -> DataFrame:
    """``(top_pct, incremental_conversions, random_baseline, qini_over_random)`` without a global sort.

    Each cutoff ``k = (p * (N - 1)) div 100 + 1`` is replaced by a prefix
    ``k'`` of the exact ranking with ``|k' - k| <= ceil(rel_error * N)``:
    a bucket boundary of the score when one is close enough, otherwise a
    split inside the bucket: rows scoring above its lowest score, then the
    tied rows up to an approximate quantile of ``unit_id`` (ties are ordered
    by ``unit_id``). ``Q(N)`` and the random line are exact.
    """
    spark = scored.sparkSession
    base = scored.select("unit_id", "score", "treatment", "conversion").persist()
    try:
        n = base.count()
        if n == 0:
            return spark.createDataFrame([], "top_pct int, incremental_conversions double, random_baseline double, qini_over_random double")
        tol = math.ceil(rel_error * n)
        qs = [i / n_buckets for i in range(1, n_buckets)]
        edges = base.agg(F.percentile_approx("score", qs, accuracy).alias("e")).collect()[0].e
        splits = _splits(edges)
        t, y = F.col("treatment"), F.col("conversion")
        bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="_b").transform(base)
        per = bucketed.groupBy("_b").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(t == 1).alias("nt"),
            F.count_if(t == 0).alias("nc"),
            F.count_if((t == 1) & (y == 1)).alias("yt"),
            F.count_if((t == 0) & (y == 1)).alias("yc"),
            F.min("score").alias("lo"),
        ).collect()
        per = sorted(per, key=lambda r: -r._b)
        prefix = [(0, 0, 0, 0, 0)]
        for r in per:
            a = prefix[-1]
            prefix.append((a[0] + r.n, a[1] + r.nt, a[2] + r.nc, a[3] + r.yt, a[4] + r.yc))
        total = prefix[-1]
        q_total = _q(*total[1:])
        out = []
        for p in pcts:
            k = (p * (n - 1)) // 100 + 1
            if p >= 100 or k >= n:
                out.append((p, q_total))
                continue
            idx = next(i for i in range(1, len(prefix)) if prefix[i][0] >= k)
            before, after = prefix[idx - 1], prefix[idx]
            if k - before[0] <= tol:
                out.append((p, _q(*before[1:])))
                continue
            if after[0] - k <= tol:
                out.append((p, _q(*after[1:])))
                continue
            bucket = per[idx - 1]
            in_bucket = bucketed.where(F.col("_b") == bucket._b)
            above = _sums(in_bucket, F.col("score") > F.lit(bucket.lo))
            need = k - before[0] - above[0]
            ties = in_bucket.where(F.col("score") == F.lit(bucket.lo))
            if need <= 0:
                got = tuple(before[i] + above[i] for i in range(5))
                out.append((p, _q(*got[1:])))
                continue
            n_ties = bucket.n - above[0]
            cut = ties.agg(F.percentile_approx("unit_id", min(1.0, need / n_ties), accuracy).alias("u")).collect()[0].u
            part = _sums(ties, F.col("unit_id") <= F.lit(cut))
            got = tuple(before[i] + above[i] + part[i] for i in range(5))
            out.append((p, _q(*got[1:])))
    finally:
        base.unpersist()
    rows = [(int(p), float(q), float(q_total * p / 100), float(q - q_total * p / 100)) for p, q in out]
    return spark.createDataFrame(rows, "top_pct int, incremental_conversions double, random_baseline double, qini_over_random double")
