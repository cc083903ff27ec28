"""Exact stratified split, class-balancing weights and feature validation."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from upliftkit.operators import prepare
from upliftkit.plans import tables


@pytest.fixture(scope="module")
def trial(spark):
    return tables.trial(spark, data_dir("sf0.01"))


def test_split_is_exact_and_stratified(trial):
    split = prepare.stratified_split(trial)
    n = trial.count()
    counts = {(r.conversion, r.split): r["count"] for r in split.groupBy("conversion", "split").count().collect()}
    test = sum(v for (c, s), v in counts.items() if s == "test")
    assert test == math.ceil(0.2 * n)
    for c in (0, 1):
        n_c = counts.get((c, "test"), 0) + counts.get((c, "train"), 0)
        share = test * n_c / n
        assert math.floor(share) <= counts.get((c, "test"), 0) <= math.ceil(share)
    assert split.select("unit_id").distinct().count() == n


def test_split_depends_only_on_ids(trial):
    a = {r.unit_id: r.split for r in prepare.stratified_split(trial).collect()}
    b = {r.unit_id: r.split for r in prepare.stratified_split(trial.repartition(5).orderBy(F.rand(7))).collect()}
    assert a == b


def test_weights_balance_classes_per_arm(trial):
    w = prepare.balanced_weights(trial)
    sums = w.groupBy("treatment", "conversion").agg(F.sum("weight").alias("s")).collect()
    arms = {r.treatment: r["count"] for r in trial.groupBy("treatment").count().collect()}
    for r in sums:
        assert r.s == pytest.approx(arms[r.treatment] / 2)


def test_validation_flags_first_bad_feature(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, *[1.0] * 12),
        (2, *[1.0] * 2, None, *[1.0] * 9),
        (3, *[1.0] * 10, nan, -inf),
        (4, *[1e308] * 12),
    ]
    schema = "unit_id long, " + ", ".join(f"f{i} double" for i in range(12))
    got = {r.unit_id: r for r in prepare.validate_features(spark.createDataFrame(rows, schema)).collect()}
    assert got[1].is_valid and got[1].first_bad is None and got[1].n_bad == 0
    assert got[2].first_bad == "f2" and got[2].n_bad == 1
    assert got[3].first_bad == "f10" and got[3].n_bad == 2
    assert got[4].is_valid


def test_feature_order_of_model_versions(spark):
    mf = tables.model_features(spark, data_dir("sf0.01"))
    assert prepare.model_feature_order(mf, "tl-2026-02-b")[:4] == ["f0", "f1", "f10", "f11"]
    with pytest.raises(prepare.UnknownModel):
        prepare.model_feature_order(mf, "no-such-model")


@pytest.mark.parametrize("labels", [[1], [0, 1, 1], [0] * 7, [0, 0, 0, 0, 1], [1] * 3 + [0] * 11])
def test_split_on_tiny_tables(spark, labels):
    df = spark.createDataFrame([(i * 7 + 1, y) for i, y in enumerate(labels)], "unit_id long, conversion int")
    rows = prepare.stratified_split(df).collect()
    n = len(labels)
    test = [r for r in rows if r.split == "test"]
    assert len(rows) == n and len(test) == math.ceil(0.2 * n)
    for c in set(labels):
        n_c = labels.count(c)
        share = len(test) * n_c / n
        got = sum(1 for r in test if r.conversion == c)
        assert math.floor(share) <= got <= math.ceil(share)


def test_quotas_are_exact_at_any_size():
    from upliftkit.operators.prepare import split_quotas

    assert split_quotas({0: 970_000_000_001, 1: 30_000_000_002}, 0.2) == {0: 194_000_000_001, 1: 6_000_000_000}
    assert split_quotas({0: 3, 1: 3}, 0.5) == {0: 1, 1: 2}
    assert split_quotas({}, 0.2) == {}


def test_split_takes_the_smallest_keys_in_few_jobs(spark, monkeypatch):
    # Made-up ids: some repeat, one is missing.
    ids = [None, *range(400), *[7] * 30]
    df = spark.createDataFrame([(u, int(i % 9 == 0)) for i, u in enumerate(ids)], "unit_id long, conversion int").repartition(3)
    spark.sparkContext.setJobGroup("split", "split")
    prepare.stratified_split(df)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("split")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 8
    keyed = df.select("conversion", "unit_id", prepare.split_key("unit_id", 42).alias("_h"))
    quotas = {r.conversion: (r["count"], r["count"] // 4) for r in df.groupBy("conversion").count().collect()}
    rows = sorted(keyed.collect(), key=lambda r: (r._h, r.unit_id is not None, r.unit_id or 0))
    want = {c: [(r._h, r.unit_id) for r in rows if r.conversion == c][n - 1] for c, (_, n) in quotas.items()}
    for keys in (10_000, 5):
        monkeypatch.setattr(prepare, "ORDERED_KEYS", keys)
        assert prepare.class_thresholds(keyed, "conversion", "unit_id", quotas) == want


def test_split_counts_classes_and_hashes_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(prepare, "ORDERED_KEYS", 100)
    df = spark.range(3000).selectExpr("id AS unit_id", "CAST(id % 9 = 0 AS INT) AS conversion")
    spark.sparkContext.setJobGroup("one-pass split", "split")
    split = prepare.stratified_split(df)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("one-pass split")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 4
    assert split.where("split = 'test'").count() == 600


def test_weights_leave_users_where_they_are(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        users = spark.range(400, numPartitions=8).selectExpr("id AS unit_id", "1 AS treatment", "CAST(id % 50 = 0 AS INT) AS conversion")
        parts = prepare.balanced_weights(users).groupBy(F.spark_partition_id()).count().collect()
        assert sorted(r["count"] for r in parts) == [50] * 8
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
