"""Stored daily summaries of the scoring endpoint's users, against exact counts of the request table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_dir
from upliftkit.operators import checks, daily_users
from upliftkit.plans import tables
from upliftkit.schema import FEATURES


def test_a_reloaded_day_without_valid_requests_goes(spark, tmp_path):
    requests = tables.score_requests(spark, data_dir("sf0.001"))
    daily_users.add_days(requests, str(tmp_path / "s"))
    assert daily_users.daily_profile(spark, str(tmp_path / "s")).count() > 5
    daily_users.add_days(requests.withColumn("body", F.lit("{}")), str(tmp_path / "s"))
    assert daily_users.daily_profile(spark, str(tmp_path / "s")).count() == 0


def test_medians_are_the_lower_ones(spark):
    rows = spark.createDataFrame([(3.0, 1.0), (1.0, 1.0), (2.0, float("nan")), (4.0, None), (None, 2.0)], "f0 double, f1 double").withColumn("f2", F.lit(None).cast("double"))
    assert checks.feature_medians(rows, ["f0", "f1", "f2"]) == {"f0": (2.0, 0.5), "f1": (1.0, 2 / 3)}


def test_ranks_are_exact_though_few_values_are_sorted(spark):
    rng = np.random.default_rng(3)
    users = pd.DataFrame({"f0": rng.normal(size=20_000), "f1": 12 + rng.normal(size=20_000) / 1e6, "f2": np.where(rng.random(20_000) < 0.5, -0.0, -rng.random(20_000))})
    rows = spark.createDataFrame(users)
    ordered = {f: np.sort(users[f]) + 0.0 for f in users}
    deciles = {f: sorted({float(v[-(-k * len(v) // 10) - 1]) for k in range(1, 10)}) for f, v in ordered.items()}
    medians = {f: (float(v[9_999]), float((v <= v[9_999]).mean())) for f, v in ordered.items()}
    assert checks.feature_deciles(rows, list(users)) == deciles
    assert checks.feature_medians(rows, list(users)) == medians
    assert checks._value_counts(rows, ["f0"], {}).count() < 10_000
