"""Jobs around the learner: retraining, recovery from interrupted saves, cross-fitting, importance and the funnel models."""

from __future__ import annotations

import os
import threading
from dataclasses import replace

import pytest

from tests import synthetic
from upliftkit.operators import evaluation
from upliftkit.schema import trial_schema


def store(spark, users, folder):
    """Write ``users`` as the folder's experiment table."""
    spark.createDataFrame(users, trial_schema()).write.parquet(f"{folder}/ad_trial.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    store(spark, synthetic.experiment(1500), path)
    return path


def test_tables_of_tiny_rankings(spark):
    rows = [(1, 1, 1, 0.3), (2, 0, 1, 0.2), (3, 1, 0, 0.1)]
    for n in (0, 1, 2, 3):
        scored = spark.createDataFrame(rows[:n], "unit_id long, treatment int, conversion int, score double")
        tables = evaluation.tables_of_ranking(evaluation.rank_and_bin(scored))
        if n:
            assert sorted(tables["qini_table"].collect()) == sorted(evaluation.qini_table(scored).collect())
            assert sorted(tables["policy_table"].collect()) == sorted(evaluation.policy_table(scored).collect())
        assert tables["uplift_by_bin"].count() == n
