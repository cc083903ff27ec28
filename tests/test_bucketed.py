"""Tables kept in buckets: joins without an exchange, and new data."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from upliftkit.plans import analysis
from upliftkit.sources.bucketed import in_buckets


@pytest.fixture()
def only_sort_merge_joins(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_joining_the_holdout_moves_no_rows(spark, only_sort_merge_joins):
    folder = data_dir("sf0.001")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan(analysis.join_holdout_scores(spark, folder))
    stored = analysis.bucketed_holdout(spark, folder, buckets=6)
    assert "Exchange" not in plan(stored) and "SortMergeJoin" in plan(stored)
    tag = stored.first().model_tag
    one = stored.where(stored.model_tag == tag).drop("model_tag")
    assert sorted(one.collect()) == sorted(analysis.join_holdout_scores(spark, folder, tag).collect())


def test_a_table_is_stored_again_only_when_its_files_change(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    spark.range(100).write.parquet(path)
    read = lambda: in_buckets(spark.read.parquet(path), "numbers", "id", 4)
    first = read()
    assert sorted(first.inputFiles()) == sorted(read().inputFiles()) and len(first.inputFiles()) == 4
    spark.range(100, 120).write.mode("append").parquet(path)
    assert read().count() == 120 and first.count() == 100
