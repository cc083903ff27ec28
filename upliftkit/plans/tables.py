"""Loading the experiment's tables from a folder of Parquet tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from upliftkit.config import table_path
from upliftkit.schema import (
    ARM_SCORES_SCHEMA,
    CSV_LINES_SCHEMA,
    MODEL_FEATURES_SCHEMA,
    REPORT_LINES_SCHEMA,
    REQUEST_SCHEMA,
)
from upliftkit.sources.trial import read_table, read_trial_table


def trial(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trial_table(spark, table_path(data_dir, "ad_trial"))


def arm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "arm_scores"), ARM_SCORES_SCHEMA)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "model_features"), MODEL_FEATURES_SCHEMA)


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "trial_csv"), CSV_LINES_SCHEMA)


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "report_files"), REPORT_LINES_SCHEMA)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "score_requests"), REQUEST_SCHEMA)
