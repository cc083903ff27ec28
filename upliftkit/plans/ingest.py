"""Ingestion jobs: the raw CSV export, the stored report bundle and scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from upliftkit.config import scratch_path, stream_path
from upliftkit.operators import checks, daily_users
from upliftkit.plans import tables
from upliftkit.sources import csv_export, report_store, requests
from upliftkit.streaming import requests as streams


def ingest_trial_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert the export lines to the typed experiment table; returns the written table.

    Invalid lines go to a quarantine table next to it. Without ``out_dir`` the
    tables are written under the session's checkpoint folder.
    """
    base = out_dir or scratch_path(spark, "trial-ingest")
    csv_export.ingest(tables.csv_lines(spark, data_dir), f"{base}/ad_trial", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/ad_trial")


def csv_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_export.csv_load_summary(tables.csv_lines(spark, data_dir))


def read_result_table(
    spark: SparkSession, data_dir: str, location: str = "store/current", file_name: str = "corr.csv"
) -> DataFrame:
    return report_store.read_result_table(tables.report_lines(spark, data_dir), location, file_name)


def read_arm_metric(spark: SparkSession, data_dir: str, location: str = "store/current") -> DataFrame:
    return report_store.read_arm_metric(tables.report_lines(spark, data_dir), location)


def load_report_bundle(
    spark: SparkSession, data_dir: str, primary: str = "store/stale", fallback: str = "local/precomputed"
) -> DataFrame:
    return report_store.load_report_bundle(tables.report_lines(spark, data_dir), primary, fallback)


def load_report_tables(
    spark: SparkSession, data_dir: str, primary: str = "store/stale", fallback: str = "local/precomputed"
) -> DataFrame:
    return report_store.load_report_tables(tables.report_lines(spark, data_dir), primary, fallback)


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_score_requests(tables.score_requests(spark, data_dir))


def request_error_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running per-client request counts over the request stream; returns the final counts."""
    base = out_dir or scratch_path(spark, "request-errors")
    streams.request_error_counts(spark, stream_path(data_dir, "score_requests"), f"{base}/counts", f"{base}/checkpoint")
    return streams.read_counts(spark, f"{base}/counts", streams.ERROR_COUNTS)


def client_drift_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clients and days whose scoring requests no longer look like the experiment's users, from the request stream."""
    medians = checks.feature_medians(tables.trial(spark, data_dir))
    base = out_dir or scratch_path(spark, "drift")
    streams.count_low_features(spark, stream_path(data_dir, "score_requests"), medians, f"{base}/counts", f"{base}/checkpoint")
    return streams.drift_alerts(spark, f"{base}/counts", medians)


def daily_profile(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Different users of the scoring endpoint by day and to date; ``store`` keeps a summary of each day."""
    store = store or scratch_path(spark, "daily-users")
    daily_users.add_days(tables.score_requests(spark, data_dir), store)
    return daily_users.daily_profile(spark, store)
