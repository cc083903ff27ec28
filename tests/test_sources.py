"""Raw CSV lines, the stored report bundle and scoring-request bodies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import synthetic
from tests.conftest import data_dir
from upliftkit.plans import analysis, tables
from upliftkit.schema import trial_schema
from upliftkit.sources import csv_export, report_store
from upliftkit.sources.trial import SchemaMismatch

HEADER = "f0,f1,f2,f3,f4,f5,f6,f7,f8,f9,f10,f11,treatment,conversion,visit,exposure"
GOOD = "1,2,3,4,5,6,7,8,9,10,11,12"

# Made-up export lines covering the kinds of damage a hand-edited CSV carries.
LINES = [
    (1, HEADER, "header"),
    (2, GOOD + ",1,0,1,0", "valid"),
    (3, GOOD + ",1.0,0,1,0\r", "valid"),
    (4, " 1 ,\t2,-3e2,+.5,5,6,7,8,9,10,11,12,0,0,0,0", "valid"),
    (5, "", "empty"),
    (6, "\r", "empty"),
    (7, GOOD + ",2,0,1,0", "invalid"),
    (8, GOOD + ",yes,0,1,0", "invalid"),
    (9, "NaN,2,3,4,5,6,7,8,9,10,11,12,1,0,1,0", "invalid"),
    (10, "inf,2,3,4,5,6,7,8,9,10,11,12,1,0,1,0", "invalid"),
    (11, "1e400,2,3,4,5,6,7,8,9,10,11,12,1,0,1,0", "invalid"),
    (12, "1,5,2,3,4,5,6,7,8,9,10,11,12,1,0,1,0", "invalid"),
    (13, GOOD + ",1,0,1", "invalid"),
    (14, "0x1p3,2,3,4,5,6,7,8,9,10,11,12,1,0,1,0", "invalid"),
    (15, "1d,2,3,4,5,6,7,8,9,10,11,12,1,0,1,0", "invalid"),
    (16, "−1,2,3,4,5,6,7,8,9,10,11,12,1,0,1,0", "invalid"),
    (17, GOOD + ",1,0,1,0\r\r", "invalid"),
    (18, HEADER + "\r", "header"),
    (19, GOOD + ",1,0,1,0", "valid"),
]


@pytest.fixture()
def lines(spark):
    rows = [(i, "export_a.csv" if i < 10 else "export_b.csv", i, text) for i, text, _ in LINES]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_line_kinds(lines):
    got = {r.line_id: r.kind for r in csv_export.classify_lines(lines).collect()}
    assert got == {i: kind for i, _, kind in LINES}


def test_typed_values_and_summary(lines, scratch_dir):
    csv_export.ingest(lines, f"{scratch_dir}/t", f"{scratch_dir}/q")
    spark = lines.sparkSession
    typed = {r.unit_id: r for r in spark.read.parquet(f"{scratch_dir}/t").collect()}
    assert sorted(typed) == [2, 3, 4, 19]
    assert typed[4].f0 == 1.0 and typed[4].f2 == -300.0 and typed[4].f3 == 0.5 and typed[3].treatment == 1
    quarantine = spark.read.parquet(f"{scratch_dir}/q").collect()
    assert {r.line_id for r in quarantine} == {i for i, _, k in LINES if k == "invalid"}
    assert all(r.reason for r in quarantine)
    summary = {r.file_name: r for r in csv_export.csv_load_summary(lines).collect()}
    total = sum(r.lines for r in summary.values())
    assert total == len(LINES)
    for r in summary.values():
        assert r.headers + r.empty + r.valid + r.invalid == r.lines


def test_rerun_gives_the_same_table(lines, scratch_dir):
    spark = lines.sparkSession
    csv_export.ingest(lines, f"{scratch_dir}/t", f"{scratch_dir}/q")
    first = sorted(spark.read.parquet(f"{scratch_dir}/t").collect())
    csv_export.ingest(lines, f"{scratch_dir}/t", f"{scratch_dir}/q")
    assert sorted(spark.read.parquet(f"{scratch_dir}/t").collect()) == first


@pytest.fixture(scope="module")
def report_lines(spark):
    return tables.report_lines(spark, data_dir("sf0.01"))


def test_result_table_keeps_row_labels(report_lines):
    rows = report_store.read_result_table(report_lines, "store/current", "corr.csv").collect()
    names = {r.column_name for r in rows}
    assert names == {"variable", "treatment", "visit", "conversion", "exposure"}
    assert {r.value for r in rows if r.column_name == "variable"} == {"treatment", "visit", "conversion", "exposure"}
    assert all(r.number is None for r in rows if r.column_name == "variable")


def test_header_only_and_missing_files(report_lines):
    assert report_store.read_result_table(report_lines, "store/broken", "conversion_rate.csv").count() == 0
    with pytest.raises(report_store.MissingReportFile, match="store/stale/corr.csv"):
        report_store.read_result_table(report_lines, "store/stale", "corr.csv")


def test_arm_metric_is_keyed_by_treatment(report_lines):
    rows = report_store.read_arm_metric(report_lines, "store/broken").collect()
    metrics = {(r.metric, r.treatment) for r in rows}
    assert ("visit_rate", 0) in metrics and ("visit_rate", 1) in metrics
    assert not any(m == "conversion_rate" for m, _ in metrics)


def test_bundle_never_mixes_locations(report_lines):
    for primary, where in (("store/current", "store/current"), ("store/stale", "local/precomputed"), ("store/broken", "local/precomputed")):
        rows = report_store.load_report_bundle(report_lines, primary, "local/precomputed").collect()
        assert {r.location for r in rows} == {where}
    current = report_store.load_report_bundle(report_lines, "store/current", "local/precomputed").collect()
    assert len(current) == 8
    with pytest.raises(report_store.MissingReportFile, match="store/broken/conversion_rate.csv"):
        report_store.load_report_bundle(report_lines, "store/stale", "store/broken")


# Made-up request bodies: each probes one rule of the endpoint's validation.
FEATURES = ", ".join(f'"f{i}": {i}.5' for i in range(12))
BODIES = [
    ("{" + FEATURES + "}", True),
    ("  {" + FEATURES + ', "note": "größe", "extra": [1, 2]}  ', True),
    ("{" + FEATURES.replace('"f3": 3.5', '"f3": " 3.5 "') + "}", True),
    ("{" + FEATURES.replace('"f3": 3.5', '"f3": 3') + "}", True),
    ("{" + FEATURES.replace('"f3": 3.5', '"f3": 1e300') + "}", True),
    ("{" + FEATURES.replace('"f3": 3.5', '"f3": 1e400') + "}", False),
    ("{" + FEATURES.replace('"f3": 3.5', '"f3": NaN') + "}", False),
    ("{" + FEATURES.replace('"f3": 3.5', '"f3": Infinity') + "}", False),
    ("{" + FEATURES.replace('"f3": 3.5', '"f3": null') + "}", False),
    ("{" + FEATURES.replace('"f3": 3.5', '"f3": true') + "}", False),
    ("{" + FEATURES.replace('"f3": 3.5', '"f3": "abc"') + "}", False),
    ("{" + FEATURES.replace('"f3": 3.5', '"f3": "0x10"') + "}", False),
    ("{" + FEATURES.replace('"f3"', '"F3"') + "}", False),
    ("{" + FEATURES.replace('"f3": 3.5, ', "") + "}", False),
    ('{"features": {' + FEATURES + "}}", False),
    ("[{" + FEATURES + "}]", False),
    ("{" + FEATURES[:40], False),
    ("", False),
]


@pytest.mark.parametrize("fault", [lambda df: df.drop("visit"), lambda df: df.withColumn("visit", F.col("visit").cast("long"))])
def test_one_faulty_file_fails_the_trial_table(spark, tmp_path, fault):
    good = spark.createDataFrame(synthetic.experiment(60), trial_schema()).coalesce(1)
    path = str(tmp_path / "ad_trial.parquet")
    good.write.parquet(path)
    assert analysis.read_trial_table(spark, str(tmp_path)).count() == 60
    fault(good).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="visit"):
        analysis.read_trial_table(spark, str(tmp_path))
