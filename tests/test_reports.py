"""Stored report tables: loading with the fallback, replacing a bundle, and strict request bodies."""

from __future__ import annotations

import json

import pytest

from upliftkit.sources import report_store

LINES = "location string, file_name string, line_no int, line string"


def _files(location, **changes):
    rows = []
    for name, file_name in report_store.BUNDLE_FILES.items():
        text = changes.get(name, ["treatment,rate", "0,1.5\r", "", "1,2.5"])
        rows += [(location, file_name, i + 1, line) for i, line in enumerate(text or [])]
    return rows


def _load(spark, *rows):
    lines = spark.createDataFrame([r for part in rows for r in part], LINES)
    return report_store.load_report_tables(lines, "a", "b").collect()


def test_all_tables_come_from_one_location(spark):
    got = _load(spark, _files("a", corr=[",x", "y,1"]), _files("b"))
    assert {r.location for r in got} == {"a"} and len({r.table_name for r in got}) == 8
    corr = {(r.line_no, r.column_name, r.value) for r in got if r.table_name == "corr"}
    assert corr == {(2, "variable", "y"), (2, "x", "1")}
    rate = {(r.line_no, r.column_name, r.value) for r in got if r.table_name == "visit_rate"}
    assert rate == {(2, "treatment", "0"), (2, "rate", "1.5"), (4, "treatment", "1"), (4, "rate", "2.5")}


@pytest.mark.parametrize("broken", [None, ["treatment,rate"], ["treatment,rate", "1,2,3"]])
def test_one_failing_table_moves_the_whole_bundle(spark, broken):
    got = _load(spark, _files("a", visit_rate=broken), _files("b", pca_df=None))
    assert {r.location for r in got} == {"b"} and len({r.table_name for r in got}) == 7
    with pytest.raises(report_store.MissingReportFile, match="b/visit_rate.csv"):
        _load(spark, _files("a", corr=None), _files("b", visit_rate=broken))


def test_a_written_bundle_loads_and_survives_a_broken_rewrite(spark, tmp_path):
    folder = str(tmp_path)
    tables = {t: spark.createDataFrame([(0, 1.5)], "treatment int, rate double") for t in report_store.BUNDLE_FILES}
    report_store.write_bundle(tables, folder)
    broken = tables | {"corr": spark.sql("SELECT CAST(raise_error('stopped') AS STRING) AS x")}
    with pytest.raises(Exception, match="stopped"):
        report_store.write_bundle(broken, folder)
    lines = report_store.bundle_lines(spark, folder, "mine")
    got = report_store.load_report_tables(lines, "mine", "none").collect()
    assert {r.location for r in got} == {"mine"} and len({r.table_name for r in got}) == 8
    counts = report_store.load_report_bundle(lines, "mine", "none").collect()
    assert {r.n_rows for r in counts} == {1} and len(counts) == 8
