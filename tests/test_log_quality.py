"""Failing rows of the log checks are kept, and unusable tables stop the report."""

from __future__ import annotations

import os

import pytest

from parlastat import jobs
from parlastat.plans import log_quality
from parlastat.sources.tables import Tables


def test_failing_rows_are_kept(spark, data_root, out_dir):
    tables = os.path.join(data_root, "odd")
    for _ in range(2):  # a second run replaces the first one's rows
        report = {r["check_name"]: r["rows_failed"] for r in jobs.log_quality_report(spark, tables, out_dir).collect()}
    assert report["messages_repeated"] > 0
    for name, failed in report.items():
        assert spark.read.parquet(os.path.join(out_dir, "quarantine", name)).count() == failed


def test_unusable_tables_are_an_error(spark, data_root, out_dir):
    sessions = spark.read.parquet(os.path.join(data_root, "odd", "bot_sessions.parquet"))
    for name, rows, problem in [("empty", sessions.limit(0), "empty"), ("narrow", sessions.drop("day"), "lacks day")]:
        rows.write.parquet(os.path.join(out_dir, name, "bot_sessions.parquet"))
        with pytest.raises(ValueError, match=problem):
            log_quality.rows_per_table(Tables(spark, os.path.join(out_dir, name)))
