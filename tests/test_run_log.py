"""The run log: whole runs only, dashboards from stored values, and reruns that compute only what has changed."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from parlastat import jobs
from parlastat.plans.dashboard import DASHBOARD_CODES
from parlastat.sources import run_log
from parlastat.sources.run_log import Measured, append_run, read_runs

APRIL = dt.date(2026, 4, 1)


def values(table) -> dict:
    return {(r["period"], r["code"]): (r["value"], r["text_value"]) for r in table.collect()}


@pytest.fixture()
def tables(spark, sf0001, out_dir) -> str:
    """Links to the smallest tables, so that a test can leave some out or replace them."""
    folder = os.path.join(out_dir, "tables")
    os.mkdir(folder)
    for name in os.listdir(sf0001):
        os.symlink(os.path.join(sf0001, name), os.path.join(folder, name))
    return folder


def test_a_stopped_run_stays_invisible(spark, out_dir):
    log = os.path.join(out_dir, "log")
    assert read_runs(spark, log).count() == 0
    append_run(spark, log, APRIL, [Measured("D2", 5.0), Measured("D11", None, "1. Bins")])
    # Made up: a run of three values of which only one was written.
    left = spark.createDataFrame([("D2", APRIL, dt.datetime(2099, 1, 1), 7, 6.0, None, None, 3)], run_log.RUN_SCHEMA)
    left.write.parquet(os.path.join(log, "run=7"))
    assert sorted((r["indicator"], r["value"], r["text_value"]) for r in read_runs(spark, log).collect()) == [
        ("D11", None, "1. Bins"), ("D2", 5.0, None)]


def test_jobs_log_their_runs_and_the_stored_dashboard_shows_them(spark, sf0001, out_dir):
    jobs.users_conversations_monthly(spark, sf0001, "2026-04", out_dir=out_dir)
    jobs.availability_monthly(spark, sf0001, "2026-03", out_dir=out_dir)
    result = jobs.users_conversations_monthly(spark, sf0001, "2026-04", out_dir=out_dir).first()
    board = values(jobs.stored_kpi_dashboard(spark, out_dir))
    assert len(board) == 32
    assert board[APRIL, "D2"] == (result["conversations"], None) and board[APRIL, "D5"] == (None, "-")
    runs = read_runs(spark, os.path.join(out_dir, "kpi_runs.parquet"))
    assert runs.count() == 5 and runs.select("run_id").distinct().count() == 3


def test_missing_tables_and_snapshots_cost_only_their_indicators(spark, tables):
    whole = {r["code"]: r["value"] for r in jobs.kpi_dashboard_monthly(spark, tables).collect()}
    os.unlink(os.path.join(tables, "status_pages.parquet"))
    catalog = spark.read.parquet(os.path.join(tables, "rule_catalog.parquet"))
    last = catalog.agg({"snapshot": "max"}).first()[0]
    catalog.where(catalog.snapshot == last).write.parquet(os.path.join(tables, "rule_catalog"))
    os.unlink(os.path.join(tables, "rule_catalog.parquet"))
    board = {r["code"]: (r["value"], r["text_value"]) for r in jobs.kpi_dashboard_monthly(spark, tables).collect()}
    assert list(board) == DASHBOARD_CODES
    assert {code for code, row in board.items() if row == (None, "-")} == {"D7", "D8", "D9", "D10", "D12", "D17"}
    for code in ("D2", "D3", "D4", "D5", "D6", "D13", "D14", "D15", "D16"):
        assert board[code] == (whole[code], None)


def test_report_run_equals_the_monthly_dashboards_and_reruns_only_changes(spark, tables, out_dir, monkeypatch):
    root = os.path.join(out_dir, "report")
    first = values(jobs.monthly_report_run(spark, tables, out_dir=root))
    assert len(first) % 16 == 0 and {period for period, _ in first} >= {dt.date(2026, 3, 1), APRIL}
    april = jobs.kpi_dashboard_monthly(spark, tables, "2026-04").collect()
    assert {(APRIL, r["code"]): (r["value"], r["text_value"]) for r in april} == {k: v for k, v in first.items() if k[0] == APRIL}

    computed = []
    measure = jobs._measure

    def watched(spark, tables_dir, p, groups, inputs):
        computed.extend(code for group in groups for code in group.codes)
        return measure(spark, tables_dir, p, groups, inputs)

    monkeypatch.setattr(jobs, "_measure", watched)
    monkeypatch.setattr(jobs.tr, "months_with_sessions", None)  # not called again
    assert values(jobs.monthly_report_run(spark, tables, out_dir=root)) == first and not computed
    pages = spark.read.parquet(os.path.join(tables, "status_pages.parquet")).limit(0)
    os.unlink(os.path.join(tables, "status_pages.parquet"))
    pages.write.parquet(os.path.join(tables, "status_pages.parquet"))
    changed = values(jobs.monthly_report_run(spark, tables, out_dir=root))
    assert set(computed) == {"D17"} and changed[APRIL, "D17"] == (None, "-") and changed[APRIL, "D2"] == first[APRIL, "D2"]


def test_summary_of_the_non_understanding_rate_is_json(spark, sf0001, out_dir):
    result = jobs.non_understanding_monthly(spark, sf0001, out_dir=out_dir).first()
    stored = spark.read.json(os.path.join(out_dir, "understanding_summary", "period=2026-04-01")).first()
    assert stored["d13"] == result["d13"] and stored["shares_ok"] == result["shares_ok"]
