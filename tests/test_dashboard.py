"""The indicator table, its completeness, and idempotent indicator upserts."""

from __future__ import annotations

import datetime as dt
import os

from parlastat import jobs
from parlastat.plans.dashboard import DASHBOARD_CODES
from parlastat.sources.sinks import read_kpis


def _one(df, col):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][col]


def test_dashboard_rows_agree_with_each_indicator(spark, sf001):
    board = {r["code"]: (r["value"], r["text_value"]) for r in jobs.kpi_dashboard_monthly(spark, sf001).collect()}
    assert list(board) == DASHBOARD_CODES
    uc = jobs.users_conversations_monthly(spark, sf001).first()
    assert board["D2"][0] == uc["conversations"] and board["D3"][0] == uc["users"]
    causes = {r["starting_cause"]: r["sessions"] for r in jobs.push_opened_sessions_monthly(spark, sf001).collect()}
    assert board["D4"][0] == causes["WhatsAppTemplate"]
    assert board["D5"][0] == _one(jobs.push_reached_sessions_monthly(spark, sf001), "sessions_reached")
    assert board["D6"][0] == _one(jobs.push_messages_sent_monthly(spark, sf001), "push_messages")
    report = jobs.catalog_report(spark, sf001).first()
    assert board["D7"][0] == report["active_topics"] and board["D8"][0] == report["relevant_topics"]
    assert board["D11"] == (None, _one(jobs.top_contents_text(spark, sf001), "text"))
    assert board["D13"][0] == _one(jobs.non_understanding_monthly(spark, sf001), "d13")
    assert board["D14"][0] == _one(jobs.effectiveness_survey_monthly(spark, sf001), "rate")
    assert board["D15"][0] == _one(jobs.effort_survey_monthly(spark, sf001), "ces")
    assert board["D16"][0] == _one(jobs.satisfaction_survey_monthly(spark, sf001), "csat")
    assert board["D17"][0] == _one(jobs.availability_monthly(spark, sf001), "availability")
    for code in ("D9", "D10", "D12"):
        assert board[code] == (None, "-")
    for code, (value, text) in board.items():
        if code not in ("D9", "D10", "D11", "D12"):
            assert value is not None and text is None, code


def test_completeness(spark, sf001):
    rows = {r["period"]: r for r in jobs.kpi_completeness(spark, sf001).collect()}
    assert set(rows) == {dt.date(2026, 3, 1), dt.date(2026, 4, 1)}
    april = rows[dt.date(2026, 4, 1)]
    assert april["missing_codes"] == ["D9", "D10", "D12"]
    assert april["present"] == 13 and april["missing"] == 3


def test_dashboard_of_an_empty_month_is_all_dashes_but_counts(spark, sf0001):
    board = {r["code"]: (r["value"], r["text_value"]) for r in
             jobs.kpi_dashboard_monthly(spark, sf0001, month="2025-01").collect()}
    assert list(board) == DASHBOARD_CODES
    assert board["D2"] == (0.0, None)
    assert board["D17"] == (None, "-")


def test_upsert_replaces_a_rerun_period(spark, sf0001, out_dir):
    once = jobs.kpi_upsert(spark, sf0001, months=("2026-03", "2026-04"), out_dir=out_dir)
    first = sorted(tuple(r) for r in once.collect())
    again = jobs.kpi_upsert(spark, sf0001, months=("2026-04",), out_dir=out_dir)
    assert sorted(tuple(r) for r in again.collect()) == first
    assert len(first) == 10
    assert {r[1] for r in first} == {"D2", "D3", "D4", "D5", "D6"}


def test_monthly_jobs_write_period_tables(spark, sf0001, out_dir):
    jobs.users_conversations_monthly(spark, sf0001, "2026-04", out_dir=out_dir)
    jobs.effort_survey_monthly(spark, sf0001, "2026-04", out_dir=out_dir)
    jobs.non_understanding_monthly(spark, sf0001, "2026-04", out_dir=out_dir)
    jobs.top_contents_monthly(spark, sf0001, "2026-04", out_dir=out_dir)
    jobs.topic_trends_monthly(spark, sf0001, "2026-04", out_dir=out_dir)
    jobs.catalog_report(spark, sf0001, "2026-04", out_dir=out_dir)
    jobs.availability_monthly(spark, sf0001, "2026-04", out_dir=out_dir)
    jobs.kpi_dashboard_monthly(spark, sf0001, "2026-04", out_dir=out_dir)
    for table in ("users_conversations", "ces_answers", "outcome_matrix", "content_ranking", "classified_messages",
                  "top_movers", "catalog_inventory", "dashboard"):
        assert os.path.isdir(os.path.join(out_dir, table, "period=2026-04-01")), table
    kpis = {r["indicator"] for r in read_kpis(spark, os.path.join(out_dir, "kpi")).collect()}
    assert {"D2", "D3", "D7", "D8", "D13", "D15", "D17"} <= kpis


def test_rerun_with_empty_result_replaces_the_period(spark, out_dir):
    from parlastat.sources.sinks import write_period_table
    table = os.path.join(out_dir, "t")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    write_period_table(rows, table, dt.date(2026, 3, 1))
    write_period_table(rows, table, dt.date(2026, 4, 1))
    write_period_table(rows.where("n > 5"), table, dt.date(2026, 4, 1))
    back = spark.read.parquet(table).collect()
    assert sorted((r["k"], r["period"]) for r in back) == [("a", dt.date(2026, 3, 1)), ("b", dt.date(2026, 3, 1))]
