"""Physical-plan invariants of the main jobs.

No Python evaluation in the row path, no Cartesian product or nested-loop
join, time filters pushed into the Parquet scans, partition filters on the
partitioned button table, and results that do not depend on partitioning.
"""

from __future__ import annotations

import re

import pytest

from parlastat import jobs
from parlastat.compare import diff_rows
from parlastat.period import Period
from parlastat.plans import traffic
from parlastat.sources.tables import Tables

APRIL = Period.month("2026-04")

# Jobs that return their plan; those that store tables return a scan of what they stored.
MAIN_JOBS = ["traffic_daily_series", "push_campaign_monthly", "user_retention_weekly", "survey_scores",
             "survey_score_bands", "outcome_mean_shares", "misunderstood_texts_monthly", "classified_messages",
             "top_movers", "content_ranking_full", "content_exclusion_effect", "catalog_modified",
             "catalog_usage_monthly", "availability_by_page", "channel_period_totals", "latest_kpi_value"]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_no_python_and_no_cartesian(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"


def test_time_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(traffic.users_and_conversations(Tables(spark, sf0001).sessions, APRIL))
    assert "PushedFilters: [IsNotNull(session_creation_time), GreaterThanOrEqual(session_creation_time" in plan
    assert "ReadSchema: struct<session_id:string,session_creation_time:timestamp_ntz>" in plan


def test_message_scans_are_pruned(spark, sf0001):
    plan = _plan(traffic.sessions_reached(Tables(spark, sf0001).messages, APRIL))
    assert "ReadSchema: struct<session_id:string,creation_time:timestamp_ntz,message:string>" in plan
    assert "StringStartsWith(message,Template)" in plan


@pytest.mark.parametrize("name", ["non_understanding_monthly", "top_contents_monthly", "topic_mom",
                                  "survey_scores", "catalog_report"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    first = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    old_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        second = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.files.maxPartitionBytes", old_bytes)
    assert not diff_rows(first, second)


def _window_specs(plan: str) -> list[str]:
    return re.findall(r"windowspecdefinition\(([^,]+)", plan)


@pytest.mark.parametrize("name,kwargs", [("content_ranking_full", {}), ("top_messages", {"k": None}),
                                         ("topic_ranking", {"k": None})])
def test_full_rankings_use_partitioned_windows(spark, sf0001, name, kwargs):
    plan = _plan(getattr(jobs, name)(spark, sf0001, **kwargs))
    specs = _window_specs(plan)
    assert specs, name
    assert all(s.strip().startswith(("_part", "family")) for s in specs), specs


def test_non_understanding_windows_are_partitioned_by_session(spark, sf0001):
    specs = _window_specs(_plan(jobs.next_bot_rule(spark, sf0001)))
    assert specs and all(s.strip().startswith(("session_id", "_range")) for s in specs), specs


def test_button_partitions_are_pruned(spark, sf001, tmp_path):
    import os

    from parlastat.plans.understanding import one_shot_rows
    flat = spark.read.parquet(os.path.join(sf001, "search_buttons.parquet"))
    target = str(tmp_path / "search_buttons")
    flat.write.partitionBy("year", "month", "day").parquet(target)
    pruned = one_shot_rows(spark.read.parquet(target), [], APRIL)
    plan = _plan(pruned)
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert filters and "year" in filters.group(1) and "day" in filters.group(1)
    cols = ["id", "session_id", "message_id", "ts"]
    assert sorted(tuple(r) for r in pruned.select(*cols).collect()) == \
        sorted(tuple(r) for r in one_shot_rows(flat, [], APRIL).select(*cols).collect())


def _message_scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet.*bot_messages", plan))


def test_message_table_is_read_at_most_twice(spark, sf0001):
    """Later steps read what the first ones stored."""
    from parlastat.plans.understanding import dedupe_messages
    run = jobs._understanding(spark, sf0001, "2026-04")
    # The first read, for the list of sessions, is over by now.
    assert _message_scans(_plan(dedupe_messages(run._engaged_keyed, APRIL))) == 1
    assert _message_scans(_plan(run.labels)) == 0
    assert _message_scans(_plan(jobs.content_totals(spark, sf0001))) == 0
