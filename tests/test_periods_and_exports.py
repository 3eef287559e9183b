"""Ranges of days, delimited message exports, cleaning funnels and texts that were not understood."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re

import pandas as pd
import pytest

from parlastat import jobs
from parlastat.period import Period
from parlastat.sources.extracts import MESSAGE_SCHEMA, parse_message_exports


def test_range_of_a_whole_month_equals_the_month(spark, sf0001):
    month = jobs.kpi_dashboard_monthly(spark, sf0001, "2026-04").collect()
    assert jobs.range_kpi_dashboard(spark, sf0001, "2026-04-01", "2026-04-30").collect() == month


def test_range_across_a_month_end(spark, sf001, out_dir):
    period = Period.days("2026-03-20", "2026-04-10")
    got = jobs.users_conversations_monthly(spark, sf001, period, out_dir=out_dir).first()
    rows = pd.read_parquet(os.path.join(sf001, "bot_sessions.parquet"))
    inside = rows[(rows.session_creation_time >= "2026-03-20") & (rows.session_creation_time < "2026-04-11")]
    assert got["conversations"] == inside.session_id.nunique()
    assert got["users"] == inside.session_id.str[:20].nunique()
    # A range never replaces a month's tables.
    assert os.listdir(out_dir) == ["range=2026-03-20_2026-04-10"]


def test_range_needs_an_order(spark, sf0001):
    with pytest.raises(ValueError):
        jobs.range_kpi_dashboard(spark, sf0001, "2026-04-10", "2026-04-09")


def _python_records(content: str) -> list[tuple]:
    out = []
    reader = csv.DictReader(io.StringIO(content, newline=""), strict=True)
    for record in reader:
        row = []
        for f in MESSAGE_SCHEMA.fields:
            v = record[f.name] or None
            if f.name.endswith("creation_time"):
                try:
                    v = dt.datetime.fromisoformat(v) if re.fullmatch(
                        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", v or "") else None
                except ValueError:
                    v = None
            row.append(v)
        out.append(tuple(row))
    return out


def test_exports_read_as_pythons_csv_module_reads_them(spark, sf001, out_dir):
    files = pd.read_parquet(os.path.join(sf001, "message_exports.parquet"))
    expected = [row for content in files.content for row in _python_records(content)]
    got = [tuple(r) for r in jobs.message_extract_csv_load(spark, sf001, out_dir=out_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    report = spark.read.parquet(os.path.join(out_dir, "load_report")).first()
    assert (report["rows_read"], report["rows_kept"]) == (len(expected), len(expected))


def test_export_with_reordered_columns_and_odd_values(spark):
    # Made-up records: an empty first field, quotes at the edges, an impossible date, a last line without its end.
    content = ('message,id,creation_time\n,"m1",2026-02-30 10:00:00\n"""a"", b\n\nc\\",m2,2026-02-28 10:00:00.5\n'
               '"""", m3 ,"2026-02-28"')
    rows = parse_message_exports(spark.createDataFrame([(content,), (None,), ("",)], "content string")).collect()
    assert [(r["id"], r["message"], r["creation_time"], r["rule_name"]) for r in rows] == [
        ("m1", None, None, None), ("m2", '"a", b\n\nc\\', dt.datetime(2026, 2, 28, 10, 0, 0, 500000), None),
        (" m3 ", '"', None, None)]


def test_funnels_agree_with_the_stages(spark, sf001):
    rows = {(r["funnel"], r["stage"]): r for r in jobs.cleaning_funnels_monthly(spark, sf001).collect()}
    left = {"winners": jobs.daily_family_winner, "cohort": jobs.engaged_user_messages, "repeats": jobs.message_dedupe,
            "runs": jobs.sender_run_collapse}
    for (_, stage), row in rows.items():
        assert row["rows_in"] - row["removed"] == row["rows_left"]
        if stage in left:
            assert row["rows_left"] == left[stage](spark, sf001).count(), stage
    assert len(rows) == 8
    empty = jobs.cleaning_funnels_monthly(spark, sf001, "2020-01").collect()
    assert [r["rows_left"] for r in empty] == [0] * 8


def test_misunderstood_texts_count_every_label_once(spark, sf001):
    labels = jobs.outcome_labels(spark, sf001).toPandas()
    texts = pd.read_parquet(os.path.join(sf001, "bot_messages.parquet"))[["id", "message"]].drop_duplicates("id")
    from pyspark.sql import functions as F

    from parlastat.functions.text import clean_text
    from parlastat.sources.tables import Tables
    stop = Tables(spark, sf001).rules().get("stopword")
    clean = spark.createDataFrame(texts[texts.id.isin(labels.message_id)]).select(
        F.col("id").alias("message_id"), clean_text("message", stop).alias("clean")).toPandas()
    rows = labels.merge(clean[clean.clean != ""], on="message_id")
    rows["failed"] = rows.outcome.isin(["not_understood", "none_of_these"])
    got = jobs.misunderstood_texts_monthly(spark, sf001).collect()
    assert {r["clean"] for r in got} == set(rows[rows.failed].clean)
    for r in got:
        own = rows[rows.clean == r["clean"]]
        failed = own[own.failed]
        assert (r["labels"], r["not_understood"] + r["none_of_these"]) == (len(own), len(failed))
        assert r["users"] == failed.session_id.str[:20].nunique()
        assert r["failure_share"] == pytest.approx(len(failed) / len(own))


def test_exclusion_effect_agrees_with_the_ranking(spark, sf001):
    effect = {r["rule_name"]: r for r in jobs.content_exclusion_effect(spark, sf001).collect()}
    ranking = jobs.content_ranking_full(spark, sf001).collect()
    assert {(r["rule_name"], r["rank"], r["sessions"]) for r in ranking} == {
        (n, r["rank_on"], r["sessions_on"]) for n, r in effect.items() if r["rank_on"]}
    assert all(r["rank_on"] is None for r in effect.values() if r["excluded_by"])
