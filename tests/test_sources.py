"""Typed extract loading, CSV round trips and the approximate audience counts."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from parlastat import jobs
from parlastat.sources.extracts import MESSAGE_SCHEMA, load_message_extract


def test_extract_keeps_every_row_and_type(spark, sf001):
    df = jobs.message_extract_load(spark, sf001)
    assert df.schema == MESSAGE_SCHEMA
    raw = pd.read_parquet(os.path.join(sf001, "bot_messages.parquet"))
    assert df.count() == len(raw)


def test_extract_lower_bound(spark, sf001):
    df = jobs.message_extract_load(spark, sf001, since="2026-04-15 12:00:00")
    raw = pd.read_parquet(os.path.join(sf001, "bot_messages.parquet"))
    assert df.count() == int((raw["creation_time"] >= pd.Timestamp("2026-04-15 12:00:00")).sum())


def test_extract_written_by_month(spark, sf0001, out_dir):
    jobs.message_extract_load(spark, sf0001, out_dir=out_dir)
    months = sorted(d for d in os.listdir(os.path.join(out_dir, "messages_by_month")) if d.startswith("month="))
    assert "month=2026-04" in months


def test_csv_extract_with_bad_timestamps(spark, tmp_path):
    path = tmp_path / "messages.csv"
    # Made-up rows for the test, one with a broken timestamp and one with a quoted multi-line text.
    path.write_text(
        "id,session_id,creation_time,session_creation_time,msg_from,message_type,message,rule_name,topic_path,"
        "original_user_message,comprehension_type\n"
        "m1,s1,2026-04-02 10:00:00.123,2026-04-02 09:59:00,user,Text,hola,,,,Intent\n"
        "m2,s1,not a time,2026-04-02 09:59:00,bot,Text,\"line one\nline two\",R1,/a/b,,\n"
        "m3,s2,2026-03-31 23:59:59,2026-03-31 23:00:00,user,Text,\"dijo \"\"hola\"\"\",,,,Search\n",
        encoding="utf-8")
    df = load_message_extract(spark, str(path), fmt="csv", multi_line=True)
    rows = {r["id"]: r for r in df.collect()}
    assert rows["m1"]["creation_time"] == dt.datetime(2026, 4, 2, 10, 0, 0, 123000)
    assert rows["m2"]["creation_time"] is None
    assert rows["m2"]["message"] == "line one\nline two"
    assert rows["m3"]["message"] == 'dijo "hola"'
    bounded = load_message_extract(spark, str(path), since="2026-04-01", fmt="csv", multi_line=True)
    assert [r["id"] for r in bounded.collect()] == ["m1"]


def test_approx_counts_within_three_percent(spark, sf001):
    exact = jobs.users_conversations_monthly(spark, sf001).first()
    approx = jobs.approx_users_conversations(spark, sf001).first()
    for col in ("conversations", "users"):
        assert abs(approx[col] - exact[col]) <= 0.03 * exact[col]
    empty = jobs.approx_users_conversations(spark, sf001, month="2020-01").first()
    assert empty["conversations"] == 0 and empty["users"] == 0


def test_csv_extract_round_trip(spark, sf001, tmp_path):
    """The message table written as a CSV export reads back row for row; an empty field reads as null."""
    from pyspark.sql import functions as F
    names = [f.name for f in MESSAGE_SCHEMA.fields]
    table = spark.read.parquet(os.path.join(sf001, "bot_messages.parquet")).select(*names)
    export = str(tmp_path / "messages_csv")
    (table.write.option("header", "true").option("escape", '"')
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(export))
    back = load_message_extract(spark, export, fmt="csv", multi_line=True)
    expected = table.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name)
                              if f.dataType.simpleString() == "string" else F.col(f.name)
                              for f in MESSAGE_SCHEMA.fields])
    assert back.count() == table.count()
    assert expected.exceptAll(back).count() == 0 and back.exceptAll(expected).count() == 0
