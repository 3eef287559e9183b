"""Details of the reports, each with an answer worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parlastat.functions.availability import extract_availability
from parlastat.functions.labels import change_label
from parlastat.period import Period
from parlastat.plans.contents import period_family_winner
from parlastat.plans.topics import with_chat_link


def test_change_labels_round_exact_halves_up(spark):
    rows = [(160, 206, "+28.8%"), (206, 160, "-22.3%"), (800, 801, "+0.1%"), (2000, 2001, "+0.1%"), (2001, 2000, "-0.0%"),
            (7, 7, "+0.0%"), (1, 1000, "+99900.0%"), (0, 5, "NUEVO")]
    table = spark.createDataFrame(rows, "prev long, cur long, label string")
    found = table.select("label", change_label(F.col("prev"), F.col("cur"), F.col("prev") == 0).alias("found")).collect()
    assert [r.found for r in found] == [r.label for r in found]


def test_availability_needs_a_whole_number(spark):
    pages = [("Load 1099.5% today", None), ("1.099.51 %, then 99.5%", 99.5), ("(99.5%)", 99.5), ("Availability: 1099.5%", None)]
    table = spark.createDataFrame(pages, "html string, value double")
    found = table.select("value", extract_availability("html").alias("found")).collect()
    assert [r.found for r in found] == [r.value for r in found]


def test_largest_rule_of_a_listed_prefix_stays(spark):
    totals = spark.createDataFrame([("TAX01 pay", 5), ("TAX01 help", 9), ("TAX02 ask", 1), ("BIN01 when", 3), ("BIN01 where", 2)],
                                   "rule_name string, sessions long")
    april = Period.month("2026-04")

    def kept(prefixes: list[str], since: dt.date | None) -> set[str]:
        return {r["rule_name"] for r in period_family_winner(totals, prefixes, since, april).collect()}

    everything = {r["rule_name"] for r in totals.collect()}
    assert kept(["TAX"], None) == everything - {"TAX01 pay", "TAX02 ask"}
    assert kept(["TAX01", "BIN"], dt.date(2026, 4, 1)) == {"TAX01 help", "TAX02 ask", "BIN01 when"}
    assert kept(["TAX"], dt.date(2026, 4, 2)) == everything
    assert kept([], None) == everything


def test_chat_links_lead_to_the_user(spark):
    row = with_chat_link(spark.createDataFrame([("abc", "m")], "user_key string, message string"), "https://chat.invalid/").first()
    assert row["chat_link"] == "https://chat.invalid/abc"
