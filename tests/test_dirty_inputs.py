"""Hand-checked cases of dirty catalogue, survey and extract rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from parlastat.plans import catalog as catalog_plans
from parlastat.plans import contents, surveys
from parlastat.sources.extracts import MESSAGE_SCHEMA, load_message_extract

DAY = dt.datetime(2026, 4, 1)


def test_topic_with_only_separators_after_its_code_describes_nothing(spark):
    rows = [(DAY, 1, "SG37CUX35 -"), (DAY, 2, "03. ABC12CUX03 - Turnos: sede norte. "), (DAY, 3, "ABC12CUX04"),
            (DAY, 4, "no code"), (DAY, 5, None)]
    table = spark.createDataFrame(rows, "snapshot timestamp_ntz, row_no long, topic string")
    got = [(r["code"], r["description"]) for r in contents.code_descriptions(table).collect()]
    assert got == [("ABC12CUX03", "Turnos: sede norte")]


def test_satisfaction_answers_match_after_trimming_both_names(spark):
    book = spark.createDataFrame(
        [("csat", 1, "dont_know", "CSAT no sabe ", None, None), ("ces", 1, "easy", "CES easy ", None, 1)],
        "survey string, flow int, answer string, rule_name string, polarity string, weight int")
    seen = spark.createDataFrame([("CSAT no sabe", 4), ("CES easy", 5)], "rule_name string, sessions long")
    got = {r["survey"]: r["sessions"] for r in surveys.survey_answer_counts(seen, book).collect()}
    assert got == {"csat": 4, "ces": 0}


def test_text_timestamps_that_are_not_dates_become_null(spark, out_dir):
    names = [f.name for f in MESSAGE_SCHEMA.fields]
    row = ["2026-02-30 10:00:00" if name == "creation_time" else None for name in names]
    spark.createDataFrame([row], ", ".join(f"{name} string" for name in names)).write.parquet(f"{out_dir}/extract")
    assert load_message_extract(spark, f"{out_dir}/extract").first()["creation_time"] is None


@pytest.mark.parametrize("snapshots", [[], [DAY], [DAY, DAY]])
def test_fewer_than_two_snapshots_are_an_error(spark, snapshots):
    rows = [(day, 1, str(n)) for n, day in enumerate(snapshots)]
    table = spark.createDataFrame(rows, "snapshot timestamp_ntz, row_no long, id string")
    with pytest.raises(ValueError, match="two snapshots"):
        catalog_plans.tag_snapshots(table).collect()
