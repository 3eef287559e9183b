"""Stored text counts against the comparison of single months, and frequent values against plain counting."""

from __future__ import annotations

import collections
import datetime as dt
import os
import random

import pytest

from parlastat import jobs
from parlastat.operators.frequent import frequent_values
from parlastat.operators.text_counts import TextCounts

MARCH, APRIL = dt.date(2026, 3, 1), dt.date(2026, 4, 1)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_month_matches_its_own_comparison(spark, data_root, out_dir, name):
    tables = os.path.join(data_root, name)
    found = collections.defaultdict(set)
    for period, *row in jobs.topic_history_monthly(spark, tables, out_dir).collect():
        found[period].add(tuple(row))
    assert len(found) > 1
    for period, rows in found.items():
        assert rows == {tuple(r) for r in jobs.topic_mom(spark, tables, f"{period:%Y-%m}").collect()}


def test_late_and_repeated_messages(spark, out_dir):
    schema = "session_month date, month date, id string, clean string"
    counts = TextCounts(spark, out_dir)
    assert counts.counts().count() == 0
    march = [(MARCH, MARCH, "1", "hola"), (MARCH, MARCH, "1", "hola"), (MARCH, APRIL, "2", "hola")]
    counts.take(spark.createDataFrame(march, schema), "first")
    counts.take(spark.createDataFrame([(MARCH, MARCH, "9", "not read")], schema), "first")
    late = [(MARCH, MARCH, "3", "hola"), (APRIL, APRIL, "4", "turno")]
    counts.take(spark.createDataFrame(march + late, schema), "second")
    counts.take(spark.createDataFrame([], schema), "nothing new")
    assert {tuple(r) for r in counts.counts().collect()} == {
        (MARCH, MARCH, "hola", 2), (MARCH, APRIL, "hola", 1), (APRIL, APRIL, "turno", 1)}


@pytest.mark.parametrize("k", [1, 7, 60, 5000])
def test_frequent_values_hold_the_exact_top(spark, k):
    rnd = random.Random(k)
    values = [f"v{int(rnd.paretovariate(0.6))}" for _ in range(20000)] + [None] * 500 + ["", "a", "A"]
    found = {r[0]: r[1] for r in frequent_values(spark.createDataFrame([(v,) for v in values], "v string"), "v", k).collect()}
    exact = collections.Counter(v for v in values if v is not None)
    assert found.items() <= exact.items()
    lowest = min(n for _, n in exact.most_common(k))
    assert {v for v, n in exact.items() if n >= lowest} <= found.keys()


def test_frequent_values_of_nothing(spark):
    assert frequent_values(spark.createDataFrame([], "v string"), "v", 3).count() == 0
