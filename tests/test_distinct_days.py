"""Distinct counts over days from stored bit maps against sets, for loads in any order and stopped loads."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from parlastat import jobs
from parlastat.operators.distinct_days import DistinctDays

FIRST = dt.date(2026, 3, 1)
SCHEMA = "date date, kind string, key string"


def made_up_rows() -> list[tuple]:
    rnd = random.Random(1)
    rows = [(FIRST + dt.timedelta(days=rnd.choice([0, 1, 2, 3, 9, 20])), rnd.choice(["a", "b"]), str(rnd.randrange(300)))
            for _ in range(900)]
    return [*rows, *rows[:50], (None, "a", "1"), (FIRST, None, "1"), (FIRST, "a", None)]


def different(rows: list[tuple], kind: str, first: dt.date, last: dt.date) -> int:
    return len({key for date, k, key in rows if None not in (date, k, key) and k == kind and first <= date <= last})


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_loads_in_any_order_give_exact_counts(spark, out_dir, order):
    rows = made_up_rows()
    days = DistinctDays(spark, out_dir)
    assert days.rolling((1,)).count() == 0
    for part in order:
        days.take(spark.createDataFrame(rows[part::3] + rows[:20], SCHEMA), f"part {part}")
    days.take(spark.createDataFrame([(FIRST, "a", "not read")], SCHEMA), "part 0")
    # Made up: a load that was stopped before its entry in the list of loads.
    days._write(spark.createDataFrame([(FIRST, "a", 1, bytes([255] * 4096))], "date date, kind string, bucket long, bits binary"),
                "maps", 3)
    last = FIRST + dt.timedelta(days=2)
    assert {r["kind"]: r["n"] for r in days.counts(FIRST, last).collect()} == {k: different(rows, k, FIRST, last) for k in "ab"}
    found = days.rolling((1, 7)).collect()
    assert {r["date"] for r in found} == {FIRST + dt.timedelta(days=n) for n in range(21)}
    for r in found:
        if r["kind"]:
            start = r["date"] - dt.timedelta(days=r["days"] - 1)
            assert r["n"] == different(rows, r["kind"], start, r["date"])
    days.take(spark.createDataFrame([(FIRST, "a", "late")], SCHEMA))
    assert {r["kind"]: r["n"] for r in days.counts(FIRST, FIRST).collect()}["a"] == different(rows, "a", FIRST, FIRST) + 1


def test_rolling_users_match_the_sessions(spark, data_root, out_dir):
    for name in ("sf0.01", "odd"):
        tables = os.path.join(data_root, name)
        sessions = {(r[0].date(), r[1]) for r in spark.read.parquet(os.path.join(tables, "bot_sessions.parquet"))
                    .select("session_creation_time", "session_id").collect()}
        dates = sorted({date for date, _ in sessions})
        found = {r["date"]: r for r in jobs.active_users_rolling(spark, tables, os.path.join(out_dir, name)).collect()}
        assert sorted(found) == [dates[0] + dt.timedelta(days=n) for n in range((dates[-1] - dates[0]).days + 1)]
        for date, row in found.items():
            for n in (1, 7, 30):
                ids = {i for d, i in sessions if date - dt.timedelta(days=n) < d <= date}
                assert row[f"conversations_{n}"] == len(ids) and row[f"users_{n}"] == len({i[:20] for i in ids})
            assert row["stickiness"] == (row["users_1"] / row["users_30"] if row["users_30"] else None)
        # A second call reads the state alone.
        again = jobs.active_users_rolling(spark, tables, os.path.join(out_dir, name))
        assert {r["date"]: r for r in again.collect()} == found and again.columns == [
            "date", "users_1", "users_7", "users_30", "conversations_1", "conversations_7", "conversations_30", "stickiness"]
