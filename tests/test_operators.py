"""Reusable operators on small hand-built frames."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from parlastat.operators.dedupe import asc, desc_num, keep_first
from parlastat.operators.ranking import rank_all, top_k
from parlastat.operators.sequence import collapse_runs, with_next


def test_full_ranking_matches_a_sort(spark):
    rng = random.Random(5)
    rows = [(f"r{i:05d}", rng.randint(0, 50)) for i in range(5000)]
    df = spark.createDataFrame(rows, "name string, n bigint").repartition(7)
    got = sorted((r["rank"], r["name"], r["n"]) for r in rank_all(df, [F.col("n").desc(), F.col("name").asc()], partitions=5).collect())
    expected = [(i + 1, name, n) for i, (name, n) in enumerate(sorted(rows, key=lambda x: (-x[1], x[0])))]
    assert got == expected


def test_top_k_none_and_bounded_agree(spark):
    df = spark.createDataFrame([(c, i % 4) for i, c in enumerate("abcdefghij")], "name string, n bigint")
    order = [F.col("n").desc(), F.col("name").asc()]
    full = sorted(tuple(r) for r in top_k(df, order, None).collect())
    three = sorted(tuple(r) for r in top_k(df, order, 3).collect())
    assert [r for r in full if r[2] <= 3] == three
    empty = top_k(df.where("n > 10"), order, None)
    assert empty.collect() == []


def test_keep_first_with_null_keys_and_ties(spark):
    rows = [("s1", None, 3, "b"), ("s1", None, 3, "a"), ("s1", "x", 1, "z"), (None, "x", 2, "q"), (None, "x", None, "p")]
    df = spark.createDataFrame(rows, "k1 string, k2 string, n int, id string")
    out = keep_first(df, ["k1", "k2"], desc_num("n") + asc("id"), ["n", "id"])
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == sorted([("s1", None, 3, "a"), ("s1", "x", 1, "z"), (None, "x", 2, "q")], key=repr)


def test_collapse_runs_keeps_last_of_each_run(spark):
    t = dt.datetime(2026, 4, 1, 10, 0, 0)
    rows = [("s", t + dt.timedelta(seconds=i), f"m{i}", who) for i, who in
            enumerate(["user", "user", "bot", "bot", "bot", None, "user", None, None])]
    rows.append(("other", t, "o1", "user"))
    df = spark.createDataFrame(rows, "session_id string, creation_time timestamp_ntz, id string, msg_from string")
    kept = sorted(r["id"] for r in collapse_runs(df).collect())
    assert kept == sorted(["m1", "m4", "m5", "m6", "m7", "m8", "o1"])


def test_with_next_stays_inside_the_session(spark):
    t = dt.datetime(2026, 4, 1)
    rows = [("a", t, "1", "user"), ("a", t, "2", "bot"), ("b", t, "0", "bot")]
    df = spark.createDataFrame(rows, "session_id string, creation_time timestamp_ntz, id string, msg_from string")
    nxt = {r["id"]: (r["next_row"]["msg_from"] if r["next_row"] else None) for r in with_next(df, ["msg_from"]).collect()}
    assert nxt == {"1": "bot", "2": None, "0": None}


def test_long_session_over_many_hours(spark):
    """One session holding most rows, spread over many hours, looks ahead exactly like a plain sort."""
    rng = random.Random(11)
    t = dt.datetime(2026, 4, 1)
    rows = []
    for i in range(3000):
        sid = "hot" if i % 10 else f"s{i % 37}"
        rows.append((sid, t + dt.timedelta(seconds=rng.randint(0, 500_000)), f"m{i:05d}",
                     rng.choice(["user", "bot", "bot", None]), rng.choice(["R1", "R2", None])))
    rows.append(("hot", None, "zz-null-time", "user", "R1"))
    schema = "session_id string, creation_time timestamp_ntz, id string, msg_from string, rule_name string"
    df = spark.createDataFrame(rows, schema).repartition(5)
    got = {r["id"]: (r["nxt"]["msg_from"], r["nxt"]["rule_name"]) if r["nxt"] else None
           for r in with_next(df, ["msg_from", "rule_name"], name="nxt").collect()}

    def key(r):
        return (r[0], r[1] is None, r[1] or t, r[2])
    expected = {}
    by_session = {}
    for r in sorted(rows, key=key):
        by_session.setdefault(r[0], []).append(r)
    for seq in by_session.values():
        for a, b in zip(seq, seq[1:] + [None]):
            expected[a[2]] = (b[3], b[4]) if b else None
    assert got == expected

    kept = sorted(r["id"] for r in collapse_runs(df).collect())
    want = []
    for seq in by_session.values():
        for a, b in zip(seq, seq[1:] + [None]):
            if b is None or a[3] is None or b[3] is None or a[3] != b[3]:
                want.append(a[2])
    assert kept == sorted(want)
