"""Streaming jobs: stop, add late and repeated rows, restart from the checkpoint, compare with batch.

The source tables are split into two deliveries. The second delivery repeats
part of the first and carries the rows held back, so a restart must neither
count a repeat twice nor miss a late row.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest

from parlastat.streaming import counters


def _deliver(spark, src_table, target_dir, name, frac_first=0.5, seed=3):
    """Writes the rows of ``src_table`` into ``target_dir/name`` in two deliveries; returns a callable for the second."""
    rows = spark.read.parquet(src_table)
    first = rows.sample(fraction=frac_first, seed=seed)
    path = os.path.join(target_dir, f"{name}.parquet")
    first.repartition(3).write.mode("overwrite").parquet(path)

    def second():
        rest = rows.subtract(first).unionByName(first.sample(fraction=0.2, seed=seed + 1))
        rest.repartition(4).write.mode("append").parquet(path)
    return second


@pytest.fixture()
def split_dir(tmp_path):
    return str(tmp_path / "tables")


def _pdf(spark, table):
    return pd.read_parquet(table)


def test_sessions_stream_restart(spark, sf001, split_dir, out_dir):
    second = _deliver(spark, os.path.join(sf001, "bot_sessions.parquet"), split_dir, "bot_sessions")
    first_result = {r["date"]: r["sessions"] for r in counters.sessions_stream_daily(spark, split_dir, out_dir, 1).collect()}
    second()
    final = {r["date"]: r["sessions"] for r in counters.sessions_stream_daily(spark, split_dir, out_dir, 2).collect()}
    s = _pdf(spark, os.path.join(sf001, "bot_sessions.parquet"))
    s = s[s["session_creation_time"].notna()]
    expected = s.assign(date=s["session_creation_time"].dt.date).groupby("date")["session_id"].nunique().to_dict()
    assert final == expected
    assert sum(first_result.values()) < sum(final.values())


def test_push_reached_stream_restart(spark, sf001, split_dir, out_dir):
    second = _deliver(spark, os.path.join(sf001, "bot_messages.parquet"), split_dir, "bot_messages")
    counters.push_reached_stream(spark, split_dir, out_dir).collect()
    second()
    final = {r["date"]: r["reached"] for r in counters.push_reached_stream(spark, split_dir, out_dir).collect()}
    m = _pdf(spark, os.path.join(sf001, "bot_messages.parquet"))
    m = m[m["creation_time"].notna() & m["message"].fillna("").str.startswith("Template")]
    expected = m.assign(date=m["creation_time"].dt.date).groupby("date")["session_id"].nunique().to_dict()
    assert expected and final == expected


def _batch_dedupe(m: pd.DataFrame) -> set:
    m = m.copy()
    m["second"] = m["creation_time"].dt.ceil("s")
    m = m.sort_values(["creation_time", "id"], na_position="last")
    keys = ["session_id", "second", "msg_from", "rule_name"]
    kept = m.groupby(keys, dropna=False, sort=False).head(1)
    return {(r.id, r.session_id, None if pd.isna(r.creation_time) else r.creation_time.to_pydatetime(),
             None if pd.isna(r.msg_from) else r.msg_from, None if pd.isna(r.rule_name) else r.rule_name)
            for r in kept.itertuples(index=False)}


def test_messages_stream_dedupe_restart(spark, sf001, split_dir, out_dir):
    second = _deliver(spark, os.path.join(sf001, "bot_messages.parquet"), split_dir, "bot_messages")
    counters.messages_stream_dedupe(spark, split_dir, out_dir).count()
    second()
    final = counters.messages_stream_dedupe(spark, split_dir, out_dir)
    assert final.columns == ["id", "session_id", "creation_time", "msg_from", "rule_name"]
    got = [tuple(r) for r in final.collect()]
    expected = _batch_dedupe(_pdf(spark, os.path.join(sf001, "bot_messages.parquet")))
    assert len(got) == len(set(got))
    assert set(got) == expected
