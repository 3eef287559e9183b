"""Topic-trend jobs against the plain-Python versions in ``brute_topics``."""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

import brute_topics as bt
from parlastat import jobs
from parlastat.compare import diff_rows

APRIL = dt.date(2026, 4, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, bt.classified(path, APRIL)


def _same(df, expected):
    got = [tuple(r) for r in df.collect()]
    problems = diff_rows(got, expected)
    assert not problems, "\n".join(problems)


def test_user_text_messages(spark, tables):
    path, _ = tables
    df = jobs.user_text_messages(spark, path)
    assert df.columns == ["session_id", "date", "id", "message"]
    _same(df, bt.user_texts(path, APRIL))


def test_classified_messages(spark, tables):
    path, rows = tables
    df = jobs.classified_messages(spark, path)
    cols = ["session_id", "id", "date", "month", "user_key", "message", "clean", "topic"]
    assert df.columns == cols
    assert rows
    _same(df, [tuple(r[c] for c in cols) for r in rows])


def test_topic_mom(spark, tables):
    path, rows = tables
    _same(jobs.topic_mom(spark, path), bt.topic_mom(rows, APRIL))


@pytest.mark.parametrize("min_count", [10, 0])
def test_message_mom(spark, tables, min_count):
    path, rows = tables
    _same(jobs.message_mom(spark, path, min_count=min_count), bt.message_mom(rows, APRIL, min_count))


def test_top_messages(spark, tables):
    path, rows = tables
    _same(jobs.top_messages(spark, path), bt.ranked_counts([r["clean"] for r in rows], 10000))
    _same(jobs.top_messages(spark, path, k=5), bt.ranked_counts([r["clean"] for r in rows], 5))


def test_top_unclassified(spark, tables):
    path, rows = tables
    fallback = bt.rule_list(path, "fallback_topic")[0]
    expected = bt.ranked_counts([r["clean"] for r in rows if r["topic"] == fallback], 100)
    assert expected
    _same(jobs.top_unclassified(spark, path), expected)


@pytest.mark.parametrize("min_count", [100, 5])
def test_top_movers(spark, tables, min_count):
    path, rows = tables
    _same(jobs.top_movers(spark, path, min_count=min_count), bt.top_movers(rows, APRIL, 3, min_count))


def test_topic_ranking_and_text(spark, tables):
    path, rows = tables
    expected = bt.topic_ranking(bt.topic_mom(rows, APRIL), set(bt.rule_list(path, "topic_rank_exclude")))
    _same(jobs.topic_ranking(spark, path), expected)
    text = jobs.topic_trends_monthly(spark, path).collect()
    assert len(text) == 1
    assert text[0]["period"] == APRIL
    assert text[0]["text"] == "\n".join(f"{r}-{t}" for r, t, _ in expected)


def test_topic_filter_funnel(spark, tables):
    path, rows = tables
    n_sel = len(bt.selected_texts(path, APRIL))
    n_txt = len(bt.user_texts(path, APRIL))
    expected = [(1, "selected", n_sel, 0, n_sel), (2, "junk", n_sel, n_sel - n_txt, n_txt),
                (3, "empty_clean", n_txt, n_txt - len(rows), len(rows))]
    _same(jobs.topic_filter_funnel(spark, path), expected)


def _half_up(x: float, places: str) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal(places), rounding=ROUND_HALF_UP)


def test_topic_trend_labels(spark, tables):
    path, rows = tables
    expected = []
    for topic, _, cur, change, status in bt.topic_mom(rows, APRIL):
        cur_label = str(cur) if cur < 1000 else f"{_half_up(cur / 1000, '0.1')}K"
        if status == "new":
            change_label = "NUEVO"
        else:
            change_label = ("+" if change >= 0 else "-") + f"{_half_up(abs(change), '0.1')}%"
        expected.append((topic, cur_label, change_label, "abr-26"))
    _same(jobs.topic_trend_labels(spark, path), expected)
