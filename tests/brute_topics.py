"""Plain-Python versions of the topic-trend jobs, written straight from their definitions.

They read the raw Parquet tables with pandas and work row by row with
``unicodedata``, so they share no code with the Spark jobs they check.
"""

from __future__ import annotations

import datetime as dt
import os
import string
import unicodedata
from collections import Counter

import pandas as pd

PUNCT = set(string.punctuation)


def read(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def rule_list(tables_dir: str, name: str) -> list[str]:
    lists = read(tables_dir, "bot_lists")
    rows = lists[lists["list_name"] == name].drop_duplicates(["position"]).sort_values(["position", "item"])
    return list(rows["item"])


def month_start(d: dt.date) -> dt.date:
    return dt.date(d.year, d.month, 1)


def prev_month(d: dt.date) -> dt.date:
    return dt.date(d.year - 1, 12, 1) if d.month == 1 else dt.date(d.year, d.month - 1, 1)


def selected_texts(tables_dir: str, month: dt.date) -> list[tuple]:
    m = read(tables_dir, "bot_messages")
    lo = pd.Timestamp(prev_month(month))
    hi = pd.Timestamp(dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1))
    keep = ((m["msg_from"] == "user") & (m["message_type"] == "Text")
            & (m["session_creation_time"] >= lo) & (m["session_creation_time"] < hi)
            & m["comprehension_type"].notna() & (m["comprehension_type"] != "Answer to question"))
    rows = set()
    for r in m[keep].itertuples(index=False):
        if r.message is None or len(r.message) <= 2:
            continue
        day = None if pd.isna(r.creation_time) else r.creation_time.date()
        rows.add((r.session_id, day, r.id, r.message))
    return list(rows)


def user_texts(tables_dir: str, month: dt.date) -> list[tuple]:
    junk = rule_list(tables_dir, "junk_prefix")
    out = []
    for sid, day, mid, msg in selected_texts(tables_dir, month):
        text = msg.strip()
        if len(text) <= 2 or any(text.startswith(p) for p in junk):
            continue
        out.append((sid, day, mid, text))
    return out


def clean(text: str, stopwords: set[str]) -> str:
    lowered = text.lower()
    no_punct = "".join(c for c in lowered if c not in PUNCT)
    folded = "".join(c for c in unicodedata.normalize("NFKD", no_punct) if ord(c) < 128)
    return " ".join(t for t in folded.split() if len(t) > 2 and t not in stopwords)


def classified(tables_dir: str, month: dt.date) -> list[dict]:
    stop = set(rule_list(tables_dir, "stopword"))
    fallback = rule_list(tables_dir, "fallback_topic")[0]
    tax = read(tables_dir, "topic_taxonomy").sort_values("priority")
    taxonomy = [(r.topic, list(r.keywords)) for r in tax.itertuples(index=False)]
    out = []
    for sid, day, mid, text in user_texts(tables_dir, month):
        c = clean(text, stop)
        if not c:
            continue
        topic = next((t for t, kws in taxonomy if any(k in c for k in kws)), fallback)
        out.append(dict(session_id=sid, id=mid, date=day, month=None if day is None else month_start(day),
                        user_key=sid[:20], message=text, clean=c, topic=topic))
    return out


def two_month_counts(rows: list[dict], month: dt.date, key) -> dict:
    prev, cur = prev_month(month), month
    counts: dict = {}
    for r in rows:
        if r["month"] not in (prev, cur):
            continue
        k = key(r)
        p, c = counts.get(k, (0, 0))
        counts[k] = (p + (r["month"] == prev), c + (r["month"] == cur))
    return counts


def pct(prev: int, cur: int):
    return None if prev == 0 else (cur - prev) / prev * 100


def topic_mom(rows, month):
    counts = two_month_counts(rows, month, lambda r: r["topic"])
    return [(t, p, c, pct(p, c), "new" if p == 0 else "existed") for t, (p, c) in counts.items()]


def message_mom(rows, month, min_count=10):
    counts = two_month_counts(rows, month, lambda r: r["clean"])
    tp = sum(p for p, _ in counts.values())
    tc = sum(c for _, c in counts.values())
    out = []
    for text, (p, c) in counts.items():
        if p >= min_count and c >= min_count:
            change = pct(p, c)
            out.append((text, p, c, p / tp * 100 if tp else None, c / tc * 100 if tc else None,
                        None if change is None else round(change, 5),
                        "new" if p == 0 else ("disappeared" if c == 0 else "existed")))
    return out


def ranked_counts(texts, k):
    counts = Counter(texts)
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    return [(i + 1, t, n) for i, (t, n) in enumerate(order[:k])]


def top_movers(rows, month, k=3, min_count=100):
    counts = two_month_counts(rows, month, lambda r: (r["topic"], r["clean"]))
    by_topic: dict = {}
    for (topic, text), (p, c) in counts.items():
        if c > min_count:
            by_topic.setdefault(topic, []).append((text, p, c, pct(p, c)))
    out = []
    for topic, cands in by_topic.items():
        up = sorted(cands, key=lambda x: (x[3] is not None, -(x[3] or 0), x[0]))
        down = sorted(cands, key=lambda x: (x[3] is None, x[3] or 0, x[0]))
        for direction, lst in (("up", up), ("down", down)):
            for i, (text, p, c, ch) in enumerate(lst[:k]):
                out.append((topic, direction, i + 1, text, p, c, ch))
    return out


def topic_ranking(mom, exclude, k=10):
    kept = [(t, c) for t, _, c, _, _ in mom if t not in exclude]
    kept.sort(key=lambda x: (-x[1], x[0].encode("utf-8")))
    return [(i + 1, t, c) for i, (t, c) in enumerate(kept[:k])]
