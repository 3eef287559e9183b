"""Result comparison used by the test suite: row multisets with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

TABLES = ("bot_sessions", "bot_messages", "delivery_events", "user_vars", "intent_searches", "search_responses",
          "search_buttons", "rule_catalog", "survey_codebook", "topic_taxonomy", "bot_lists", "status_pages",
          "kpi_runs", "channel_rates")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    return ("v", v)


def _key(row):
    return tuple((k, repr(x)) if k != "f" else (k, "" if x is None else f"{x:.6e}") for k, x in row)


def _close(a, b, rel=1e-6):
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        if a[1] is None or b[1] is None:
            return a[1] is None and b[1] is None
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a[1] == b[1]


def diff_rows(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when equal within tolerance)."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    unmatched_b = list(b)
    for row in a:
        for i, other in enumerate(unmatched_b):
            if len(row) == len(other) and all(_close(x, y) for x, y in zip(row, other)):
                del unmatched_b[i]
                break
        else:
            problems.append(f"only left: {row}")
            if len(problems) > limit:
                break
    for row in unmatched_b[:limit]:
        problems.append(f"only right: {row}")
    return problems
