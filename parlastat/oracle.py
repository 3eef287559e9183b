"""Reference SQL for DuckDB, one file per query under ``plans/sql``.

Each file states, over the raw tables registered as views under their table
names, what the query of the same name returns with its default parameters
(April 2026). The test suite runs both and compares the results.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "plans", "sql")


def load_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out


ORACLE_SQL = load_sql()
