"""Each query that has reference SQL returns the same rows as DuckDB running that SQL.

Both run over the same Parquet tables: the sf0.01 tables and the small table
set full of nulls, repeated rows and repeated keys. Row multisets are
compared, floats within a relative tolerance, and the column names must match.
An empty result on the sf0.01 tables counts as a failure: it would compare
equal without testing anything.
"""

from __future__ import annotations

import os

import pytest

from parlastat import jobs
from parlastat.compare import diff_rows, duckdb_rows
from parlastat.oracle import ORACLE_SQL

NAMES = sorted(ORACLE_SQL)


def _check(spark, name: str, tables_dir: str, allow_empty: bool) -> None:
    df = getattr(jobs, name)(spark, tables_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(ORACLE_SQL[name], tables_dir)
    assert list(df.columns) == cols
    if not allow_empty:
        assert rows, f"{name} returned no rows"
    problems = diff_rows(rows, expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, name):
    _check(spark, name, sf001, allow_empty=False)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd_rows(spark, data_root, name):
    _check(spark, name, os.path.join(data_root, "odd"), allow_empty=True)
