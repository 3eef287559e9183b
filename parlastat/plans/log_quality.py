"""Checks of the raw logs: repeated, late, incomplete and unlinked rows.

Each check gives the rows that fail it, whole, so that they can be looked at or loaded again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlastat.functions.keys import partition_date
from parlastat.sources.tables import Tables


class Check(NamedTuple):
    """A check of one table; ``failing`` takes the table and all others."""

    table: str
    columns: list[str]
    failing: Callable[[DataFrame, Tables], DataFrame]


def _repeated(key: str) -> Callable[[DataFrame, Tables], DataFrame]:
    """Rows beyond the first with the same key, by their place in the files."""
    def failing(rows: DataFrame, _: Tables) -> DataFrame:
        placed = rows.withColumn("place", F.struct("_metadata.file_path", "_metadata.row_index"))
        firsts = (placed.groupBy(key).agg(F.min("place").alias("first_place"), F.count("*").alias("copies"))
                  .where("copies > 1").drop("copies"))
        return placed.join(firsts, key).where(F.col("place") != F.col("first_place")).select(*rows.columns)

    return failing


def _unlinked(column: str, other: str, key: str) -> Callable[[DataFrame, Tables], DataFrame]:
    """Rows whose ``column`` is no ``key`` of the other table."""
    def failing(rows: DataFrame, tables: Tables) -> DataFrame:
        known = tables.read(other).select(F.col(key).alias(column)).distinct()
        return rows.join(known, column, "left_anti").select(*rows.columns)

    return failing


def _late(rows: DataFrame, _: Tables) -> DataFrame:
    on_time = partition_date() == F.to_date("session_creation_time")
    return rows.where(~F.coalesce(on_time, F.lit(False)))


def _incomplete(rows: DataFrame, _: Tables) -> DataFrame:
    return rows.where(F.col("msg_from").isNull() | F.col("session_creation_time").isNull())


CHECKS = {
    "sessions_repeated": Check("bot_sessions", ["session_id"], _repeated("session_id")),
    "sessions_late": Check("bot_sessions", ["year", "month", "day", "session_creation_time"], _late),
    "messages_repeated": Check("bot_messages", ["id"], _repeated("id")),
    "messages_incomplete": Check("bot_messages", ["msg_from", "session_creation_time"], _incomplete),
    "messages_unlinked": Check("bot_messages", ["session_id"], _unlinked("session_id", "bot_sessions", "session_id")),
    "events_unlinked": Check("delivery_events", ["session_id"], _unlinked("session_id", "bot_sessions", "session_id")),
    "variables_unlinked": Check("user_vars", ["session_id"], _unlinked("session_id", "bot_sessions", "session_id")),
    "searches_unlinked": Check("intent_searches", ["message_id"], _unlinked("message_id", "bot_messages", "id")),
    "responses_unlinked": Check("search_responses", ["id"], _unlinked("id", "intent_searches", "id")),
    "buttons_unlinked": Check("search_buttons", ["message_id"], _unlinked("message_id", "bot_messages", "id")),
}


def rows_per_table(tables: Tables) -> dict[str, int]:
    """Rows of every checked table; a table that is empty or lacks a column is an error."""
    counts = {}
    for name, check in CHECKS.items():
        rows = tables.read(check.table)
        missing = [c for c in check.columns if c not in rows.columns]
        if missing:
            raise ValueError(f"{name}: {check.table} lacks {', '.join(missing)}")
        if check.table not in counts:
            counts[check.table] = rows.count()
        if not counts[check.table]:
            raise ValueError(f"{check.table} is empty")
    return counts
