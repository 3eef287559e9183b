"""Message counts per text and month, from a stored state that late messages can still enter.

A month-over-month report needs the counts of two months. With this state it reads only the
messages that are new; those of earlier months are there as one row per month and text.

A message that comes again, in the same load or a later one, counts once: the state also keeps
the ids, by the month of their session, and a load looks up only the months that it brings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlastat.session import materialize
from parlastat.sources.loads import LoadedTables

IDS = "id string, session_month date, load int"
COUNTS = "session_month date, month date, clean string, messages long, load int"


class TextCounts(LoadedTables):
    """The state in a folder; there may be nothing in it yet."""

    def take(self, texts: DataFrame, version: str | None = None) -> None:
        """Adds messages with their id, cleaned text, month and the month of their session.

        Nothing is read if a load of the same ``version`` is already there.
        """
        if self._has(version):
            return
        load = self._next_load()
        rows = materialize(texts.select("session_month", "month", "id", "clean").dropDuplicates(["session_month", "id"]))
        months = [r[0] for r in rows.select("session_month").distinct().collect()]  # one per month
        known = self._table("ids", IDS).where(F.col("session_month").isin(months)) if months else self._table("ids", IDS)
        new = materialize(rows.join(known, ["session_month", "id"], "left_anti"))
        (new.select("id", "session_month").write.mode("overwrite").partitionBy("session_month")
         .parquet(os.path.join(self.path, "ids", f"load={load}")))
        self._write(new.groupBy("session_month", "month", "clean").agg(F.count("*").alias("messages")), "counts", load)
        self._finish(version, load)

    def counts(self) -> DataFrame:
        """(session_month, month, clean, messages), one row each."""
        return (self._table("counts", COUNTS).groupBy("session_month", "month", "clean")
                .agg(F.sum("messages").alias("messages")))
