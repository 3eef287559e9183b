"""Exact distinct counts over any range of days, from a stored state that late rows can still enter.

Every key ever seen, such as a user, gets a number of its own. For each day the state holds a bit
map of the numbers seen on it, cut into buckets of 32,768 bits. The maps of several days joined by
OR give the exact number of different keys in all of them, without the rows that they came from.

The state is two append-only tables, the keys' numbers and the bit maps. As bit maps only gain bits,
loads may come in any order and bring rows again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlastat.sources.loads import LoadedTables

KEYS = "kind string, key string, number long, load int"
MAPS = "date date, kind string, bucket long, bits binary, load int"


class DistinctDays(LoadedTables):
    """The state in a folder; there may be nothing in it yet."""

    def take(self, rows: DataFrame, version: str | None = None) -> None:
        """Adds (date, kind, key); rows without any of them don't count.

        Nothing is read if a load of the same ``version`` is already there.
        """
        if self._has(version):
            return
        load = self._next_load()
        seen = rows.select("date", "kind", "key").dropna().distinct()
        known = self._table("keys", KEYS)
        first = seen.groupBy("kind", "key").agg(F.min("date").alias("first")).join(known, ["kind", "key"], "left_anti")
        start = known.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
        # Keys that appeared on the same day have close numbers, so a day's bits fill few buckets.
        numbered = (first.repartitionByRange("kind", "first", "key").sortWithinPartitions("kind", "first", "key")
                    .select("kind", "key", (F.monotonically_increasing_id() + start).alias("number")))
        self._write(numbered, "keys", load)
        new = self.spark.read.schema(KEYS).parquet(os.path.join(self.path, "keys", f"load={load}"))
        numbers = known.select("kind", "key", "number").union(new.select("kind", "key", "number"))
        maps = (seen.join(numbers, ["kind", "key"])
                .groupBy("date", "kind", F.bitmap_bucket_number("number").alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")))
        self._write(maps, "maps", load)
        self._finish(version, load)

    def counts(self, first: dt.date, last: dt.date) -> DataFrame:
        """(kind, n): different keys from ``first`` to ``last``, both included."""
        chosen = self._table("maps", MAPS).where(F.col("date").between(F.lit(first), F.lit(last)))
        maps = chosen.groupBy("kind", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
        return maps.groupBy("kind").agg(F.sum("n").alias("n"))

    def rolling(self, sizes: tuple[int, ...]) -> DataFrame:
        """(date, kind, days, n): different keys in the given numbers of days that end with each date.

        Every date from the first to the last one of the state has rows, also those without any key.
        """
        maps = self._table("maps", MAPS).groupBy("date", "kind", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
        span = maps.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
        days = F.array(*map(F.lit, sizes))
        ends = F.explode(F.transform(F.sequence(F.lit(0), F.col("days") - 1), lambda n: F.date_add("date", n)))
        ranges = (maps.select("*", F.explode(days).alias("days"))
                  .select("kind", "bucket", "bits", "days", ends.alias("date"))
                  .groupBy("date", "kind", "days", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
                  .groupBy("date", "kind", "days").agg(F.sum("n").alias("n")))
        calendar = span.select(F.explode(F.sequence("first", "last")).alias("date"))
        return calendar.join(ranges, "date", "left")
