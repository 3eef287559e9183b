"""Operators over the ordered messages of a session.

A session is usually short, but nothing bounds it: one session may hold a large
share of all rows. So no step handles a session as a whole. Rows are grouped by
session and hour and ordered within the hour; the last row of an hour continues with
the first row of the session's next hour that has any. Those first rows form a table
with one row per session and hour, which is small beside the messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_ORDER = ["creation_time", "id"]
HOUR = "hour"


def hour_number(time: Column) -> Column:
    """Hours since 1970; a null time belongs to an hour after all others."""
    return F.coalesce(F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), time.cast("timestamp_ntz")),
                      F.lit(1 << 40))


def with_next(df: DataFrame, fields: list[str], partition: str = "session_id",
              order: list[str] = SESSION_ORDER, name: str = "next_row") -> DataFrame:
    """Adds ``name``: a struct of ``fields`` of the next row in the session, null after the last.

    ``order`` starts with a time; nulls come last. A column ``hour`` is used where ``df`` has it, which must not
    decrease with that time, and an exchange by session and hour before this step is reused. ``df`` is read twice.
    Rows without a session have no next row.
    """
    hours = df if HOUR in df.columns else df.withColumn(HOUR, hour_number(F.col(order[0])))
    row = F.struct(*fields)
    inside = Window.partitionBy(partition, HOUR).orderBy(*[F.asc_nulls_last(c) for c in order])
    place = F.struct(*[part for n, c in enumerate(order)
                       for part in (F.col(c).isNull().alias(f"no_{n}"), F.col(c).alias(f"at_{n}"))])
    first = hours.groupBy(partition, HOUR).agg(F.min(F.struct(place.alias("place"), row.alias("row"))).alias("first"))
    later = F.lead("first.row").over(Window.partitionBy(partition).orderBy(HOUR))
    first = first.select(partition, HOUR, later.alias("_later"))
    joined = hours.withColumn(name, F.lead(row).over(inside)).join(first, [partition, HOUR], "left")
    found = F.when(F.col(partition).isNotNull(), F.coalesce(name, "_later"))
    return joined.select(*df.columns, found.alias(name))


def collapse_runs(df: DataFrame, sender: str = "msg_from", partition: str = "session_id",
                  order: list[str] = SESSION_ORDER) -> DataFrame:
    """Keeps the last row of each run of equal ``sender`` values in a session.

    A row stays when it is the session's last or the next row's sender differs; a null sender differs from
    everything, null included.
    """
    following = with_next(df, [sender], partition, order, "_next")
    same = F.coalesce(F.col(f"_next.{sender}") == F.col(sender), F.lit(False))
    return following.where(~same).drop("_next")
