"""Keys and time buckets derived from log columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

USER_KEY_LENGTH = 20


def user_key(session_id: Column | str = "session_id", n: int = USER_KEY_LENGTH) -> Column:
    """A user is the first ``n`` characters of the session id (case and spaces kept)."""
    col = F.col(session_id) if isinstance(session_id, str) else session_id
    return F.substring(col, 1, n)


def rule_family(rule_name: Column | str = "rule_name") -> Column:
    """Text before the first space of a rule name; the whole name if it has none."""
    col = F.col(rule_name) if isinstance(rule_name, str) else rule_name
    return F.substring_index(col, " ", 1)


def ceil_to_second(ts: Column | str) -> Column:
    """A ``timestamp_ntz`` rounded up to the next whole second (unchanged if whole).

    Works in the column's own type: the fractional microseconds are read with
    ``extract`` and the gap to the next second is added as a day-time interval,
    so the session time zone never enters.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    frac_us = (F.extract(F.lit("SECOND"), col) * 1_000_000).cast("long") % 1_000_000
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), ((1_000_000 - frac_us) / 1_000_000).cast("decimal(18,6)"))
    return F.when(frac_us == 0, col).otherwise(col + gap)


def partition_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """Date made from string partition columns read as integers.

    ``'4'`` and ``'04'`` are the same month; unparsable or impossible parts
    (``'13'``, ``'31'`` of April) give null instead of failing.
    """
    y = F.expr(f"try_cast({year} AS INT)")
    m = F.expr(f"try_cast({month} AS INT)")
    d = F.expr(f"try_cast({day} AS INT)")
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    valid = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    return F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))


def month_of(day: Column | str) -> Column:
    """First day of the date's month."""
    col = F.col(day) if isinstance(day, str) else day
    return F.trunc(col, "month")
