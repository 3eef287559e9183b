"""Service availability from stored status pages.

Each fetched page is parsed where it lies (regular expressions over the page
text, no browser); the month's indicator is the value of the latest fetch in
the month that yields one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlastat.functions.availability import extract_availability
from parlastat.period import Period


def availability_by_page(pages: DataFrame) -> DataFrame:
    """One row per stored page with its availability percentage (null when none is found)."""
    return pages.select("url", "fetched_at", extract_availability(F.col("html")).alias("availability"))


def availability_monthly(by_page: DataFrame, p: Period) -> DataFrame:
    """Latest in-period fetch with a value (ties: larger value); one row, nulls when none."""
    rows = by_page.where(p.contains(F.col("fetched_at")) & F.col("availability").isNotNull())
    best = rows.agg(F.max(F.struct("fetched_at", "availability")).alias("best"))
    return best.select(p.start_col().alias("period"), F.col("best.availability").alias("availability"),
                       F.col("best.fetched_at").alias("fetched_at"))
