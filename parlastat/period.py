"""Reporting periods.

A period is a half-open range of whole days ``[start, end)``. Monthly reports
use calendar months; the date-range reports pass inclusive first and last days
which become the same half-open form. Bounds are turned into
``timestamp_ntz`` literals so that comparisons stay in the column's own type and
Catalyst can push them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


@dataclass(frozen=True)
class Period:
    """Half-open day range ``start <= t < end``."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"empty period {self.start} .. {self.end}")

    @staticmethod
    def month(value: str | dt.date) -> "Period":
        """Calendar month from ``'YYYY-MM'`` or any date inside it."""
        if isinstance(value, str):
            year, month = value.split("-")[:2]
            first = dt.date(int(year), int(month), 1)
        else:
            first = dt.date(value.year, value.month, 1)
        return Period(first, _add_months(first, 1))

    @staticmethod
    def of(value: "str | dt.date | Period") -> "Period":
        """A period as given, or the calendar month that ``value`` names."""
        return value if isinstance(value, Period) else Period.month(value)

    @staticmethod
    def days(first: str | dt.date, last: str | dt.date) -> "Period":
        """Inclusive day range, stored half-open."""
        first_d = dt.date.fromisoformat(first) if isinstance(first, str) else first
        last_d = dt.date.fromisoformat(last) if isinstance(last, str) else last
        return Period(first_d, last_d + dt.timedelta(days=1))

    @property
    def is_month(self) -> bool:
        return self == Period.month(self.start)

    def previous_month(self) -> "Period":
        """The calendar month before the month this period starts in."""
        return Period.month(_add_months(dt.date(self.start.year, self.start.month, 1), -1))

    def with_previous_month(self) -> "Period":
        """This month widened to also cover the month before it."""
        return Period(self.previous_month().start, self.end)

    def contains(self, ts: Column) -> Column:
        """``start <= ts < end`` for a timestamp column; null never matches."""
        return (ts >= ts_literal(self.start)) & (ts < ts_literal(self.end))

    def contains_date(self, day: Column) -> Column:
        """``start <= day < end`` for a date column; null never matches."""
        return (day >= F.lit(self.start)) & (day < F.lit(self.end))

    def start_col(self) -> Column:
        return F.lit(self.start)


def ts_literal(day: dt.date | dt.datetime) -> Column:
    """Midnight of ``day`` (or the given instant) as a ``timestamp_ntz`` literal."""
    if isinstance(day, dt.datetime):
        text = day.isoformat(sep=" ")
    else:
        text = f"{day.isoformat()} 00:00:00"
    return F.expr(f"TIMESTAMP_NTZ '{text}'")
