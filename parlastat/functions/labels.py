"""Display labels for report cells, built from integer arithmetic where rounding matters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish three-letter month abbreviations, January to December.
SPANISH_MONTHS = ["ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sep", "oct", "nov", "dic"]


def thousands_label(n: Column) -> Column:
    """Counts below 1000 as the integer, else thousands with one decimal, half up: 12345 -> '12.3K'."""
    tenths = F.floor((n + 50) / 100).cast("long")
    big = F.concat((tenths / 10).cast("long").cast("string"), F.lit("."), (tenths % 10).cast("string"), F.lit("K"))
    return F.when(n < 1000, n.cast("string")).otherwise(big)


def change_label(before: Column, now: Column, is_new: Column, new_label: str = "NUEVO") -> Column:
    """The change between two counts as '+4.5%' or '-3.0%', rounded half up; ``new_label`` for new rows.

    Tenths of a percent come from the counts themselves, as a fraction such as 28.75 % has no exact double.
    """
    tenths = F.floor(F.try_divide(2000 * F.abs(now - before) + before, 2 * before))
    sign = F.when(now >= before, F.lit("+")).otherwise(F.lit("-"))
    return F.when(is_new, F.lit(new_label)).otherwise(
        F.concat(sign, F.floor(tenths / 10).cast("string"), F.lit("."), (tenths % 10).cast("string"), F.lit("%")))


def spanish_month_label(day: Column) -> Column:
    """'abr-26' for any date in April 2026."""
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    return F.concat(F.element_at(names, F.month(day)), F.lit("-"), F.date_format(day, "yy"))


def dotted_thousands(n: Column) -> Column:
    """Integer with '.' between groups of three digits: 491135 -> '491.135'."""
    return F.translate(F.format_number(n, 0), ",", ".")
