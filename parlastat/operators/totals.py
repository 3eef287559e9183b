"""Subtotal rows and scalar totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_total_row(df: DataFrame, key: str, value: str, out: str | None = None) -> DataFrame:
    """Sum of ``value`` per ``key`` plus one row with a null key holding the overall sum.

    The overall row is a global aggregate, so it exists (as 0) even on empty input.
    """
    out = out or value
    per_key = df.groupBy(key).agg(F.sum(value).cast("long").alias(out))
    overall = df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(out)).select(
        F.lit(None).cast(df.schema[key].dataType).alias(key), out)
    return per_key.unionByName(overall)


def scalar(df: DataFrame, expr: Column) -> Column:
    """A one-value aggregate of ``df`` as a scalar subquery Column.

    Spark runs the subquery once and broadcasts the value; no join and no
    collect to the driver.
    """
    return df.select(expr).scalar()
