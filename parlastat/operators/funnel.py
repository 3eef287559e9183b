"""Funnels: how many rows each cleaning stage took in, removed and left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def funnel(name: str, stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per stage, in order. Each stage is a name and a table of one row and column: the rows left."""
    counts = None
    for position, (stage, left) in enumerate(stages, start=1):
        row = left.toDF("rows_left").select(F.lit(name).alias("funnel"), F.lit(position).alias("position"),
                                            F.lit(stage).alias("stage"), F.col("rows_left").cast("long"))
        counts = row if counts is None else counts.unionByName(row)
    # One row per stage, whatever the size of the tables.
    before = F.lag("rows_left").over(Window.partitionBy("funnel").orderBy("position"))
    rows = counts.withColumn("rows_in", F.coalesce(before, F.col("rows_left")))
    return rows.select("funnel", "position", "stage", "rows_in",
                       (F.col("rows_in") - F.col("rows_left")).alias("removed"), "rows_left")
