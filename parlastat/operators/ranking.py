"""Top-k and full rankings with an explicit total order.

``top_k`` with a bound plans as ``TakeOrderedAndProject``: each task keeps
its own best ``k`` rows and only those are merged, so the ranking never
gathers the whole input. Ranks are then numbered over the ``k`` survivors.

A full ranking (``k=None``) must not use an unpartitioned window, which moves
every row into one task. ``rank_all`` range-partitions the rows on the order,
writes that partitioning once to the checkpoint folder (so the partition
bounds, which come from sampling, are fixed), counts the rows of each range
partition, and numbers rows inside each partition from that partition's
offset. The only data brought to the driver is one count per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlastat.session import checkpoint_root


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank",
             partitions: int | None = None) -> DataFrame:
    """Every row with its 1-based position under ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = df.repartitionByRange(n, *order).checkpoint(eager=True)
    ranged = ranged.withColumn("_part", F.spark_partition_id())
    counts = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, count in counts:
        offsets.append((part, running))
        running += count
    if not offsets:
        return df.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
    offset_map = F.create_map(*[F.lit(x) for pair in offsets for x in pair])
    w = Window.partitionBy("_part").orderBy(*order)
    return (ranged.withColumn(rank_col, (F.row_number().over(w) + F.element_at(offset_map, F.col("_part"))).cast("int"))
            .drop("_part"))


def top_k(df: DataFrame, order: list[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1.. under ``order``; ``k=None`` ranks every row."""
    if k is None:
        return rank_all(df, order, rank_col)
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(k).withColumn(rank_col, F.row_number().over(w))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Best ``k`` rows per group; Spark inserts a partial group limit before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
