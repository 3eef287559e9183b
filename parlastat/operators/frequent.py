"""The most frequent values of a column, counted exactly, without shuffling the rare ones.

Most texts that people write occur once or twice. Counting them all only to find the top of the
list sends nearly every text through the shuffle. Here, a sample proposes ``k`` values; the lowest
of their exact counts is a bound that every value of the true top reaches. Rows are then counted by
the hash of their value, in a fixed number of cells. A value in a cell below the bound can't be
in the top, so only the values of the other cells are counted one by one.

The sample decides how much is counted, never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 18
SAMPLE = 0.02


def frequent_values(rows: DataFrame, column: str, k: int, count: str = "n") -> DataFrame:
    """Values with their counts: at least the ``k`` most frequent ones and all that tie with the last of them.

    ``rows`` is read four times, so it should be a stored table. Nulls are left out.
    """
    values = rows.select(column).where(F.col(column).isNotNull())
    # k values and one number per cell at most: both are small enough to broadcast.
    proposed = (values.sample(SAMPLE, seed=1).groupBy(column).count()
                .orderBy(F.desc("count"), column).limit(k).select(column))
    exact = values.join(F.broadcast(proposed), column, "left_semi").groupBy(column).count()
    found = exact.agg(F.count("*").alias("values"), F.min("count").alias("lowest")).first()
    bound = found["lowest"] if found["values"] == k else 1
    cell = F.pmod(F.xxhash64(column), F.lit(CELLS)).alias("cell")
    full = values.groupBy(cell).count().where(F.col("count") >= bound).select("cell")
    return (values.withColumn("cell", cell).join(F.broadcast(full), "cell", "left_semi")
            .groupBy(column).agg(F.count("*").alias(count)).where(F.col(count) >= bound))
