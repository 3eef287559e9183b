"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The upper-case ASCII letters and what they become; other letters keep their case.
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A word: anything between ASCII white space. ``bytes.split()`` cuts UTF-8 text the same way.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def texts_of(batch: pa.RecordBatch, column: int) -> Iterator[bytes]:
    """The column's texts as UTF-8 bytes, null as the empty text, one at a time."""
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py() or b""


def with_key(docs: DataFrame, name: str, id_col: str, *columns: str) -> DataFrame:
    """Adds a key that tells documents apart also where ids are null or repeated.

    Within a struct, nulls equal each other, in joins too. Rows with the same key are repeats of one document.
    """
    return docs.withColumn(name, F.struct(F.col(id_col).alias("id"), F.xxhash64(*columns).alias("content")))


def keep_keys(docs: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """One row for each of ``keys`` (which has only the column ``key``), without the key.

    Repeats meet in the map tasks already, and the join reuses the same exchange.
    """
    return docs.dropDuplicates([key]).join(keys, key, "left_semi").drop(key)


def number_within(rows: DataFrame, group: str, order: list[str], cells: int = 64) -> DataFrame:
    """Adds ``place``: the rows of each group numbered from 0.

    Groups are cut into cells by a hash of the ordering columns and the cells numbered one after another, so a
    group with most of the rows is still sorted by many tasks.
    """
    rows = rows.withColumn("cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    running = Window.partitionBy("of").orderBy("of_cell").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(F.col(group).alias("of"), F.col("cell").alias("of_cell")).count()
              .select("of", "of_cell", F.coalesce(F.sum("count").over(running), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy(group, "cell").orderBy(*order)) - 1
    placed = rows.withColumn("in_cell", place).join(before, (F.col(group) == F.col("of"))
                                                    & (F.col("cell") == F.col("of_cell")))
    return placed.withColumn("place", F.col("before") + F.col("in_cell")).select(*rows.drop("cell").columns, "place")
