"""Records of delimited files whose quoted values may hold line breaks, read by many tasks per file.

Spark hands a large file out in blocks, and a block may begin inside a quoted value. Whether it
does follows from the number of quotes before it: each block's quotes are counted first, and a
running sum over a file's blocks tells which of them begin inside a value. Every task can then cut
its own block into records. Only what crosses the end of a block is put together afterwards.

As usual in such files, a value with quotes, separators or line breaks stands in double quotes and
a quote inside it is doubled. Compressed files are read by one task each.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECES = "file string, block long, line long, record string, begins boolean, ends boolean"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the lines (file, block, line, value, inside) of each block together into records or pieces of them."""
    names = [column.split()[0] for column in PIECES.split(", ")]
    at, held = None, []  # the block, and the lines of the record that is still open
    place, begins = 0, True

    def piece(ends: bool) -> tuple:
        return (*at, place, "\n".join(held), begins, ends)

    for batch in batches:
        found = []
        for file, block, line, value, inside in zip(*(column.to_pylist() for column in batch.columns)):
            if at != (file, block):
                if held:
                    found.append(piece(False))
                at, held, open_quote, begins = (file, block), [], inside, not inside
            if not held:
                place = line
            held.append(value)
            if value.count('"') % 2:
                open_quote = not open_quote
            if not open_quote:
                found.append(piece(True))
                held, begins = [], True
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names) if found else _nothing(names)
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in piece(False)], names)


def _nothing(names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array([], kind) for kind in kinds], names)


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(file, block, line, record): every record that isn't blank, without its line end.

    ``block`` and ``line`` order the records of a file.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value")
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'))))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(quotes.alias("quotes"))
    blocks = blocks.select("file", "block", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"),
                           (F.sum("quotes").over(before.rowsBetween(Window.unboundedPreceding, 0)) % 2 == 1).alias("open"))
    # One short row per block of the files, so it is thousands of times smaller than they are.
    known = lines.join(F.broadcast(blocks), ["file", "block"])
    columns = ["file", "block", "line", "value", "inside"]
    whole = known.select(columns).mapInArrow(_cut, PIECES).where("begins and ends")
    # Few blocks begin or end inside a value; only they are cut once more, for their first and last pieces.
    pieces = known.where("inside or open").select(columns).mapInArrow(_cut, PIECES).where("not (begins and ends)")
    order = Window.partitionBy("file").orderBy("block", "line")
    numbered = pieces.withColumn("number", F.count_if("begins").over(order))
    joined = numbered.groupBy("file", "number").agg(
        F.array_sort(F.collect_list(F.struct("block", "line", "record"))).alias("parts")).select(
        "file", F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["line"].alias("line"),
        F.array_join(F.col("parts")["record"], "\n").alias("record"))
    records = whole.select("file", "block", "line", "record").union(joined)
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record != ''")


def without_header(records: DataFrame) -> DataFrame:
    """The records of every file but the first one."""
    first = records.groupBy("file").agg(F.min(F.struct("block", "line")).alias("first"))
    # One row per file.
    return records.join(F.broadcast(first), "file").where(F.struct("block", "line") != F.col("first")).drop("first")
