"""What each of several document filters removes, in every order that they can be applied in.

Documents arrive as a stream of files. Each gets a mask with one bit for every filter that it
fails; per part of the corpus and mask, counters say how many documents there are. All orders
follow from these counters, as a filter removes what fails it and none of the filters before.

One filter is not about a text alone: a document fails as a copy if another with a smaller id
has the same text. The stream therefore keeps, for each text, the smallest id so far. Every
document is counted as a copy at first. The one with the smallest id of its text is then moved
to its own mask, and an earlier one that it replaces back to that of a copy. Counters, states
and moves are small tables, one folder per micro-batch. A batch that runs again after a failure
writes its folders anew, so nothing counts twice.

Null texts count as empty ones. Rows without an id are never copies, nor is anything their
copy. Rows that repeat an id with its text are no copies of each other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ["n", "good", "toxic"]
DOCUMENT = "doc_id long, part string, text binary, mask int, good int, toxic int"
MOVE = f"{DOCUMENT}, n long, entering boolean"
COUNTERS = "part string, mask int, n long, good long, toxic long"


def _batch_path(root: str, number: int) -> str:
    return os.path.join(root, f"batch={number}")


def _stored(table: DataFrame, root: str, number: int) -> DataFrame:
    """Writes what micro-batch ``number`` adds to the table at ``root``, and reads it back."""
    table.write.mode("overwrite").parquet(_batch_path(root, number))
    return table.sparkSession.read.schema(table.schema).parquet(_batch_path(root, number))


def masked(docs: DataFrame, labels: DataFrame, filters: dict[str, Callable[[Column], Column]], part: str) -> DataFrame:
    """Per document its part, the digest of its text, the mask of the filters it fails, and its labels."""
    text = F.coalesce("text", F.lit(""))
    mask = sum((fails(text).cast("int") * (1 << i) for i, fails in enumerate(filters.values())), F.lit(0))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                       F.unhex(F.sha2(text.cast("binary"), 256)).alias("text"), mask.alias("mask"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return rows.join(known, "doc_id", "left").fillna(0, ["good", "toxic"])


def moves(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Documents whose mask changes with a batch: those ``entering`` as the first of their text, and those they replace.

    ``earlier`` holds all that entered in earlier batches.
    """
    # Spark drops all but the first rows of a text before it shuffles them, so thousands of copies don't meet.
    first = F.rank().over(Window.partitionBy("text").orderBy("doc_id"))
    new = rows.filter("doc_id is not null").withColumn("place", first).filter("place = 1").drop("place")
    new = new.groupBy(new.columns).agg(F.count("*").alias("n"))
    both = new.withColumn("entering", F.lit(True)).unionByName(
        earlier.join(new.select("text").distinct(), "text", "left_semi").withColumn("entering", F.lit(False)))
    same = Window.partitionBy("text")
    both = (both.withColumn("now", F.min("doc_id").over(same))
            .withColumn("before", F.min(F.when(~F.col("entering"), F.col("doc_id"))).over(same)))
    replaced = (F.col("doc_id") == F.col("before")) & (F.col("now") < F.col("before"))
    return both.filter(F.when(F.col("entering"), F.col("doc_id") == F.col("now")).otherwise(replaced)).drop("now", "before")


def count_masks(docs: DataFrame, labels: DataFrame, filters: dict[str, Callable[[Column], Column]], out: str,
                part: str = "source") -> DataFrame:
    """Runs the stream ``docs`` (doc_id, text, ``part``) to its end: documents per part and mask, with their labels.

    ``filters`` maps a name to what a text must fulfil to fail. The bit after theirs marks copies. ``out`` holds the
    tables and the checkpoint; a stopped run goes on from there, and a later one takes in only new files.
    """
    copy = 1 << len(filters)
    documents, first, counters = (os.path.join(out, name) for name in ("documents", "first", "counters"))

    def take(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        rows = _stored(masked(batch, labels, filters, part), documents, number)
        earlier = [_batch_path(first, n) for n in range(number)]
        states = spark.read.schema(MOVE).parquet(*earlier) if earlier else spark.createDataFrame([], MOVE)
        moved = _stored(moves(rows, states.filter("entering").drop("entering")), first, number)
        mask, sign = F.col("mask"), F.when(F.col("entering"), F.col("n")).otherwise(-F.col("n"))
        at_first = F.when(F.col("doc_id").isNull(), mask).otherwise(mask + copy)
        changes = (rows.select("part", at_first.alias("mask"), F.lit(1).alias("n"), "good", "toxic")
                   .union(moved.select("part", mask, sign, "good", "toxic"))
                   .union(moved.select("part", mask + copy, -sign, "good", "toxic")))
        _stored(changes.groupBy("part", "mask").agg(
            F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col(label)).alias(label) for label in COUNTS[1:]]),
            counters, number)

    query = (docs.writeStream.foreachBatch(take).option("checkpointLocation", os.path.join(out, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    changes = docs.sparkSession.read.schema(COUNTERS).parquet(counters)
    return changes.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])


def order_effects(counters: DataFrame, names: str) -> DataFrame:
    """For every part, order of the filters and step, what that step's filter removes and what it leaves.

    ``names`` has one letter per bit of the masks, the lowest first.
    """
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": 1 << names.index(name),
              "before": sum(1 << names.index(x) for x in order[:i])}
             for order in permutations(names) for i, name in enumerate(order)]
    step = F.explode(F.from_json(F.lit(json.dumps(steps)),
                                 "array<struct<filter_order: string, step: int, own: int, before: int>>"))
    # At most one entry per mask.
    parts = counters.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("masks"))
    rows = parts.select("part", "masks", step.alias("s")).select("part", "masks", "s.*")
    own, before = F.col("own"), F.col("before")

    def total(holds: Callable[[Column], Column], value: Callable[[Column], Column] = lambda x: x["n"]) -> Column:
        return F.aggregate(F.filter("masks", lambda x: holds(x["mask"])), F.lit(0).cast("long"),
                           lambda so_far, x: so_far + value(x))

    def removed(mask: Column) -> Column:
        return (mask.bitwiseAND(own) != 0) & (mask.bitwiseAND(before) == 0)

    orders = factorial(len(names))
    return rows.select(
        "part", "filter_order", "step",
        total(lambda m: m.bitwiseAND(before + own) == 0).alias("kept"),
        total(removed).alias("removed"),
        total(lambda m: (m.bitwiseAND(own) != 0) & (m.bitwiseAND(before) != 0)).alias("redundant"),
        total(lambda m: m == own).alias("unique_fails"),
        total(removed, lambda x: x["good"]).alias("good_lost"),
        total(removed, lambda x: x["toxic"]).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in the same number of orders.
        total(lambda m: m.bitwiseAND(own) != 0,
              lambda x: (x["n"] * orders / F.bit_count(x["mask"])).cast("long")).alias("shapley"))
