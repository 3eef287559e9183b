"""Mixing sources to target weights by systematic sampling.

Each source gets a target share of all words by its weight, at most ``MOST_COPIES``
times what it has; what that cap frees goes to the other sources by weight. Within a
source every document expects the same number of copies, target over size. The running
sum of these expectations starts at a random offset, and a document is taken once for
every whole number that the sum crosses at it: never more than one copy off its
expectation, and the source never more than one document off in total.

Documents are summed up in order of their length, so copies spread evenly over short
and long ones and the words taken come near the target too. The sum is built in two
steps, over cells of a source's documents of similar length and within each cell, so
that even a source with most of the corpus is spread over many tasks.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlastat.llm.rows import WORD_PATTERN, free_name, with_key
from parlastat.session import materialize

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 17
#: Lengths that differ by less than a factor of 2^(1/8) share a band; a band of a source is split over so many cells.
BANDS_PER_DOUBLING = 8
CELLS_PER_BAND = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(rows: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """Per source: source_size and target, in words. ``rows`` has the columns source and size.

    Sources take the weights in turn, ordered by name (code points), null last. Raising all targets together in
    proportion to weight, a source stops at its cap; so sources are capped in order of cap over weight, and the
    level follows from running sums in that order.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*map(F.lit, weights)), turn % len(weights))
    sizes = sizes.withColumn("weight", weight).withColumn("cap", MOST_COPIES * F.col("source_size"))
    ordered = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    # Leaving out capped sources raises the level; leaving out others lowers it. So the highest is the one that holds.
    levels = sizes.withColumn("level", level)
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def copies_to_take(rows: DataFrame, weights: Sequence[int] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """Adds source_size, target and copies to rows with id, source and size. ``rows`` is read several times."""
    band = F.floor(BANDS_PER_DOUBLING * F.log2(F.col("size") + 1)).cast("int")
    rows = rows.withColumns({"band": band, "cell": F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(CELLS_PER_BAND))})
    cell = ["source", "band", "cell"]
    running = (Window.partitionBy("source").orderBy("band", "cell")
               .rowsBetween(Window.unboundedPreceding, -1))
    cells = (rows.groupBy(*cell).count()
             .withColumn("before", F.coalesce(F.sum("count").over(running), F.lit(0))))
    targets = source_targets(rows, weights)
    cells = cells.join(targets, cells.source.eqNullSafe(targets.source)).select(
        *[cells[c].alias(f"of_{c}") for c in cell], "before", "source_size", "target")
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy(*cell).orderBy("size", "id")))
    placed = placed.join(cells, F.col("source").eqNullSafe(F.col("of_source"))
                         & (F.col("band") == F.col("of_band")) & (F.col("cell") == F.col("of_cell")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # Offsets are multiples of 2^-20, so sums with whole expectations stay exact.
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = F.col("before") + F.col("place")
    copies = F.floor(offset + expected * place) - F.floor(offset + expected * (place - 1))
    return placed.withColumn("copies", copies).select(*rows.drop("band", "cell").columns, "source_size", "target",
                                                      "copies")


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", source: str = "source", text: str = "text",
                weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """Per row of ``docs``: id, source, size in words, source_size, target and copies.

    A null text has no words. A null source is a source of its own, the last. Sources without words get none, and
    documents without words may be copied, which takes nothing. Repeated rows are documents each for itself. The
    same rows give the same plan, in whatever order they are stored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    return copies_to_take(materialize(rows), weights).withColumnsRenamed({"id": id_col, "source": source})


def mix_documents(docs: DataFrame, id_col: str = "doc_id", source: str = "source", text: str = "text",
                  weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """The mixed corpus: every document as often as the plan takes it, with all its columns."""
    key = free_name(docs, "document_key")
    keyed = with_key(docs, key, id_col, text, source)
    rows = materialize(keyed.select(F.col(key).alias("id"), F.col(source).alias("source"),
                                    word_count(F.col(text)).alias("size")))
    taken = (copies_to_take(rows, weights).groupBy("id").agg(F.sum("copies").alias("copies")).filter("copies > 0")
             .select(F.col("id").alias(key), F.sequence(F.lit(1), F.col("copies")).alias("copies")))
    copies = free_name(docs, "document_copies")
    mixed = keyed.dropDuplicates([key]).join(taken.withColumnRenamed("copies", copies), key)
    return mixed.withColumn(copies, F.explode(copies)).drop(key, copies)
