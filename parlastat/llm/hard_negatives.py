"""Hard negatives for contrastive training: rows nearly as close to an anchor as its positives, with another label.

An anchor's positives are the ``POSITIVES`` rows of its label with the highest scores. A negative
for one of them scores between ``LOWEST`` and ``HIGHEST`` hundredths of the positive; the first
``NEGATIVES`` count. Scores are inner products of 64-bit integers, and of equal ones the smaller
id comes first.

Scores are computed in tiles of anchors and rows by Strassen's recursion, which needs only
additions and subtractions of integers around its smaller products, so all results are exact.
Each task keeps, per anchor, just the best few rows that it has seen; these short lists are
merged between tasks. Anchors go to all tasks in waves of about ``WAVE``, so memory and what is
sent at once stay bounded, and each wave's result is stored before the next one starts.

Rows without an id, a label or a vector take no part. Vectors of different length are filled up
with zeros. Rows that repeat an id count one by one as positives and negatives, but not as their
own anchor's; of anchors that share an id, the one with the smallest label and vector counts.
Scores must fit in 64 bits.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parlastat.session import scratch_path

POSITIVES, NEGATIVES, LOWEST, HIGHEST = 5, 3, 50, 95
WAVE = 16384
#: Anchors and rows of one tile, and the side below which matrices are multiplied directly.
TILE_ANCHORS, TILE_ROWS, LEAF = 1024, 2048, 48
NONE = np.iinfo(np.int64).min
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two integer matrices by Strassen's recursion."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * inner
        # Up to here, floating-point numbers hold every sum exactly.
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if 0 <= largest < 2 ** 53 else a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.split(half, 2, axis=1) for half in np.split(a, 2))
    (b11, b12), (b21, b22) = (np.split(half, 2, axis=1) for half in np.split(b, 2))
    m1, m2 = product(a11 + a22, b11 + b22), product(a21 + a22, b11)
    m3, m4 = product(a11, b12 - b22), product(a22, b21 - b11)
    m5, m6, m7 = product(a11 + a12, b22), product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


@dataclass
class BestRows:
    """For each of several lists, the highest scores with their ids; rows must come by rising id."""

    score: np.ndarray
    id: np.ndarray

    @staticmethod
    def empty(lists: int, size: int) -> BestRows:
        return BestRows(np.full((lists, size), NONE), np.full((lists, size), NONE))

    def add(self, at: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Adds rows to the lists ``at``."""
        if not len(at):
            return
        size = self.score.shape[1]
        lists = np.unique(at)
        at = np.concatenate([np.repeat(lists, size), at])
        score = np.concatenate([self.score[lists].ravel(), score])
        ids = np.concatenate([self.id[lists].ravel(), ids])
        # Stable: what came earlier has the smaller id. ~x falls as x rises, without overflow.
        order = np.lexsort((~score, at))
        first = np.searchsorted(at[order], lists)
        chosen = order[first[:, None] + np.arange(size)]
        self.score[lists], self.id[lists] = score[chosen], ids[chosen]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, score and id of all rows kept."""
        at, place = np.nonzero(self.score != NONE)
        return at, self.score[at, place], self.id[at, place]


@dataclass
class Rows:
    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray

    @staticmethod
    def of(batch: pa.RecordBatch | pa.Table, width: int) -> Rows:
        """Rows of (id, label, vector), with the vectors cut or filled up to ``width``."""
        column = batch.column(2)
        length = pc.list_value_length(column).to_numpy(zero_copy_only=False) if batch.num_rows else np.zeros(0, np.int64)
        vector = np.zeros((batch.num_rows, width), np.int64)
        place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        inside = place < width
        vector[np.repeat(np.arange(len(length)), length)[inside], place[inside]] = (
            pc.list_flatten(column).to_numpy(zero_copy_only=False)[inside])
        return Rows(*(np.array(batch.column(i), np.int64) for i in (0, 1)), vector)

    def __getitem__(self, at: np.ndarray | slice) -> Rows:
        return Rows(self.id[at], self.label[at], self.vector[at])


def _tiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Rows]:
    """Small tiles at first: until the lists are full, every score enters them."""
    size = 32
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            yield Rows.of(batch.slice(at, size), width)
            at, size = at + size, min(2 * size, TILE_ROWS)


def _found(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _ranked(found: DataFrame, lists: list[str], size: int) -> DataFrame:
    """The first ``size`` rows of every list, from the short lists of all tasks."""
    place = F.row_number().over(Window.partitionBy(*lists).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= size)


def _positives(rows: DataFrame, anchors: Rows) -> DataFrame:
    """(anchor, score, id, rank) of the best rows of each anchor's label; ``anchor`` is its place in ``anchors``."""
    of_label = {label: np.flatnonzero(anchors.label == label) for label in np.unique(anchors.label)}

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows.empty(len(anchors.id), POSITIVES)
        for tile in _tiles(batches, anchors.vector.shape[1]):
            for label in np.unique(tile.label):
                same = tile[tile.label == label]
                for start in range(0, len(of_label.get(label, ())), TILE_ANCHORS):
                    at = of_label[label][start:start + TILE_ANCHORS]
                    score = product(anchors.vector[at], same.vector.T)
                    i, j = np.nonzero((score > best.score[at, -1:]) & (anchors.id[at, None] != same.id))
                    best.add(at[i], score[i, j], same.id[j])
        yield _found(["anchor", "score", "id"], *best.rows())

    return _ranked(rows.mapInArrow(collect, "anchor long, score long, id long"), ["anchor"], POSITIVES)


def _negatives(rows: DataFrame, anchors: Rows, positive: np.ndarray) -> DataFrame:
    """(anchor, place, score, id, rank): the best rows of other labels within the window of each positive score.

    ``positive`` has a row per anchor and a column per positive, ``NONE`` where there are fewer.
    """
    # Whole numbers n with LOWEST * p <= 100 * n <= HIGHEST * p; none for a missing or negative p.
    there = positive >= 0
    p = np.where(there, positive, 0)
    lowest = np.where(there, -(-p * LOWEST // 100), 0)
    highest = np.where(there, p * HIGHEST // 100, -1)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows.empty(positive.size, NEGATIVES)
        for tile in _tiles(batches, anchors.vector.shape[1]):
            for start in range(0, len(anchors.id), TILE_ANCHORS):
                at = slice(start, start + TILE_ANCHORS)
                score = product(anchors.vector[at], tile.vector.T)
                # What a score must exceed to enter the list of each positive.
                least = np.maximum(best.score[:, -1].reshape(positive.shape)[at], lowest[at] - 1)
                i, j = np.nonzero((score > least.min(1, keepdims=True)) & (score <= highest[at].max(1, keepdims=True))
                                  & (anchors.label[at, None] != tile.label))
                value = score[i, j]
                for place in range(positive.shape[1]):
                    fits = (value > least[i, place]) & (value <= highest[at][i, place])
                    best.add((start + i[fits]) * positive.shape[1] + place, value[fits], tile.id[j[fits]])
        at, score, ids = best.rows()
        yield _found(["anchor", "place", "score", "id"], *np.divmod(at, positive.shape[1]), score, ids)

    return _ranked(rows.mapInArrow(collect, "anchor long, place long, score long, id long"), ["anchor", "place"], NEGATIVES)


def _wave(rows: DataFrame, chosen: DataFrame) -> DataFrame | None:
    """The negatives of the anchors in ``chosen``, which are few enough for every task."""
    table = chosen.toArrow()
    if not table.num_rows:
        return None
    anchors = Rows.of(table.combine_chunks(), max(pc.max(pc.list_value_length(table["vector"])).as_py(), 1))
    found = _positives(rows, anchors).select("anchor", F.col("rank") - 1, "score", "id").toArrow()  # POSITIVES an anchor
    at, place, score, ids = (column.to_numpy() for column in found.columns)
    positive, positive_id = BestRows.empty(len(anchors.id), POSITIVES).score, np.zeros((len(anchors.id), POSITIVES), np.int64)
    positive[at, place], positive_id[at, place] = score, ids

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, place = (batch.column(i).to_numpy() for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.id[at]), pa.array(positive_id[at, place]), batch.column(2), batch.column(3),
                 pa.array(positive[at, place]), batch.column(4)], [name.split()[0] for name in FOUND.split(", ")])

    return _negatives(rows, anchors, positive).select("anchor", "place", "rank", "id", "score").mapInArrow(named, FOUND)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", label: str = "label",
                        vector: str = "vector") -> DataFrame:
    """Per anchor, positive and rank a negative, with both scores; the rows where ``anchor`` holds are anchors.

    Labels are integers, vectors arrays of integers.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).cast("array<long>").alias("vector"), anchor.alias("anchor")).filter(
        F.col("id").isNotNull() & F.col("label").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    anchors = (rows.filter("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
               .select("id", "row.label", "row.vector"))
    # By rising id, of equal scores a task sees the one that counts first.
    rows = rows.drop("anchor").sortWithinPartitions("id")
    waves = -(-anchors.count() // WAVE)
    out = scratch_path(vectors.sparkSession, "negatives")
    for n in range(waves):
        found = _wave(rows, anchors.filter(F.pmod(F.xxhash64("id"), F.lit(waves)) == n))
        if found is not None:
            found.write.parquet(os.path.join(out, f"wave={n}"))
    if not waves:
        return vectors.sparkSession.createDataFrame([], FOUND)
    return vectors.sparkSession.read.schema(FOUND).parquet(out).drop("wave")
