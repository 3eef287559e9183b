"""Packing documents into training sequences of fixed length.

Lengths are bounded by the capacity, so a histogram of them describes a corpus of any
size. The plan is made from it alone, and is small too:

1. Pieces longer than a quarter of a sequence are sorted and cut into groups of equal
   cardinality; each length is rounded up to the longest of its group.
2. With so few sizes, and at most three pieces to a sequence, the fullest configuration
   around the largest size left is found by search and repeated as often as it lasts.
3. The actual pieces replace the rounded sizes, which frees some room again.
4. Short pieces, longest first, go where they fit most tightly.

Spark then numbers the pieces of each length, and the plan says for every number where it goes.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from parlastat.llm.rows import number_within
from parlastat.llm.word_ids import TEXTS, shared
from parlastat.session import materialize

CAPACITY = 2048
GROUPS = 96
PIECES = pa.schema([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
PLACE = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])


def cut_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text: str = "text",
                  capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Per piece of every document: id, piece, start, length and ids (little-endian unsigned 32-bit).

    A document is its token ids and ``end_id``; only longer ones than ``capacity`` are cut. A null or empty text
    is one piece with just the end. Repeated rows are packed each for itself.
    """
    slim = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text))
    schema = pa.schema([pa.field(id_col, pa.int64()), *PIECES])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                rows = [(key.as_py(), n, start // 4, min(len(ids) - start, 4 * capacity) // 4,
                         ids[start:start + 4 * capacity])
                        for key, ids in zip(some.column(0), (i + end for i in words.encode(some.column(1))))
                        for n, start in enumerate(range(0, len(ids), 4 * capacity))]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                 schema=schema)

    return slim.mapInArrow(cut, f"`{id_col}` long, piece int, start long, length long, ids binary")


class Plan:
    """Where the pieces of each length go, from the number of pieces of each length."""

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS):
        self.capacity = capacity
        self.bins = 0
        #: (length, first place, first sequence, pieces per sequence, offset of the first)
        self.moves: list[tuple[int, int, int, int, int]] = []
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.levels: list[int] = []
        large = sorted((n for n in counts if 4 * n > capacity), reverse=True)
        self._fill_with_large(counts, large, groups)
        for length in sorted((n for n in counts if 4 * n <= capacity), reverse=True):
            self._best_fit(length, counts[length])

    def _free(self, room: int, first: int, count: int) -> None:
        if room and count:
            if not self.room[room]:
                insort(self.levels, room)
            self.room[room].append((first, count))

    def _fill_with_large(self, counts: dict[int, int], large: list[int], groups: int) -> None:
        per_group = -(-sum(counts[n] for n in large) // groups)
        stock: list[list[list[int]]] = []  # per group its [length, first place, pieces], longest first
        filled = per_group
        for length in large:
            done = 0
            while done < counts[length]:
                if filled == per_group:
                    stock.append([])
                    filled = 0
                take = min(counts[length] - done, per_group - filled)
                stock[-1].append([length, done, take])
                done, filled = done + take, filled + take
        sizes = [group[0][0] for group in stock]
        left = [sum(run[2] for run in group) for group in stock]
        for first in range(len(stock)):
            while left[first]:
                chosen = self._configuration(first, sizes, left)
                times = min(left[g] // chosen.count(g) for g in chosen)
                for g in chosen:
                    left[g] -= times
                self._substitute([self._draw(stock[g], times) for g in chosen], times)

    def _configuration(self, first: int, sizes: list[int], left: list[int]) -> tuple[int, ...]:
        """The fullest sequence that holds a piece of the first group and up to two of the others left."""
        best, full = (first,), sizes[first]
        usable = [g for g in range(first, len(sizes)) if left[g] > (g == first)]
        for at, second in enumerate(usable):
            size = sizes[first] + sizes[second]
            if size > self.capacity:
                continue
            if size > full:
                best, full = (first, second), size
            for third in usable[at:]:
                if full < size + sizes[third] <= self.capacity and \
                        left[third] >= 1 + (third == second) + (third == first):
                    best, full = (first, second, third), size + sizes[third]
                    break  # the groups after it are shorter
        return best

    @staticmethod
    def _draw(group: list[list[int]], times: int) -> list[list[int]]:
        drawn = []
        while times:
            run = group[0]
            take = min(times, run[2])
            drawn.append([run[0], run[1], take])
            run[1], run[2], times = run[1] + take, run[2] - take, times - take
            if not run[2]:
                group.pop(0)
        return drawn

    def _substitute(self, slots: list[list[list[int]]], times: int) -> None:
        """Puts actual pieces in, in stretches of sequences over which no slot changes its length."""
        while times:
            stretch = min(slot[0][2] for slot in slots)
            offset = 0
            for slot in slots:
                length, place, count = slot[0]
                self.moves.append((length, place, self.bins, 1, offset))
                offset += length
                slot[0][1:] = place + stretch, count - stretch
                if count == stretch:
                    slot.pop(0)
            self._free(self.capacity - offset, self.bins, stretch)
            self.bins += stretch
            times -= stretch

    def _best_fit(self, length: int, count: int) -> None:
        place = 0
        while place < count:
            at = bisect_left(self.levels, length)
            if at < len(self.levels):
                room = self.levels[at]
                first, bins = self.room[room].pop()
                if not self.room[room]:
                    self.levels.pop(at)
            else:
                room = self.capacity
                first, bins = self.bins, -(-(count - place) // (room // length))
                self.bins += bins
            each = room // length
            full = min(bins, (count - place) // each)
            if full:
                self.moves.append((length, place, first, each, self.capacity - room))
                self._free(room - each * length, first, full)
                place += full * each
            rest = count - place if full < bins else 0
            if rest:
                self.moves.append((length, place, first + full, each, self.capacity - room))
                self._free(room - rest * length, first + full, 1)
                place += rest
                full += 1
            self._free(room, first + full, bins - full)

    def lookup(self):
        """A pandas UDF from length and place to sequence_id and offset."""
        moves = np.array(sorted(self.moves), np.int64).reshape(-1, 5)
        starts = moves[:, 0] << 48 | moves[:, 1]

        @F.pandas_udf(PLACE)
        def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
            found = moves[np.searchsorted(starts, length.to_numpy() << 48 | number.to_numpy(), side="right") - 1]
            nth = number.to_numpy() - found[:, 1]
            return pd.DataFrame({"sequence_id": found[:, 2] + nth // found[:, 3],
                                 "offset": found[:, 4] + nth % found[:, 3] * found[:, 0]})

        return place


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to pieces with a ``length`` from 1 to ``capacity``.

    ``order`` names columns that tell pieces of one length apart, so that reruns agree.
    """
    pieces = materialize(pieces)
    counts = dict(pieces.groupBy("length").count().collect())  # at most ``capacity`` rows
    placed = number_within(pieces, "length", order)
    placed = placed.withColumn("goes", Plan(counts, capacity).lookup()("length", "place"))
    return placed.select(*pieces.columns, "goes.sequence_id", "goes.offset")


def sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id and ids, from packed pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part.ids))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
