"""A uniform random shuffle of a table into shards of exact sizes.

How many rows each partition sends to each target is drawn first, from the exact law a
uniform shuffle would give (a hypergeometric communication matrix). Each partition then
permutes its rows and deals them out by its line of the matrix, the rows are exchanged
once, and each target permutes what it received. All orders are equally likely, and every
target has its planned size to the row.

Targets are blocks of a shard of up to ``BLOCK_ROWS`` rows, so few large shards don't
mean few large tasks. Each task draws its own line of the matrix by halving the list of
partitions; nobody holds the whole matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StructField, StructType

from parlastat.llm.rows import free_name
from parlastat.session import materialize

SHARDS = 8
BLOCK_ROWS = 20_000
SEED = 5
#: numpy draws from fewer items only.
NUMPY_BELOW = 10 ** 9


def block_sizes(rows: int, shards: int = SHARDS, block_rows: int = BLOCK_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Shard and size of every block: shards differ by one row at most, and so do the blocks of a shard."""
    blocks = max(1, -(-rows // (shards * block_rows)))
    size = rows // shards + (np.arange(shards) < rows % shards)
    within = np.arange(blocks)
    return np.repeat(np.arange(shards), blocks), (size[:, None] // blocks + (within < size[:, None] % blocks)).ravel()


def draw_taken(rng: np.random.Generator, size: int, rest: int, taken: int) -> int:
    """How many of ``taken`` random items are among ``size`` ones, with ``rest`` others: the exact law at any size.

    Probabilities follow from those next to them, outward from the likeliest number. What lies beyond ten standard
    deviations and 30 more is less than a random number can tell.
    """
    total = size + rest
    mode = (taken + 1) * (size + 1) // (total + 2)
    reach = 30 + int(10 * (taken * (size / total) * (rest / total)) ** 0.5)
    low, high = max(0, taken - rest, mode - reach), min(size, taken, mode + reach)
    k = np.arange(low, high, dtype=float)
    steps = np.log((size - k) * (taken - k) / ((k + 1) * (rest - taken + k + 1)))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(sums, rng.random() * sums[-1], "right"))


def draw_split(rng: np.random.Generator, sizes: np.ndarray, taken: int) -> np.ndarray:
    """How many of ``taken`` random items come from each of the groups with these sizes."""
    found, rest = np.zeros_like(sizes), int(sizes.sum())
    for i, size in enumerate(map(int, sizes)):
        rest -= size
        if taken and size:
            draw = rng.hypergeometric if rest + size < NUMPY_BELOW else partial(draw_taken, rng)
            found[i] = n = int(draw(size, rest, taken))
            taken -= n
    return found


def matrix_line(counts: np.ndarray, sizes: np.ndarray, partition: int, seed: int = SEED) -> np.ndarray:
    """How many rows the partition sends to each target; ``counts`` are the rows of all partitions."""
    low, high = 0, len(counts)
    while high - low > 1:
        middle = (low + high) // 2
        left = draw_split(np.random.default_rng([seed, low, high]), sizes, int(counts[low:middle].sum()))
        low, high, sizes = (low, middle, left) if partition < middle else (middle, high, sizes - left)
    return sizes


def shuffle_to_shards(rows: DataFrame, shards: int = SHARDS, seed: int = SEED,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` in random order: all columns, and shard and slot, which counts from 0 without gaps in each shard.

    Every row counts for itself, repeated ones and nulls too; shards may be empty. ``rows`` must not have columns
    of these names. It is checkpointed, as both passes must see the same partitions.
    """
    rows = materialize(rows)
    counted = rows.groupBy(F.spark_partition_id().alias("partition")).count().collect()  # one row per partition
    counts = np.zeros(max((p for p, _ in counted), default=0) + 1, np.int64)
    for partition, count in counted:
        counts[partition] = count
    shard_of, sizes = block_sizes(int(counts.sum()), shards, block_rows)
    starts = np.concatenate([np.cumsum(s) - s for s in np.split(sizes, shards)])
    to = free_name(rows, "target")
    # Lists, maps and structs have no order in Arrow; rows that differ only there may trade places in a rerun.
    order_by = [(f.name, "ascending") for f in rows.schema if not isinstance(f.dataType, (ArrayType, MapType, StructType))]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        targets = np.repeat(np.arange(len(sizes)), matrix_line(counts, sizes, partition, seed))
        np.random.default_rng([seed, partition]).shuffle(targets)
        done = 0
        for batch in batches:
            yield batch.append_column(to, pa.array(targets[done:done + batch.num_rows]))
            done += batch.num_rows

    def permute(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        block, target = block.drop_columns([to]), key[0].as_py()
        # Rows arrive in any order; sorted first, the same draw gives the same result.
        block = block.sort_by(order_by) if order_by else block
        order = np.random.default_rng([seed, len(counts), target]).permutation(block.num_rows)
        return (block.append_column("shard", pa.array(np.full(len(order), shard_of[target])))
                .append_column("slot", pa.array(starts[target] + order)))

    dealt = rows.mapInArrow(deal, StructType([*rows.schema, StructField(to, LongType())]))
    named = StructType([*rows.schema, StructField("shard", LongType()), StructField("slot", LongType())])
    return dealt.groupBy(to).applyInArrow(permute, named)
