"""Near-copies of documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority among the hashes of its
word shingles. Documents whose fingerprints differ in at most ``radius`` bits are
linked, and linked documents form groups.

Candidates come from 2^(radius+1) - 1 tables. Each table looks at the bits under one
mask. The masks follow from a linear code: every bit position has a non-zero vector
of radius+1 bits, every table too, and the table sees the positions whose vector has
an odd overlap with its own. Any ``radius`` positions leave at least one table that
sees none of them, so every pair within the radius meets in some table; none is missed.

The fingerprints of a bucket are compared without listing pairs. They can differ only in
the bits that their table does not see, about 27 of them. For a radius of 2, each one announces
itself at the points that differ from it in one of these bits. Two fingerprints of the bucket
meet at such a point exactly if they differ in two bits or fewer, and fewer than 40 can
meet, so a bucket with a million near-copies costs a million small steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from parlastat.llm.components import components
from parlastat.llm.rows import free_name, keep_keys, with_key
from parlastat.session import materialize

BITS = 64
RADIUS = 2
SHINGLE = 3
SEED = 42
#: Hashes whose bits are counted at once.
BLOCK = 1 << 18


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """The SimHash of the text's word shingles as a signed 64-bit integer; 0 where it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), BLOCK):
        part = hashes[start:start + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def _fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for series in texts:
        yield pd.Series([fingerprint(text) for text in series], dtype="int64")


def masks(radius: int = RADIUS) -> list[int]:
    """The tables' bit masks, as signed 64-bit integers."""
    codes = range(1, 2 ** (radius + 1))
    found = [sum(1 << i for i in range(BITS) if (codes[i % len(codes)] & table).bit_count() % 2) for table in codes]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in found]


def _signed_bit(i: int) -> int:
    return 1 << i if i < BITS - 1 else -(1 << i)


def links(prints: DataFrame) -> DataFrame:
    """Pairs (fingerprint, other) that connect all fingerprints within two bits of each other.

    ``prints`` holds distinct values in its column ``fingerprint``.
    """
    fp = F.col("fingerprint")
    tables = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(n).alias("table"), fp.bitwiseAND(mask).alias("bits")) for n, mask in enumerate(masks())
    ])).alias("seen")).select("fingerprint", "seen.*")
    shared = tables.groupBy("table", "bits").count().filter("count > 1")
    # Per table, what to flip: nothing, or one of the bits that it does not see.
    flips = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(_signed_bit(i)).cast("long") for i in range(BITS) if not mask >> i & 1])
                      for mask in masks()])
    around = F.transform(flips[F.col("table")], lambda flip: fp.bitwiseXOR(flip))
    # Flips leave a point in its bucket, so table and point tell the bucket too.
    meetings = (tables.join(shared, ["table", "bits"], "left_semi").select("fingerprint", "table", F.explode(around).alias("point"))
                .groupBy("table", "point").agg(F.collect_list("fingerprint").alias("met")).filter(F.size("met") > 1))
    return meetings.select(F.array_min("met").alias("other"), F.explode("met").alias("fingerprint")).distinct()


def near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: id, fingerprint (a signed integer) and component_id, the smallest id in its group.

    A null text counts as empty. Texts without words share the fingerprint 0, which is linked like any other.
    Repeated rows give repeated results. Null ids take part in groups; a group with only such has a null
    component_id. Other columns of ``docs`` are ignored.
    """
    return _grouped(docs.select(F.col(id_col).alias("id"), _prints(text))).withColumnRenamed("id", id_col)


def _prints(text: str) -> Column:
    return _fingerprints.asNondeterministic()(F.col(text)).alias("fingerprint")


def _grouped(rows: DataFrame) -> DataFrame:
    """Adds component_id, the lowest id of the group, to rows that have an id and a fingerprint."""
    rows = materialize(rows)
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("lowest"))
    roots = components(links(prints.select("fingerprint"))).toDF("fingerprint", "root")
    lowest = (prints.join(roots, "fingerprint").groupBy("root").agg(F.min("lowest").alias("component_id")))
    groups = (prints.join(roots, "fingerprint", "left").join(lowest, "root", "left")
              .select("fingerprint", F.coalesce("component_id", "lowest").alias("component_id")))
    return rows.join(groups, "fingerprint", "left").select(*rows.columns, "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of every group of near-copies, the one with the smallest id; all columns stay.

    Rows with the same id and text are one document.
    """
    key = free_name(docs, "document_key")
    keyed = with_key(docs, key, id_col, text)
    # The key orders by id first, and unlike ids it is never null.
    rows = _grouped(keyed.select(F.col(key).alias("id"), _prints(text)))
    return keep_keys(keyed, key, rows.select(F.col("component_id").alias(key)).distinct())
