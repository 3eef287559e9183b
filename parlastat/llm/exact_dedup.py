"""Exact deduplication against a history kept as minimal perfect hash tables.

Every text is reduced to the SHA-256 digest of its normalised form. The distinct
digests of the history are dealt into buckets of a few thousand, and each bucket
becomes a minimal perfect hash table: a small array of seeds gives every digest its own
slot, with no slot left over. A slot holds the full digest, the row that stays for it
and its number of rows. Looking up a digest costs one seed, one slot and a comparison
of 32 bytes; the comparison also exposes digests that the history has never seen.

New rows whose digest is found are repeats. The others are grouped among themselves.
Both sides are first reduced to distinct digests, so a text with a billion copies is as
light as any other, and buckets stay small because digests are spread evenly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlastat.llm.rows import ascii_lower, free_name, keep_keys, with_key
from parlastat.session import materialize

DIGEST = 32
#: Digests per hash table, on average.
BUCKET = 4096
#: Digests per seed, on average: more save space and take longer to build.
PER_SEED = 3

TABLES = "bucket long, seeds binary, digests binary, ids array<long>, rows array<long>, sizes array<long>"
FOUND = "digest binary, id long, row long, size long"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(ascii_lower(text), F.lit("")).cast("binary"), 256))


def _parts(digests: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three independent 64-bit numbers of each digest; it is random enough to need no further hashing."""
    words = np.frombuffer(digests, "<u8").reshape(-1, DIGEST // 8)
    return words[:, 0], words[:, 1], words[:, 2] | np.uint64(1)


def _slots(base: np.ndarray, step: np.ndarray, seed: np.ndarray, n: int) -> np.ndarray:
    return (((base + seed.astype(np.uint64) * step) >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)


def build_table(digests: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Seeds, and the slot of each of the (distinct) digests: a permutation of 0 to n-1."""
    which, base, step = _parts(digests)
    n = len(which)
    seeds = np.zeros(-(-n // PER_SEED), np.int64)
    owner = (which % np.uint64(len(seeds))).astype(np.int64)
    order = np.argsort(owner, kind="stable")
    members = np.split(order, np.cumsum(np.bincount(owner, minlength=len(seeds)))[:-1])
    slots, free = np.zeros(n, np.int64), np.ones(n, bool)
    trial = np.arange(1, 65)
    for group in sorted(range(len(seeds)), key=lambda g: -len(members[g])):
        own = members[group]
        if len(own) < 2:
            break
        seed = 0
        while True:  # 64 seeds at a time, until one puts all members on free slots of their own
            tried = _slots(base[own][:, None], step[own][:, None], trial[None, :] + seed, n).astype(np.int64)
            ordered = np.sort(tried, axis=0)
            good = free[tried].all(axis=0) & (ordered[1:] != ordered[:-1]).all(axis=0)
            if good.any():
                at = int(good.argmax())
                seeds[group], slots[own] = seed + at + 1, tried[:, at]
                free[tried[:, at]] = False
                break
            seed += len(trial)
    # A digest alone under its seed takes any slot that is left; the seed then is that slot, below zero.
    left = iter(np.flatnonzero(free))
    for group, own in enumerate(members):
        if len(own) == 1:
            slots[own] = next(left)
            seeds[group] = -1 - slots[own][0]
    return seeds, slots


def look_up(seeds: np.ndarray, n: int, digests: bytes) -> np.ndarray:
    """The slot in which each digest would have to be."""
    which, base, step = _parts(digests)
    seed = seeds[(which % np.uint64(len(seeds))).astype(np.int64)]
    return np.where(seed < 0, -1 - seed, _slots(base, step, np.abs(seed), n).astype(np.int64))


def _build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    seeds, slots = build_table(b"".join(rows.digest))
    rows = rows.iloc[np.argsort(slots)]
    return pd.DataFrame({"bucket": [key[0]], "seeds": [seeds.tobytes()], "digests": [b"".join(rows.digest)],
                         "ids": [rows.id.to_numpy()], "rows": [rows.row.to_numpy()], "sizes": [rows["size"].to_numpy()]})


def _match(key: tuple, new: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
    """The new digests that the history's table holds."""
    if new.empty or table.empty:
        return new.iloc[:0][["digest", "id", "row", "size"]]
    known = table.iloc[0]
    asked = b"".join(new.digest)
    slots = look_up(np.frombuffer(known.seeds, np.int64), len(known.ids), asked)
    held = np.frombuffer(known.digests, np.uint8).reshape(-1, DIGEST)[slots]
    same = (held == np.frombuffer(asked, np.uint8).reshape(-1, DIGEST)).all(axis=1)
    slots = slots[same]
    return pd.DataFrame({"digest": new.digest[same].to_numpy(), "id": np.asarray(known.ids)[slots],
                         "row": np.asarray(known["rows"])[slots], "size": np.asarray(known.sizes)[slots]})


def _distinct(rows: DataFrame, buckets: int) -> DataFrame:
    """Per digest the row with the largest id (of equals, the later row) and the number of rows."""
    return (rows.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("best"), F.count("*").alias("size"))
            .select("digest", "best.*", "size",
                    F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")))


def history_tables(history: DataFrame, buckets: int) -> DataFrame:
    """The hash tables of the history's rows (id, row, digest), one row per bucket."""
    return _distinct(history, buckets).groupBy("bucket").applyInPandas(_build, TABLES)


def resolve(history: DataFrame, new: DataFrame) -> DataFrame:
    """Per distinct digest of both tables: the id and row that stay, and the number of rows.

    Both tables have the columns id, row and digest; all ids of the history are larger than those of ``new``,
    so where the history has a digest, its row stays.
    """
    buckets = 1 + history.count() // BUCKET
    tables = materialize(history_tables(history, buckets))
    fresh = _distinct(new, buckets)
    repeats = fresh.groupBy("bucket").cogroup(tables.groupBy("bucket")).applyInPandas(_match, FOUND)
    added = fresh.join(repeats.select("digest", F.lit(True).alias("known")), "digest", "left")
    slots = tables.select(F.explode(F.arrays_zip(
        F.transform(F.sequence(F.lit(0), F.size("ids") - 1),
                    lambda i: F.substring("digests", i * DIGEST + 1, F.lit(DIGEST))).alias("digest"),
        "ids", "rows", "sizes")).alias("slot")).select("slot.*").toDF("digest", "id", "row", "size")
    more = added.filter("known").select("digest", F.col("size").alias("more"))
    kept = slots.join(more, "digest", "left").withColumn("size", F.col("size") + F.coalesce("more", F.lit(0)))
    return kept.drop("more").union(added.filter("known is null").select("digest", "id", "row", "size"))


def _judged(rows: DataFrame) -> DataFrame:
    """Adds keep_id, group_size and kept to rows with id and digest; further columns stay."""
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    middle = rows.agg(F.percentile_approx("id", 0.5)).first()[0]
    recent = F.coalesce(F.col("id") >= F.lit(middle).cast("long"), F.lit(False))
    found = resolve(rows.filter(recent), rows.filter(~recent))
    found = found.select("digest", F.col("id").alias("keep_id"), F.col("row").alias("keep_row"),
                         F.col("size").alias("group_size"))
    return (rows.join(found, "digest").withColumn("kept", F.col("row") == F.col("keep_row"))
            .drop("row", "keep_row"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: id, digest, keep_id (the id that stays for this text), group_size and kept.

    The half of the rows with the larger ids is the history, as the largest id stays; the other half is looked up
    in it. Of rows with the same text and id just one is kept. A row without an id stays only if no copy has one;
    keep_id is null then. Null texts count as empty. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_digest(F.col(text)).alias("digest"))
    return _judged(rows).withColumnRenamed("id", id_col)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of every group of equal texts, the one with the largest id; all columns stay."""
    key = free_name(docs, "document_key")
    keyed = with_key(docs, key, id_col, text)
    rows = keyed.select(F.col(id_col).cast("long").alias("id"), text_digest(F.col(text)).alias("digest"), key)
    return keep_keys(keyed, key, _judged(rows).filter("kept").select(key))
