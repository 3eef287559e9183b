"""Scoring texts with a probabilistic suffix tree over words.

The tree's nodes are contexts of different lengths: the words before a position, the
nearest first. A context gets a node if its next words, of those seen ``MIN_COUNT`` times,
diverge from what the next shorter node predicts: the gain in log-likelihood must exceed
``MIN_GAIN`` for contexts of one word, and twice as much with every further word, as there are
ever more contexts that could diverge by chance. The tree so grows with the corpus: in breadth
with every context seen a few times more, in depth as long as the counts leave room for such a
gain. A text is scored with, at each word, the longest context that has a node.

Distributions are smoothed towards the shorter context: every count gives up a discount, and
what is saved is dealt out as the shorter context would. At the root, it goes to the words that
training has not seen, in proportion to how often words were new there.

The tree is a table. Its keys are passages (a context and its next word) as 64-bit hashes, and
a text's score is the sum of its passages' values: what a passage adds to the shorter one's
log-probability, and what it takes, as a context, from the next word. The most frequent
passages go to all tasks, at most ``HEAD`` in all. The keys of the others travel packed to the
part of the table that has their range of hashes, and sums per text come back; as millions are
more frequent, no part is hot. Bit maps of limited size spare most passages without a value that
way: a passage only has one if its context has a node or it is a context with a node itself.
Where the maps are too full to tell, results stay.

A context can only grow where the next shorter one does, and few contexts of ``SPARSE`` words do.
From there on, only the stretches of the texts around those are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlastat.session import scratch_path

START, END = map(np.uint64, map(xxhash.xxh64_intdigest, ("  ", " ")))  # no word holds a space
HEAD = 1_000_000
MIN_COUNT = 3
MIN_GAIN = 6.0
DISCOUNT = 0.5
#: Passages that a task collects before it counts or packs them.
HELD = 2_000_000
#: Words of the texts, or keys, for each part of a table.
PART = 2_000_000
#: Passages of two words are counted, and texts scored, in so many rounds, to halve the shuffle files on disk at a time.
ROUNDS = 2
#: Words of the contexts from which on only stretches of the texts are read.
SPARSE = 4
#: Bytes of texts or of their hashes that are worked on at once.
CHUNK = 1 << 22
#: Words with more bytes are hashed one by one.
LONGEST = 64
#: Of each byte whether it belongs to a word.
IN_WORD = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
FACTOR, MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Bits of a map for each key, and the binary logarithm of its largest size (32 MiB).
BITS_PER_KEY, LARGEST_MAP = 32, 28
#: What a key of the tree stands for; it can be several of them.
WORD, PASSAGE, NODE = 1, 2, 4
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts, with a start and an end around each text, and the texts' numbers of them.

    Words are lower-cased, A to Z only. Null counts as the empty text.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[borders[0]:borders[-1]].tobytes().lower()
    borders = borders - borders[0]
    inside = np.frombuffer(data.translate(IN_WORD), bool)
    cut = np.ones(len(data) + 1, bool)  # whether a word can't go on from the byte before
    cut[1:-1] = ~inside[:-1] | ~inside[1:]
    cut[borders] = True
    first, last = np.flatnonzero(inside & cut[:-1]), np.flatnonzero(inside & cut[1:]) + 1
    length = last - first
    # Eight bytes at a time, of the words that have so many.
    lanes = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = length.astype(np.uint64) * FACTOR
    at = np.arange(len(first))
    for done in range(0, LONGEST, 8):
        at = at[length[at] > done]
        unused = np.maximum(8 - (length[at] - done), 0).astype(np.uint64) * np.uint64(8)
        mixed = (hashes[at] ^ lanes[first[at] + done] << unused) * FACTOR
        mixed = (mixed ^ mixed >> np.uint64(32)) * MIXER
        hashes[at] = mixed ^ mixed >> np.uint64(29)
    for i in at[length[at] > LONGEST]:
        hashes[i] = xxhash.xxh64_intdigest(data[first[i]:last[i]])
    before = np.searchsorted(first, borders)  # words before each text
    sizes = np.diff(before) + 2
    found = np.empty(len(first) + 2 * len(texts), np.uint64)
    ends = np.cumsum(sizes)
    found[ends - sizes], found[ends - 1] = START, END
    found[np.arange(len(first)) + 2 * np.repeat(np.arange(len(texts)), sizes - 2) + 1] = hashes
    return found, sizes


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For (id, training, text) the hashes of the text's words and their number."""
    for some in _chunks(batches, 2):
        keys, sizes = hash_words(some.column(2))
        borders = np.append(0, np.cumsum(sizes) * 8).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(borders), pa.py_buffer(keys)])
        yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), words, pa.array(sizes)],
                                         ["id", "training", "words", "size"])


def word_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all words of several texts, their places in the texts, and the texts' sizes."""
    borders = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64) // 8
    sizes, keys = np.diff(borders), np.frombuffer(words.buffers()[2], np.uint64, borders[-1])[borders[0]:]
    return keys, np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes), sizes


def joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The keys of passages, from those without their last word and those without their first."""
    return (context ^ context >> np.uint64(31)) * FACTOR + shorter


def longer(keys: np.ndarray) -> np.ndarray:
    """The keys of the passages one word longer that end at the same places; the first has no meaning."""
    return np.concatenate([keys[:1], joined(keys[:-1], keys[1:])])


def stretches(active: np.ndarray, place: np.ndarray, before: int) -> tuple[np.ndarray, np.ndarray]:
    """What to keep of some texts' words: up to ``before`` words before each active one, itself and the next.

    Returns the kept words' indices and their places in their stretches, which don't overlap or leave their text.
    ``place`` has the words' places in the texts. A text's end has no next word, so it is never active.
    """
    at = np.flatnonzero(active[:-1] & (place[1:] > 0))
    begin, end = at - np.minimum(place[at], before), at + 2
    apart = begin[1:] >= end[:-1]
    begin, end = begin[np.append(True, apart)[:len(at)]], end[np.append(apart, True)[:len(at)]]
    sizes = end - begin
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return inside + np.repeat(begin, sizes), inside


def _bits(keys: np.ndarray) -> np.ndarray:
    """Two bits of a word of 64, from the lower digits of each key."""
    one, last = np.uint64(1), np.uint64(63)
    return one << (keys & last) | one << (keys >> np.uint64(6) & last)


def parts_of(number: int | None) -> int:
    """How many parts a table of so many words or keys gets."""
    return max(-(-(number or 0) // PART), 1)


def bit_map(keys: DataFrame) -> Broadcast:
    """A map of the column ``key`` for ``may_hold``, which all tasks can read and the driver doesn't hold on to."""
    number = keys.count()
    size = min(max(15, (BITS_PER_KEY * number).bit_length()), LARGEST_MAP)

    def stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, = _unpacked(list(batches), "u8")
        if len(keys):
            place = (keys >> np.uint64(70 - size)).astype(np.int64)
            first = place.min()
            bits = np.zeros(place.max() - first + 1, np.uint64)
            np.bitwise_or.at(bits, place - first, _bits(keys))
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([bits.tobytes()], pa.binary())], ["first", "bits"])

    found = np.zeros(1 << size - 6, np.uint64)
    # Each task has a range of keys and so a stretch of the map, half a MiB of it or so.
    parts = max(parts_of(number), 1 << max(size - 22, 0))
    for first, bits in _dealt(keys.select("key"), parts).mapInArrow(stretch, "first long, bits binary").collect():
        bits = np.frombuffer(bits, np.uint64)
        found[first:first + len(bits)] |= bits
    return keys.sparkSession.sparkContext.broadcast(found)


def may_hold(held: Broadcast, keys: np.ndarray) -> np.ndarray:
    """False only for keys that the map was not made of."""
    bits, wanted = held.value, _bits(keys)
    return bits[keys >> np.uint64(65 - len(bits).bit_length())] & wanted == wanted


class Places:
    """Finds keys in a sorted table by the place where their first digits begin, as hashes are spread evenly."""

    def __init__(self, table: np.ndarray):
        digits = max(len(table).bit_length(), 1)
        self.unused = np.uint64(64 - digits)
        self.begin = np.searchsorted(table, np.arange(1 << digits, dtype=np.uint64) << self.unused)
        self.table = np.append(table, np.uint64(2 ** 64 - 1))

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The keys' places, -1 for those that the table lacks."""
        at = self.begin[keys >> self.unused]
        there = self.table[at]
        found, left = np.where(there == keys, at, -1), np.flatnonzero(there < keys)
        while len(left):
            at[left] += 1
            there, wanted = self.table[at[left]], keys[left]
            same = left[there == wanted]
            found[same], left = at[same], left[there < wanted]
        return found


class Scratch:
    """Tables that are written once and can be emptied together when nothing reads them any more."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def store(self, table: DataFrame, compression: str = "snappy") -> DataFrame:
        """Writes the table and reads it back. The shuffle files behind it, larger than itself, are freed at once."""
        conf, path = self.spark.conf, scratch_path(self.spark, "tree")
        self.paths.append(path)
        before = conf.get(FREE_SHUFFLES)
        conf.set(FREE_SHUFFLES, "true")
        try:
            table.write.parquet(path, compression=compression)
        finally:
            conf.set(FREE_SHUFFLES, before)
        return self.spark.read.parquet(path)

    def empty(self) -> None:
        while self.paths:
            self.spark.range(0).write.mode("overwrite").parquet(self.paths.pop())


def _chunks(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[pa.RecordBatch]:
    """Rows with about ``CHUNK`` bytes in the column."""
    for batch in batches:
        part = np.cumsum(np.asarray(pc.binary_length(batch.column(column)).fill_null(0)), dtype=np.int64) // CHUNK
        for at, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]):
            if end > at:
                yield batch.slice(at, end - at)


def _long(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def _by_part(keys: np.ndarray, columns: list[np.ndarray], parts: int) -> list[pa.Array]:
    """The columns of these keys, each packed into one value for every one of ``parts`` equal ranges of keys."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.min_scalar_type(parts))
    if (part[1:] < part[:-1]).any():
        order = np.argsort(part, kind="stable")
        part, columns = part[order], [column[order] for column in columns]
    ends = np.searchsorted(part, np.arange(1, parts, dtype=part.dtype))
    return [pa.array([some.tobytes() for some in np.split(column, ends)], pa.binary()) for column in columns]


def _unpacked(batches: list[pa.RecordBatch], *kinds: str) -> list[np.ndarray]:
    """The columns after the first, put together again."""
    return [np.frombuffer(b"".join(packed for batch in batches for packed in batch.column(i).to_pylist()), kind)
            for i, kind in enumerate(kinds, 1)]


def _dealt(table: DataFrame, parts: int) -> DataFrame:
    """A table of numbers with eight bytes, packed and dealt to ``parts`` tasks by ranges of its first column, the keys."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def packed() -> pa.RecordBatch:
            columns = list(map(np.concatenate, zip(*held)))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), *_by_part(columns[0], columns, parts)],
                                              ["part", *names])

        for batch in batches:
            held.append([column.to_numpy().view(np.uint64) for column in batch.columns])
            if sum(len(columns[0]) for columns in held) >= HELD:
                yield packed()
        if held:
            yield packed()

    names = table.columns
    return table.mapInArrow(pack, f"part int, {', '.join(f'{name} binary' for name in names)}").repartitionById(parts, "part")


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the keys, and where in it each new key begins."""
    # Places in lieu of the keys' last digits: sorting such numbers takes a fraction of the time of argsort.
    last = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (np.sort(keys & ~last | np.arange(len(keys), dtype=np.uint64)) & last).view(np.int64)
    found = keys[order]
    if (found[1:] < found[:-1]).any():  # some keys differ in their last digits only
        again = np.argsort(found, kind="stable")
        order, found = order[again], found[again]
    return order, np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(keys)])


def _totals(numbers: np.ndarray, first: np.ndarray, add: np.ufunc = np.add) -> np.ndarray:
    return add.reduceat(numbers, first) if len(first) else numbers


def _add_up(table: DataFrame, keys_of: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]], columns: list[str],
            parts: int, least: int) -> DataFrame:
    """Counts of the keys in all rows of ``table``: key, the other ``columns`` and n, which is ``least`` at least.

    ``keys_of`` gives for some rows the columns that make up a key, one or two. ``parts`` tasks add up the counts, which
    travel as a few packed rows per task, as nearly all passages are different ones.
    """
    def key(columns: list[np.ndarray]) -> np.ndarray:
        return joined(*columns) if len(columns) > 1 else columns[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def partial() -> pa.RecordBatch:
            parts_of_key = list(map(np.concatenate, zip(*held)))
            held.clear()
            keys = key(parts_of_key)
            order, first = _groups(keys)
            at, n = order[first], np.diff(np.append(first, len(keys))).astype(np.uint32)
            packed = _by_part(keys[at], [*(column[at] for column in parts_of_key), n], parts)
            return pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), *packed], ["part", *columns, "n"])

        for some in _chunks(batches):
            held.append(keys_of(some))
            if sum(len(columns[0]) for columns in held) >= HELD:
                yield partial()
        if held:
            yield partial()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *parts_of_key, n = _unpacked(list(batches), *["u8"] * len(columns), "u4")
        keys = key(parts_of_key)
        order, first = _groups(keys)
        total = _totals(n[order].astype(np.int64), first)
        often = total >= least
        at = order[first[often]]
        yield pa.RecordBatch.from_arrays(
            [_long(keys[at]), *(_long(column[at]) for column in parts_of_key), pa.array(total[often])],
            ["key", *(f"{name}_" for name in columns), "n"])

    packed = table.mapInArrow(count, f"part int, {', '.join(f'{name} binary' for name in columns)}, n binary")
    return packed.repartitionById(parts, "part").mapInArrow(
        add_up, f"key long, {', '.join(f'{name}_ long' for name in columns)}, n long")


def _around(training: DataFrame, depth: int, growing: Broadcast, before: int) -> DataFrame:
    """The stretches of the texts around the contexts of ``depth`` words in the map ``growing``, as texts: words and size."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _chunks(batches):
            words, place, _ = word_keys(some.column(0))
            keys = words
            for _ in range(depth - 1):
                keys = longer(keys)
            kept, inside = stretches(may_hold(growing, keys) & (place >= depth - 1), place, before)
            borders = np.append(np.flatnonzero(inside == 0), len(kept))
            words = pa.Array.from_buffers(pa.binary(), len(borders) - 1, [
                None, pa.py_buffer((borders * 8).astype(np.int32)), pa.py_buffer(words[kept])])
            yield pa.RecordBatch.from_arrays([words, pa.array(np.diff(borders))], ["words", "size"])

    return training.select("words").mapInArrow(cut, "words binary, size long")


def _passages(training: DataFrame, depth: int, growing: Broadcast, seen: Broadcast, parts: int,
              turn: int = 0, turns: int = 1) -> DataFrame:
    """Passages of ``depth`` words and a next one: key, context, shorter (without the first word) and n.

    Only those seen ``MIN_COUNT`` times that continue a context of the map ``growing`` or may make one longer.
    ``seen`` is the map of the passages one word shorter that were counted; no passage is more frequent than those in it.
    With several ``turns``, each counts its share of the passages.
    """
    def passages(some: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys, place, _ = word_keys(some.column(0))
        for _ in range(depth - 1):
            keys = longer(keys)
        grows = may_hold(growing, keys)
        frequent = may_hold(seen, keys) if depth > 1 else grows  # words are in both maps
        # From three words on, only passages that continue or lengthen a growing context were counted, so a
        # passage whose beginning is missing may still be frequent.
        good = (grows[:-1] & frequent[1:]) | (grows[1:] & (frequent[:-1] | (depth > 2)))
        good &= place[1:] >= depth
        if turns > 1:
            good &= (keys[:-1] ^ keys[1:]) % np.uint64(turns) == turn
        return keys[:-1][good], keys[1:][good]

    return _add_up(training.select("words"), passages, ["context", "shorter"], parts, MIN_COUNT).withColumnsRenamed(
        {"context_": "context", "shorter_": "shorter"})


def _room(node: Column) -> Column:
    """The most that a longer context can gain over what is predicted after this one.

    It gains most where it has all occurrences of some next words and none of the others. With ``x`` of ``n``
    occurrences, that is x ln(n/x), and what this context could have gained by those words itself.
    """
    def gain(low: Column | float, high: Column) -> Column:
        x = F.greatest(F.least(F.col("n") / np.e, high), F.lit(low) if isinstance(low, float) else low)
        return x * F.log(F.col("n") / x)

    return (F.greatest(gain(F.col("most"), F.col("followed")), gain(1e-9, F.col("followed") - F.col("most")))
            + F.when(node, 0.0).otherwise(F.col("gained")))


def _grow(training: DataFrame, words: DataFrame, parts: int, scratch: Scratch) -> tuple[list[DataFrame], int, Broadcast | None]:
    """Tables (key, n, value, kind) of all passages and contexts in the tree, and the length of its longest context.

    Last comes a map of the contexts of ``SPARSE`` words that may grow: longer ones only have nodes where it has theirs.
    ``words`` has key, n and p, the natural logarithm of a word's probability; ``parts`` tasks add up counts.
    The tables are kept in ``scratch``.
    """
    level, texts, reach, sparse = Scratch(scratch.spark), training, SPARSE, None
    growing, below = words.select("key", "n"), words.select("key", "p")
    tables, depth, longest, needed = [], 1, 0, MIN_GAIN
    seen = bit_map(growing)
    while not growing.isEmpty():
        grows = bit_map(growing) if depth > 1 else seen
        if depth == reach:
            sparse = grows if depth == SPARSE else sparse
            reach *= 4  # stretches with so many words before a context serve until contexts have as many
            texts = scratch.store(_around(training, depth, grows, reach), "zstd")
            parts = parts_of(texts.agg(F.sum("size")).first()[0])
        turns = ROUNDS if depth == 1 else 1
        counted = reduce(DataFrame.union, [
            level.store(_passages(texts, depth, grows, seen, -(-parts // turns), turn, turns)) for turn in range(turns)])
        rows = level.store(
            counted.join(below.select(F.col("key").alias("shorter"), "p"), "shorter")
            .join(growing.select(F.col("key").alias("context"), F.col("n").alias("size")), "context")
            .select("key", "context", "n", "size", "p",
                    ((F.col("n") - DISCOUNT) / F.col("size")).alias("own")))
        # The gain of the discounted counts alone, without what they get back from the shorter context.
        rest, gained = F.log(1 - F.sum("own")), F.col("n") * (F.log("own") - F.col("p"))
        contexts = rows.groupBy("context").agg(
            F.max("size").alias("n"), F.max("n").alias("most"),
            F.sum("n").alias("followed"), rest.alias("rest"), F.sum(F.greatest(gained, F.lit(0.0))).alias("gained"),
            (F.sum(gained) + (F.max("size") - F.sum("n")) * rest).alias("gain"))
        node = F.col("gain") > needed
        contexts = scratch.store(contexts.select(
            "context", "n", F.when(node, F.col("rest")).alias("rest"), _room(node).alias("room")))
        smoothed = F.log(F.col("own") + F.exp(F.col("rest") + F.col("p")))
        kept = scratch.store(rows.join(contexts.select("context", "rest"), "context").select(
            "key", "n", F.coalesce(smoothed, "p").alias("p"), (smoothed - F.col("p") - F.col("rest")).alias("value")))
        nodes = contexts.filter("rest is not null")
        if not nodes.isEmpty():
            longest = depth
            tables += [kept.filter("value is not null").select("key", "n", "value", F.lit(PASSAGE).alias("kind")),
                       nodes.select(F.col("context").alias("key"), "n", F.col("rest").alias("value"), F.lit(NODE).alias("kind"))]
        needed *= 2
        open_ones = contexts.filter(F.col("room") > needed)
        growing = scratch.store(counted.join(open_ones.select(F.col("context").alias("shorter")), "shorter").select("key", "n"))
        seen.unpersist()
        grows.unpersist()
        below, depth, seen = kept.select("key", "p"), depth + 1, bit_map(counted)
        level.empty()
    return tables, longest, sparse


def _merged(tables: list[DataFrame], parts: int) -> DataFrame:
    """The tables (key, n, value, kind) as one, with one row for each key and values as decimal logarithms."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, value, kind = _unpacked(list(batches), "u8", "i8", "f8", "i8")
        order, first = _groups(keys)
        yield pa.RecordBatch.from_arrays([
            _long(keys[order[first]]), pa.array(_totals(n[order], first, np.maximum)),
            pa.array(_totals(value[order], first) / np.log(10)), pa.array(_totals(kind[order], first, np.bitwise_or))],
            ["key", "n", "value", "kind"])

    table = reduce(DataFrame.union, tables).withColumn("kind", F.col("kind").cast("long"))
    return _dealt(table, parts).mapInArrow(merge, "key long, n long, value double, kind long")


def _least_frequent(values: DataFrame) -> int:
    """The smallest power of two that at most ``HEAD`` passages and contexts reach in number."""
    power = F.floor(F.log2("n")).cast("int")
    there, least = 0, 64
    for row in sorted(values.groupBy(power.alias("power")).count().collect(), reverse=True):  # at most 64
        there += row["count"]
        if there > HEAD:
            break
        least = row["power"]
    return 1 << min(least, 62)


def _head(values: DataFrame) -> tuple[Places, np.ndarray, np.ndarray]:
    """Where to find the keys of a table of limited size, their values, and what they add to the score of single words."""
    found = values.select("key", "value", "n").toArrow()
    keys = found["key"].to_numpy().view(np.uint64)
    order, _ = _groups(keys)
    # The last entry stands for what is not found.
    return (Places(keys[order]), np.append(found["value"].to_numpy()[order], 0.0),
            np.append(np.log10(found["n"].to_numpy()[order] + 1.0), 0.0))


#: Sums of a text's scores, and the columns in which they and packed rare passages travel.
RESULT = {"row": "long", "id": "long", "n_tokens": "long", "n_known": "long", "base": "double", "score": "double"}
SUMS = {"part": "int", **RESULT, "key": "binary", "of": "binary"}
ARROW = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def _batch(columns: dict[str, str], **found: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Columns that are not given are null."""
    rows = len(found["row"])
    return pa.RecordBatch.from_arrays([pa.array(found[name]).cast(ARROW[kind]) if name in found else pa.nulls(rows, ARROW[kind])
                                       for name, kind in columns.items()], list(columns))


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: id, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the rows where ``training`` holds. ``base_score`` is that of single words with one added
    to every count, ``score`` the tree's; both are log10 probabilities of the whole text with its end. Null counts
    as the empty text, which is just an end. Without training rows, train_tokens is 0 and every token is unknown.
    """
    scratch, texts = Scratch(docs.sparkSession), Scratch(docs.sparkSession)
    # Frequent words make most of the table, so it packs well.
    hashed = texts.store(docs.select(F.col(id_col).cast("long").alias("id"), training.alias("training"), text)
                     .mapInArrow(_hash_texts, "id long, training boolean, words binary, size long"), "zstd")
    learnt = hashed.filter("training").select("words")
    parts = parts_of(hashed.agg(F.sum("size")).first()[0])
    start = int(START.view(np.int64))
    counted = scratch.store(_add_up(learnt, lambda some: word_keys(some.column(0))[:1], ["word"], parts, 1).select("key", "n"))
    total, distinct, once, twice = (x or 0 for x in counted.filter(F.col("key") != start).agg(
        F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    # As many counts as words seen once give up this much; unseen words share it.
    discount = min(max(once / max(once + 2 * twice, 1), 0.01), 0.9)
    unseen = float(np.log10(discount * distinct / total)) if total else 0.0
    # The start is only a context: it is certain.
    words = counted.withColumn("p", F.when(F.col("key") == start, 0.0).otherwise(
        F.log((F.col("n") - discount) / F.lit(float(max(total, 1))))))
    tables, depth, sparse = _grow(learnt, words.filter(F.col("n") >= MIN_COUNT), parts, scratch)
    values = texts.store(_merged([words.select("key", "n", F.col("p").alias("value"), F.lit(WORD).alias("kind")), *tables], parts))
    scratch.empty()
    nodes, passages = (bit_map(values.filter(F.col("kind").bitwiseAND(kind) > 0)) for kind in (NODE, PASSAGE))
    frequent = F.col("n") >= _least_frequent(values)
    head = texts.spark.sparkContext.broadcast(_head(values.filter(frequent)))
    first = values.filter(F.col("key") == start).first()
    first = first.value if first else 0.0
    # Texts get a row of sums from each part, so there are no more parts than the values need.
    parts = parts_of(values.count())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        places, head_values, head_base = head.value
        for some in _chunks(batches, 1):
            keys, place, sizes = word_keys(some.column(1))
            of = np.repeat(np.arange(len(sizes)), sizes)
            sums, rare = np.full(len(sizes), first), []
            for length in range(depth + 1):
                if length:
                    inside = place >= length
                    at = np.flatnonzero(np.append(False, node[:-1]) & inside)
                    keys = longer(keys)
                    node = may_hold(nodes, keys) & inside
                    wanted = node.copy()
                    wanted[at] |= may_hold(passages, keys[at])
                    at = np.flatnonzero(wanted)
                else:
                    node = may_hold(nodes, keys)
                    at = np.flatnonzero(place)
                found = places.of(keys[at])
                sums += np.bincount(of[at], head_values[found], len(sizes))
                if not length:
                    known = np.bincount(of[at], found >= 0, len(sizes)).astype(np.int64)
                    base = np.bincount(of[at], head_base[found], len(sizes))
                at = at[found < 0]
                rare.append((keys[at], (2 * of[at] + (length == 0)).astype(np.uint32)))
                if length + 1 == SPARSE < depth + 1:
                    kept, inside = stretches(may_hold(sparse, keys) & (place >= length), place, depth)
                    # The keys at a stretch's begin are whole unless the text begins there.
                    place = inside + np.minimum(place[kept - inside], length)
                    keys, of, node = keys[kept], of[kept], node[kept]
            rows = np.arange(row, row + len(sizes))
            # One row of sums per text, and one for each part with the rare passages of all these texts.
            yield _batch(SUMS, part=rows % parts, row=rows, id=some.column(0), n_tokens=sizes - 1, n_known=known, base=base, score=sums)
            keys, of = map(np.concatenate, zip(*rare))
            packed = _by_part(keys, [keys, of], parts)
            yield _batch(SUMS, part=np.arange(parts), row=np.full(parts, row), key=packed[0], of=packed[1])
            row += len(sizes)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replaces rare passages by their sums; the rows with values come first."""
        tables, table = [], None
        for batch in batches:
            has_value = batch.column("value").is_valid()
            tables.append(batch.filter(has_value).select(["part", "key", "value", "n"]))
            batch = batch.filter(pc.invert(has_value))
            if not batch.num_rows:
                continue
            if table is None:
                table, value, n = _unpacked(tables, "u8", "f8", "i8")
                order, _ = _groups(table)
                table = Places(table[order])
                value, n = np.append(value[order], 0.0), np.append(n[order], 0)
                count = np.log10(n + 1.0)
            asks = batch.column("key").is_valid()
            yield batch.filter(pc.invert(asks)).select(list(RESULT))
            batch = batch.filter(asks)
            for row, keys, of in zip(*(batch.column(name).to_pylist() for name in ("row", "key", "of"))):
                keys, of = np.frombuffer(keys, np.uint64), np.frombuffer(of, np.uint32)
                found, word, of = table.of(keys), (of & 1).astype(bool), of >> 1
                texts = np.flatnonzero(np.bincount(of))
                known = word & (found >= 0)
                sums = [np.bincount(of, some)[texts] for some in (
                    known, np.where(known, count[found], 0.0), np.where(word & ~known, unseen, value[found]))]
                yield _batch(RESULT, row=texts + row, n_known=sums[0].astype(np.int64), base=sums[1], score=sums[2])

    def totals(some: DataFrame) -> DataFrame:
        scored = some.select("id", "words").mapInArrow(score, _schema(SUMS))
        rare = _dealt(values.filter(~frequent).select("key", "value", "n"), parts)
        both = scored.unionByName(rare, allowMissingColumns=True).repartitionById(parts, "part")
        found = both.sortWithinPartitions(F.col("value").isNull()).mapInArrow(look_up, _schema(RESULT))
        return found.groupBy("row").agg(
            F.max("id").alias(id_col), *(F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base", "score")))

    files = sorted(hashed.inputFiles())
    rounds = [files[turn::ROUNDS] for turn in range(min(ROUNDS, len(files)))]
    found = reduce(DataFrame.union, [texts.store(totals(texts.spark.read.parquet(*some))) for some in rounds])
    return found.select(id_col, "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
             (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
             "score")
