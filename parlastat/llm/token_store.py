"""Token ids of a corpus as a compact table with access to single documents.

Layout of a store, all in Parquet, so that any storage Spark can write to holds it:

* ``dictionary``: one row with the zstandard dictionary, trained on the id arrays of a
  sample of documents, and its hash;
* ``blocks``: rows of about ``BLOCK`` tokens, in ascending order of document id. Each has
  the dictionary's hash, the documents' ids, their numbers of tokens, the offsets of their
  frames, and the frames: each document's ids, compressed for itself.

The shared dictionary makes frames of short documents small, and a document is read by
its own frame alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlastat.llm.word_ids import TEXTS, shared

BLOCK = 1 << 20
LEVEL = 3
#: The dictionary is trained on up to so many documents and so many characters from a random place in each.
SAMPLE_DOCS, SAMPLE_CHARS = 2000, 4000
DICTIONARY_BYTES = 64 * 1024

BLOCKS = ("dictionary long, part int, number int, tokens long, doc_ids array<long>, counts array<long>, "
          "offsets array<long>, frames binary")
BLOCK_SCHEMA = pa.schema([
    ("dictionary", pa.int64()), ("part", pa.int32()), ("number", pa.int32()), ("tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
    ("frames", pa.binary())])


def dictionary_hash(dictionary: bytes) -> int:
    return xxhash.xxh64_intdigest(dictionary) >> 1


def train_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary; where the samples are too few or too alike to train one, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES] or bytes(8)


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id",
                text: str = "text") -> None:
    """Encodes every document, adds ``end_id`` and writes the store to the new folder ``path``.

    A null or empty text has just the end. Rows with the same id stand next to each other; a null id comes first.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    every = 1 + docs.count() // SAMPLE_DOCS
    sample = docs.filter(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).limit(SAMPLE_DOCS)
    places = F.greatest(F.char_length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64(F.lit("start"), "id"), places) + 1).cast("int")
    texts = [row[0] for row in sample.select(F.substring("text", start, F.lit(SAMPLE_CHARS))).collect()]
    dictionary = train_dictionary([ids for ids in shared(tokenizer).encode(pa.array(texts, pa.string())) if ids])
    known_as = dictionary_hash(dictionary)
    spark.createDataFrame([(known_as, bytearray(dictionary))], "hash long, dictionary binary") \
        .write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared(tokenizer)
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        end = np.array([end_id], "<u4").tobytes()
        part, number, held = TaskContext.get().partitionId(), 0, 0
        doc_ids, counts, frames = [], [], []

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])[:-1]
            row = (known_as, part, number, held, doc_ids, counts, offsets, b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCK_SCHEMA)],
                                              schema=BLOCK_SCHEMA)

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                for key, ids in zip(some.column(0), words.encode(some.column(1))):
                    doc_ids.append(key.as_py())
                    counts.append(len(ids) // 4 + 1)
                    frames.append(compress(ids + end))
                    held += counts[-1]
                    if held >= BLOCK:
                        yield block()
                        number, held, doc_ids, counts, frames = number + 1, 0, [], [], []
        if counts:
            yield block()

    # The hash spreads an id that many rows share; it also orders them, so that reruns agree.
    content = F.xxhash64("text")
    (docs.withColumn("content", content).repartitionByRange("id", "content").sortWithinPartitions("id", "content")
     .select("id", "text").mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the store: doc_id, start (tokens of all documents before it), n_tokens and ids.

    Filters on ``doc_id`` reach only the rows read; ``read_document`` reads one document's frame alone.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    # Running sums over the parts, of which there are few, and over the blocks within each.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start")))
    inside = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.select("part", "number", F.coalesce(F.sum("tokens").over(inside), F.lit(0)).alias("start"))
              .join(parts, "part").select("part", "number", (F.col("start") + F.col("part_start")).alias("start")))
    known_as, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = _expander(known_as, bytes(dictionary))
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ends = [*row["offsets"][1:], len(row["frames"])]
                ids = [expand(row["dictionary"], row["frames"][a:b]) for a, b in zip(row["offsets"], ends)]
                starts = row["start"] + np.cumsum([0, *row["counts"]])[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip((row["doc_ids"], starts, row["counts"], ids), schema)],
                    schema=schema)

    return (blocks.join(starts, ["part", "number"])
            .select("dictionary", "start", "doc_ids", "counts", "offsets", "frames")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def _expander(known_as: int, dictionary: bytes):
    expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress

    def checked(needed: int, frame: bytes) -> bytes:
        if needed != known_as:
            raise ValueError(f"the frame needs dictionary {needed}, the store has {known_as}")
        return expand(frame)

    return checked


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of the documents with this id, mostly one, without expanding any other."""
    known_as, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    expand = _expander(known_as, bytes(dictionary))
    at = F.explode(F.filter(F.sequence(F.lit(0), F.size("doc_ids") - 1), lambda i: F.get("doc_ids", i) == doc_id))
    found = (spark.read.parquet(f"{path}/blocks").filter(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
             .withColumn("at", at)
             .withColumn("offset", F.get("offsets", F.col("at")))
             .withColumn("next", F.coalesce(F.get("offsets", F.col("at") + 1), F.length("frames")))
             .select("dictionary", F.expr("substring(frames, int(offset) + 1, int(next - offset))")))
    return [np.frombuffer(expand(needed, bytes(frame)), "<u4") for needed, frame in found.collect()]
