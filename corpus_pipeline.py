"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a table, which is written as
Parquet and read again as the next stage's ``docs``. All but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlastat.llm.exact_dedup import drop_exact_copies
from parlastat.llm.jobs import pack_documents
from parlastat.llm.mixing import mix_documents
from parlastat.llm.quality_rules import clean_documents
from parlastat.llm.simhash import drop_near_copies
from parlastat.session import scratch_path


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes failed lines, and documents that are mostly such lines, very short or repetitive."""
    return clean_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of all documents with the same text."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of all documents with nearly the same text."""
    return drop_near_copies(docs)


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops or repeats documents until every source has its share of the words."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences of 2048."""
    return pack_documents(docs)


STAGES = [("quality rules", quality), ("exact dedup", exact_copies), ("near-copies", near_copies),
          ("source mix", mixture), ("packing", packing)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; the last one's table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
