"""Incremental daily counters and message deduplication with Structured Streaming.

Log rows land in any order and in any batches, sometimes days late, so no
watermark may drop them. Each job keeps exactly the state it needs in Spark's
state store, partitioned by key across tasks:

* the daily counters keep the set of (date, session) pairs already seen
  (``dropDuplicates``) and append each newly seen pair once;
* the message deduplication keeps, per group, the best row seen so far
  (a streaming ``min`` over a struct) and emits a group whenever its best row
  changes.

Sinks are idempotent per micro-batch: ``foreachBatch`` overwrites the folder
of its own batch id, so a batch replayed after a failure or a restart
rewrites the same rows instead of adding them. Final results are plain batch
reads over the sink tables. Checkpoints live in the cluster's shared
checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlastat.functions.keys import ceil_to_second
from parlastat.session import scratch_path

DEDUPE_KEYS = ["session_id", "second", "msg_from", "rule_name"]


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table: a folder of files or one file, in any store that Spark reads.

    The path is passed as a pattern, since a stream takes a plain one for a folder.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def _batch_sink(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))
    return write


def run_to_end(stream: DataFrame, out: str, checkpoint: str, output_mode: str = "append") -> None:
    """Processes everything available now, then stops; restartable from ``checkpoint``."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(_batch_sink(out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# ------------------------------------------------------------------ daily session counters

def new_session_days(rows: DataFrame, time_col: str) -> DataFrame:
    """Streaming (date, session_id) pairs, each emitted once however often it arrives."""
    pairs = rows.select(F.to_date(time_col).alias("date"), "session_id").where(F.col("date").isNotNull())
    return pairs.dropDuplicates(["date", "session_id"])


def daily_counts(spark: SparkSession, pairs_table: str, name: str) -> DataFrame:
    """Sessions per date from the table of unique (date, session) pairs."""
    pairs = spark.read.schema("date date, session_id string").parquet(pairs_table)
    return pairs.groupBy("date").agg(F.count("*").alias(name))


def stream_session_days(spark: SparkSession, rows: DataFrame, time_col: str, out_dir: str) -> str:
    """Runs the pair stream into ``out_dir``; returns the pairs table path."""
    pairs_table = os.path.join(out_dir, "pairs")
    run_to_end(new_session_days(rows, time_col), pairs_table, os.path.join(out_dir, "checkpoint"))
    return pairs_table


def sessions_stream_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct sessions per creation date, maintained as session rows land."""
    out_dir = out_dir or scratch_path(spark, "sessions-stream")
    rows = table_stream(spark, os.path.join(tables_dir, "bot_sessions.parquet"), max_files_per_trigger)
    pairs = stream_session_days(spark, rows, "session_creation_time", out_dir)
    return daily_counts(spark, pairs, "sessions")


def push_reached_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions reached by a push message per message date, maintained as messages land."""
    out_dir = out_dir or scratch_path(spark, "push-stream")
    rows = table_stream(spark, os.path.join(tables_dir, "bot_messages.parquet"), max_files_per_trigger)
    pushes = rows.where(F.col("message").startswith("Template"))
    pairs = stream_session_days(spark, pushes, "creation_time", out_dir)
    return daily_counts(spark, pairs, "reached")


# ------------------------------------------------------------------ message deduplication

def best_rows(rows: DataFrame) -> DataFrame:
    """Streaming best row per (session, second, sender, rule): earliest time, then smaller id."""
    keyed = rows.withColumn("second", ceil_to_second(F.col("creation_time")))
    best = F.min(F.struct(F.col("creation_time").isNull().alias("no_time"), "creation_time", "id"))
    return keyed.groupBy(*DEDUPE_KEYS).agg(best.alias("best"))


def kept_messages(spark: SparkSession, updates_table: str) -> DataFrame:
    """The kept row of every group: the best over all emitted updates of that group."""
    updates = spark.read.parquet(updates_table)
    final = updates.groupBy(*DEDUPE_KEYS).agg(F.min("best").alias("best"))
    return final.select(F.col("best.id").alias("id"), "session_id", F.col("best.creation_time").alias("creation_time"),
                        "msg_from", "rule_name")


def messages_stream_dedupe(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages without repeats in the same second, maintained as message rows arrive."""
    out_dir = out_dir or scratch_path(spark, "dedupe-stream")
    rows = table_stream(spark, os.path.join(tables_dir, "bot_messages.parquet"), max_files_per_trigger)
    updates_table = os.path.join(out_dir, "updates")
    run_to_end(best_rows(rows), updates_table, os.path.join(out_dir, "checkpoint"), output_mode="update")
    kept, path = kept_messages(spark, updates_table), os.path.join(out_dir, "kept")
    kept.write.mode("overwrite").parquet(path)
    return spark.read.schema(kept.schema).parquet(path)
