"""The log of report runs: every indicator value ever computed, with the time and id of its run.

A run appends all its values at once, in a folder of its own, and each row says how many rows
the run has. Readers take only runs whose rows are all there, so a run that was stopped while it
wrote stays invisible, and no run ever changes what another one wrote.

With each value goes the version of the tables that it was computed from: a fingerprint of the
names, sizes and times of their files. A later run can tell from it that a value is still good,
without reading any table.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN_SCHEMA = ("indicator string, period date, run_at timestamp_ntz, run_id long, value double, text_value string, "
              "inputs string, run_rows int")


class Measured(NamedTuple):
    """An indicator's value or text; ``inputs`` is the version of its tables, None where it is unknown."""

    indicator: str
    value: float | None = None
    text: str | None = None
    inputs: str | None = None


def append_run(spark: SparkSession, path: str, period: dt.date, values: list[Measured]) -> None:
    """Adds one run with its values for a period to the log at ``path``."""
    now, run_id = dt.datetime.now(dt.UTC).replace(tzinfo=None), uuid.uuid4().int >> 65
    rows = [(v.indicator, period, now, run_id, v.value, v.text, v.inputs, len(values)) for v in values]
    spark.createDataFrame(rows, RUN_SCHEMA).coalesce(1).write.parquet(os.path.join(path, f"run={run_id}"))


def whole_runs(runs: DataFrame) -> DataFrame:
    """Only runs that are there with all their rows; a log that doesn't count rows is taken as it is."""
    if "run_rows" not in runs.columns:
        return runs
    there = F.count("*").over(Window.partitionBy("run_id"))
    return runs.withColumn("there", there).where(F.col("there") == F.col("run_rows")).drop("there")


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """All whole runs of the log at ``path``; none where there is no log yet."""
    return whole_runs(read_if_there(spark, path, RUN_SCHEMA)).select(*[c.split()[0] for c in RUN_SCHEMA.split(", ")])


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_version(spark: SparkSession, *paths: str) -> str:
    """A fingerprint of the files of the table at the first path that exists, from names, sizes and times alone.

    ``none`` where there is no table.
    """
    if not paths:
        return "none"
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths[0])
    except AnalysisException:
        return table_version(spark, *paths[1:])
    # Without its column ``content``, Spark lists the files but does not open them.
    found = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("v")).first()
    return f"{found.n}-{found.v}"


def remembered(spark: SparkSession, path: str, schema: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """The table stored at ``path``; it is computed and stored first if it is not there."""
    stored = read_if_there(spark, path, schema)
    if stored.isEmpty():
        compute().write.mode("overwrite").parquet(path)
        stored = spark.read.schema(schema).parquet(path)
    return stored
