"""Idempotent sinks: per-period tables, the indicator table and the folder of one report run.

Every write replaces whole partitions: a job rewrites only the partitions
it produces. Running a period again replaces that period's rows and
leaves the others alone, and a job restarted after losing executors or the
driver converges on the same table. Spark's commit protocol makes each write
all-or-nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from parlastat.period import Period
from parlastat.session import scratch_path
from parlastat.sources.run_log import Measured, append_run

KPI_SCHEMA = StructType([
    StructField("value", DoubleType()),
    StructField("text_value", StringType()),
    StructField("period", DateType()),
    StructField("indicator", StringType()),
])


def write_period_table(df: DataFrame, path: str, period_start: dt.date, fmt: str = "parquet",
                       options: dict | None = None) -> None:
    """Writes ``df`` as the ``period=...`` partition of the table at ``path``.

    The partition folder is overwritten as a whole, so a rerun replaces the
    period's rows even when the new result is empty, and leaves every other
    period alone. Reading ``path`` gives the ``period`` column back through
    partition discovery. ``fmt`` is ``parquet``, ``csv`` (header, ``sep`` from
    ``options``), ``json`` or ``text``.
    """
    target = f"{path.rstrip('/')}/period={period_start.isoformat()}"
    writer = df.drop("period").write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.format(fmt).save(target)


def store_all_periods(df: DataFrame, path: str) -> DataFrame:
    """Writes each of the periods in ``df`` as its partition of the table at ``path``; returns the table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def upsert_kpi(kpis: DataFrame, path: str) -> None:
    """Replaces the ``(period, indicator)`` rows given in ``kpis`` (columns as in ``KPI_SCHEMA``)."""
    (kpis.select(*[F.col(f.name).cast(f.dataType) for f in KPI_SCHEMA.fields])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period", "indicator").parquet(path))


def read_kpis(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(KPI_SCHEMA).parquet(path)
            .select("period", "indicator", "value", "text_value"))


def kpi_rows(df: DataFrame, period_start: dt.date, mapping: dict[str, str]) -> DataFrame:
    """Turns named columns of a one-row result into indicator rows: numbers as values, strings as texts."""
    def entry(indicator: str, column: str):
        is_text = isinstance(df.schema[column].dataType, StringType)
        value, text = (F.lit(None), F.col(column)) if is_text else (F.col(column), F.lit(None))
        return F.struct(F.lit(indicator).alias("indicator"), value.cast("double").alias("value"),
                        text.cast("string").alias("text_value"))

    entries = F.array(*[entry(indicator, column) for indicator, column in mapping.items()])
    return df.select(F.inline(entries)).select(F.lit(period_start).alias("period"), "indicator", "value", "text_value")


class ReportStore:
    """The tables and indicators that one run of a job leaves for its period.

    Tables go under ``out_dir``, or under a new scratch folder when none is given. A range of days
    that is no calendar month has a folder of its own there, so it never replaces a month's tables.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None, p: Period):
        self.spark = spark
        self.start = p.start
        self.root = out_dir or scratch_path(spark, "report")
        if not p.is_month:
            last = p.end - dt.timedelta(days=1)
            self.root = os.path.join(self.root, f"range={p.start.isoformat()}_{last.isoformat()}")

    def store(self, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        """Writes ``df`` as the period's rows of table ``name`` and returns the stored rows.

        What is derived from the returned table reads the files, so a job computes each table once.
        """
        path = os.path.join(self.root, name)
        write_period_table(df, path, self.start, fmt)
        stored = (self.spark.read.schema(df.drop("period").schema).format(fmt)
                  .load(f"{path}/period={self.start.isoformat()}"))
        return stored.select(*[F.lit(self.start).alias(c) if c == "period" else F.col(c) for c in df.columns])

    def indicators(self, row: DataFrame, mapping: dict[str, str]) -> None:
        """Upserts indicators from the named columns of a one-row result, and appends them to the run log."""
        found = kpi_rows(row, self.start, mapping).collect()  # one row per indicator
        upsert_kpi(self.spark.createDataFrame(found, "period date, indicator string, value double, text_value string"),
                   self.kpi_path)
        if found:
            append_run(self.spark, self.log_path, self.start,
                       [Measured(r["indicator"], r["value"], r["text_value"]) for r in found])

    @property
    def kpi_path(self) -> str:
        return os.path.join(self.root, "kpi")

    @property
    def log_path(self) -> str:
        """Named like any other table, so that jobs over stored runs can read it from this folder."""
        return os.path.join(self.root, "kpi_runs.parquet")
