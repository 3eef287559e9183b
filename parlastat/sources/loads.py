"""Tables that grow by whole loads: what a stopped load leaves behind is never read.

A load writes its part of each table into a folder of its own, and last an entry in the list of
loads. What has no entry there is not read, and the next load writes it anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlastat.sources.run_log import read_if_there

LOADS = "version string, load int"


class LoadedTables:
    """The tables in a folder; there may be nothing in it yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _table(self, name: str, schema: str) -> DataFrame:
        """The rows of all finished loads."""
        rows = read_if_there(self.spark, os.path.join(self.path, name), schema)
        return rows if name == "loads" else rows.join(F.broadcast(self._loads.select("load")), "load", "left_semi")

    @property
    def _loads(self) -> DataFrame:
        # One short row per load.
        return self._table("loads", LOADS)

    def _has(self, version: str | None) -> bool:
        return version is not None and not self._loads.where(F.col("version") == version).isEmpty()

    def _next_load(self) -> int:
        last = self._loads.agg(F.max("load")).first()[0]
        return 0 if last is None else last + 1

    def _write(self, table: DataFrame, name: str, load: int) -> None:
        table.write.mode("overwrite").parquet(os.path.join(self.path, name, f"load={load}"))

    def _finish(self, version: str | None, load: int) -> None:
        self._write(self.spark.createDataFrame([(version,)], "version string").coalesce(1), "loads", load)
