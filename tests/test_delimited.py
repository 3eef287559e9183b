"""Delimited files with line breaks inside values: many tasks give the records that Python's csv module gives."""

from __future__ import annotations

import csv
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from parlastat.sources.delimited import read_records, without_header
from parlastat.sources.extracts import read_csv_typed

NAMES = ["id", "text", "note"]
SCHEMA = StructType([StructField(name, StringType()) for name in NAMES])


def made_up_values(rnd: random.Random) -> str:
    parts = ["word", " ", "\n", "\n\n", '"', ",", "\\", "é", "'", '""', "x" * 40]
    return "".join(rnd.choices(parts, k=rnd.choice([0, 1, 3, 8, 30])))


@pytest.fixture()
def folder(out_dir):
    rnd = random.Random(7)
    for n, (end, rows) in enumerate([("\n", 3000), ("\r\n", 500), ("\n", 0)]):
        with open(os.path.join(out_dir, f"{n}.csv"), "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator=end)
            writer.writerow(NAMES)
            for i in range(rows):
                # One value is far longer than a block.
                writer.writerow([f"{n}-{i}", "\n".join(["line"] * 5000) if i == 100 else made_up_values(rnd), made_up_values(rnd)])
                if i % 50 == 0:
                    file.write(end)
    return out_dir


def read_by_python(folder: str) -> list[list[str]]:
    rows = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8", newline="") as file:
            rows += [row for row in csv.reader(file) if row][1:]
    return rows


@pytest.mark.parametrize("block", [700, 5000, 1 << 27])
def test_many_tasks_read_the_same_rows(spark, folder, block):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        expected = read_by_python(folder)
        records = without_header(read_records(spark, folder))
        assert records.count() == len(expected)
        if block < 10 ** 6:
            tasks = records.where(F.col("file").endswith("0.csv")).select("block").distinct().count()
            assert tasks > 50
        found = read_csv_typed(spark, folder, SCHEMA, multi_line=True).fillna("").collect()
        assert sorted(map(list, found)) == sorted(expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
