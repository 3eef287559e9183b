"""Catalogue exports held whole in a table, and topics by the time in which they were valid."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

from parlastat import jobs
from parlastat.plans.catalog import topic_history, topic_usage
from parlastat.period import Period
from parlastat.sources.catalog_exports import parse_exports

COLUMNS = {"ID": "id", "Name": "name", "Topic": "topic", "Topic path": "topic_path", "Active": "active", "Bot Says": "bot_says"}


def read_by_python(file: str, content: bytes) -> list[tuple]:
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    sep = "\t" if "\t" in text.split("\n")[0] else ";"
    header, *records = (row for row in csv.reader(io.StringIO(text, newline=""), delimiter=sep) if row)
    names = [name.replace('"', "").strip() for name in header]
    time = dt.datetime.strptime(file[6:22], "%Y.%m.%d-%H.%M")
    rows = []
    for n, record in enumerate(records):
        if len(record) <= len(names):
            values = dict(zip(names, record))
            rows.append((time, n + 1, *[values.get(name) or None for name in COLUMNS]))
    return rows


def test_exports_match_the_csv_module(spark, data_root, out_dir):
    for name in ("sf0.01", "odd"):
        tables, root = os.path.join(data_root, name), os.path.join(out_dir, name)
        files = spark.read.parquet(os.path.join(tables, "catalog_exports.parquet")).collect()
        expected = [row for file in files for row in read_by_python(file["file"], bytes(file["content"]))]
        found = jobs.catalog_export_load(spark, tables, root)
        assert found.columns == ["snapshot", "row_no", *COLUMNS.values()]
        assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))
        assert spark.read.parquet(os.path.join(root, "damaged_records")).count() > 0


def test_files_that_lack_a_column_are_reported(spark):
    # Made up: a file without the column for names, one without any record, and one with a name of its own kind.
    files = [("rules-2026.01.02-03.04.csv", b"ID;Topic;Topic path\n1;a;b\n\n2;c;d;e\n3"), ("rules-2026.01.03-03.04.csv", b""),
             ("other", 'ID\tName \t"Topic"\tTopic path\n5\t" x\n""y"" "\tNA\t'.encode())]
    rows = parse_exports(spark.createDataFrame(files, "file string, content binary")).orderBy("file", "row_no").collect()
    assert [(r["id"], r["name"], r["topic"], r["active"], r["damaged"], r["missing"]) for r in rows] == [
        ("5", ' x\n"y" ', "NA", "true", False, []), ("1", None, "a", "true", False, ["name"]),
        ("2", None, "c", "true", True, ["name"]), ("3", None, None, "true", False, ["name"])]
    assert [r["snapshot"] for r in rows[:2]] == [None, dt.datetime(2026, 1, 2, 3, 4)]


def test_messages_take_the_topic_of_their_time(spark):
    def day(n: int, hour: int = 0) -> dt.datetime:
        return dt.datetime(2026, 4, n, hour)

    catalog = spark.createDataFrame(
        [(day(2), 1, "Bins", "street"), (day(2), 2, "Bins ", "other"), (day(5), 1, " Bins", "street"), (day(9), 1, "Bins", "waste"),
         (day(12), 1, "Taxes", "money"), (day(20), 1, "Bins", "street"), (day(20), 2, "Taxes", None)],
        "snapshot timestamp_ntz, row_no long, name string, topic string")
    history = topic_history(catalog)
    assert sorted((r["name"], str(r["topic"]), r["valid_from"], r["valid_to"] or day(30)) for r in history.collect()) == [
        ("Bins", "street", day(2), day(9)), ("Bins", "street", day(20), day(30)), ("Bins", "waste", day(9), day(12)),
        ("Taxes", "None", day(20), day(30)), ("Taxes", "money", day(12), day(20))]
    times = [(1, "Bins", "u1"), (2, "Bins", "u2"), (8, " Bins ", "u2"), (9, "Bins", "u2"), (13, "Bins", "u3"), (13, "Taxes", "u3"),
             (25, "Taxes", "u4"), (25, "bins", "u4"), (25, " ", "u5"), (25, None, "u6"), (25, "Bins", "u2")]
    messages = spark.createDataFrame([(f"{user:<20}-{n}", day(n), rule) for n, rule, user in times + times[:3]],
                                     "session_id string, creation_time timestamp_ntz, rule_name string")
    found = topic_usage(messages, history, Period.month("2026-04")).collect()
    assert {r["topic"]: tuple(r)[1:] for r in found} == {
        "street": (3, 1, 1), "waste": (1, 1, 1), "money": (1, 1, 1), None: (3, 3, 3)}


def test_usage_counts_every_session(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = jobs.topic_usage_monthly(spark, tables).collect()
    assert len(rows) > 5 and sum(r["sessions"] for r in rows) > 100
    assert len({r["topic"] for r in rows}) == len(rows)
