"""Catalogue exports: write the catalogue table out as raw export files and read it back exactly."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pandas as pd
import pytest

from parlastat.plans import catalog as cat
from parlastat.sources.catalog_exports import clean_header, read_catalog_exports

HEADER = ["ID", "Name", "Topic", "Topic path", "Active", "Bot Says"]
COLUMNS = ["id", "name", "topic", "topic_path", "active", "bot_says"]


def _export_text(rows: pd.DataFrame, sep: str, header: list[str]) -> str:
    buf = io.StringIO()
    w = csv.writer(buf, delimiter=sep, quotechar='"', quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
    w.writerow(header)
    for r in rows.itertuples(index=False):
        w.writerow(["" if v is None else v for v in (getattr(r, c) for c in COLUMNS)])
    return buf.getvalue()


@pytest.fixture(scope="module")
def catalog(sf001):
    c = pd.read_parquet(os.path.join(sf001, "rule_catalog.parquet"))
    return c.sort_values(["snapshot", "row_no"])


def _expected(c: pd.DataFrame) -> list[tuple]:
    out = []
    for r in c.itertuples(index=False):
        out.append((r.snapshot.to_pydatetime(), *[None if (v is None or v == "") else v
                                                    for v in (getattr(r, col) for col in COLUMNS)]))
    return sorted(out, key=repr)


def test_round_trip_in_mixed_encodings(spark, catalog, tmp_path):
    # One export per snapshot: UTF-8 with a byte-order mark, plain UTF-8, and Latin-1.
    encodings = ["utf-8-sig", "utf-8", "latin-1"]
    header = [' "ID" ', "Name", "Topic ", "'Topic path'", "Active", "Bot Says"]
    for (snap, rows), enc in zip(catalog.groupby("snapshot"), encodings):
        name = f"rules-{snap:%Y%m%d%H%M%S}.tsv"
        (tmp_path / name).write_bytes(_export_text(rows, "\t", header).encode(enc))
    df = read_catalog_exports(spark, str(tmp_path), snapshot_pattern=r"rules-(\d{14})")
    assert df.columns == ["snapshot", "row_no"] + COLUMNS
    got = [tuple(r) for r in df.collect()]
    assert sorted(((r[0], *r[2:]) for r in got), key=repr) == _expected(catalog)
    for snap, rows in catalog.groupby("snapshot"):
        numbers = sorted(r[1] for r in got if r[0] == snap.to_pydatetime())
        assert numbers == list(range(1, len(rows) + 1))


def test_damaged_short_and_multiline_rows(spark, tmp_path):
    # Made-up export rows for the test.
    text = ("ID;Name;Topic;Topic path;Active;Bot Says\n"
            "a1;R1;T;/p;TRUE;\"line one\nline two; with \"\"quotes\"\"\"\n"
            "a2;R2;T;/p;si;ok;surplus\n"
            "a3;R3;T;/p;;\n"
            "a4;R4;T\n"
            "a5;R5;T;/p;NA;done;\n")
    (tmp_path / "rules.csv").write_text(text, encoding="utf-8")
    rows = {r["id"]: r for r in read_catalog_exports(spark, str(tmp_path / "rules.csv"), sep=";").collect()}
    assert set(rows) == {"a1", "a3", "a4"}
    assert rows["a1"]["bot_says"] == 'line one\nline two; with "quotes"'
    assert rows["a3"]["active"] is None and rows["a3"]["bot_says"] is None
    assert rows["a4"]["topic_path"] is None
    assert [rows[k]["row_no"] for k in ("a1", "a3", "a4")] == [1, 3, 4]


def test_missing_required_column_is_an_error(spark, tmp_path):
    (tmp_path / "bad.tsv").write_text("ID\tName\tActive\nx\ty\tTRUE\n", encoding="utf-8")
    with pytest.raises(ValueError, match="topic"):
        read_catalog_exports(spark, str(tmp_path / "bad.tsv"))


def test_absent_active_column_defaults_to_active(spark, tmp_path):
    (tmp_path / "r.tsv").write_text("ID\tName\tTopic\tTopic path\nx\ty\tt\t/p\n", encoding="utf-8")
    row = read_catalog_exports(spark, str(tmp_path / "r.tsv")).first()
    assert row["active"] == "true" and row["bot_says"] is None
    assert isinstance(row["snapshot"], dt.datetime)


def test_exports_feed_the_catalogue_report(spark, catalog, sf001, tmp_path):
    for snap, rows in catalog.groupby("snapshot"):
        (tmp_path / f"rules-{snap:%Y%m%d%H%M%S}.tsv").write_text(_export_text(rows, "\t", HEADER), encoding="utf-8")
    from_files = read_catalog_exports(spark, str(tmp_path), snapshot_pattern=r"rules-(\d{14})")
    from_table = spark.read.parquet(os.path.join(sf001, "rule_catalog.parquet"))
    prefixes = [" ", "/Sistema"]
    a = cat.catalog_report(cat.conform_snapshots(from_files), prefixes).collect()
    b = cat.catalog_report(cat.conform_snapshots(from_table.select(*from_files.columns)), prefixes).collect()
    assert a == b


def test_clean_header():
    assert clean_header('﻿ "Topic path" ') == "Topic path"


def test_report_job_from_export_files(spark, catalog, sf001, tmp_path, out_dir):
    from parlastat import jobs
    for snap, rows in catalog.groupby("snapshot"):
        (tmp_path / f"rules-{snap:%Y%m%d%H%M%S}.tsv").write_text(_export_text(rows, "\t", HEADER), encoding="utf-8")
    got = jobs.catalog_report_from_exports(spark, str(tmp_path), sf001, snapshot_pattern=r"rules-(\d{14})",
                                           out_dir=out_dir).collect()
    assert got == jobs.catalog_report(spark, sf001).collect()
