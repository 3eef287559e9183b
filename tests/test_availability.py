"""Availability extraction from stored status pages whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from parlastat import jobs
from parlastat.plans.availability import availability_by_page, availability_monthly
from parlastat.period import Period


# Made-up status pages for the test.
PAGES = [
    ("Availability: 85% and 99.98 %", 99.98),
    ("<p>availability 97 %</p>", 97.0),
    ("<div>AVAILABILITY:   100%</div>", 100.0),
    ("<p>Error rate 1.25% latency 120ms</p>", None),
    ("<span>Uptime: 99%</span> other 45.5%", 99.0),
    ("<td class='metric-value'>99.95%</td>", 99.95),
    ("<p>Availability: 89.9%</p><p>Uptime 100.5%</p>", None),
    ("<p>Availability <b>99.1</b> %</p>", 99.1),
    ("", None),
    (None, None),
]


def test_made_up_pages(spark):
    rows = [(f"https://status.example.invalid/{i}", dt.datetime(2026, 4, 1 + i), html) for i, (html, _) in enumerate(PAGES)]
    df = spark.createDataFrame(rows, "url string, fetched_at timestamp_ntz, html string")
    got = {r["url"]: r["availability"] for r in availability_by_page(df).collect()}
    for i, (html, want) in enumerate(PAGES):
        assert got[f"https://status.example.invalid/{i}"] == pytest.approx(want) if want is not None \
            else got[f"https://status.example.invalid/{i}"] is None, html


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_stored_page_gets_a_row(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    pages = spark.read.parquet(os.path.join(path, "status_pages.parquet"))
    got = [r["availability"] for r in jobs.availability_by_page(spark, path).collect()]
    assert len(got) == pages.count()
    assert all(v is None or 90 <= v <= 100 for v in got) and any(got)


def test_monthly_takes_latest_fetch_with_a_value(spark):
    rows = [("u", dt.datetime(2026, 4, 3), "Availability: 99.5%"),
            ("u", dt.datetime(2026, 4, 20), "Availability: 98.0%"),
            ("u", dt.datetime(2026, 4, 20), "Availability: 99.0%"),
            ("u", dt.datetime(2026, 4, 28), "nothing here"),
            ("u", dt.datetime(2026, 5, 1), "Availability: 95.0%")]
    df = spark.createDataFrame(rows, "url string, fetched_at timestamp_ntz, html string")
    out = availability_monthly(availability_by_page(df), Period.month("2026-04")).collect()
    assert len(out) == 1
    assert out[0]["availability"] == 99.0 and out[0]["fetched_at"] == dt.datetime(2026, 4, 20)
    empty = availability_monthly(availability_by_page(df), Period.month("2026-02")).collect()
    assert len(empty) == 1 and empty[0]["availability"] is None and empty[0]["fetched_at"] is None
