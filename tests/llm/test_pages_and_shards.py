"""Made-up pages with forms, headings and endless open elements; shards that give every row back as it was."""

from __future__ import annotations

import time

import pytest

from parlastat.llm.main_text import main_text
from parlastat.llm.sharding import shuffle_to_shards

PROSE = "The council met on Monday and talked about the new bridge for two hours."


@pytest.mark.parametrize("html, text", [
    (f"<body><form action='/'><nav><a href=a>Home</a></nav><article><h1>Bridge</h1><p>{PROSE}</p></article></form>",
     f"Bridge {PROSE}"),
    (f"<form><div><p>{PROSE}</p><p>{PROSE}</p></div><form><input><p>Send</p></form></form>", f"{PROSE} {PROSE}"),
    (f"<div><p>{PROSE}</p><p>{PROSE}</p></div><form><label>Your name</label><p>Send us your name.</p></form>", f"{PROSE} {PROSE}"),
    (f"<div class=page><h1>A new bridge</h1><div><p>{PROSE}</p><p>{PROSE}</p></div></div>", f"A new bridge {PROSE} {PROSE}"),
    (f"<h1>Our town</h1><div><h1>A new bridge</h1><p>{PROSE}</p><p>{PROSE}</p></div>", f"A new bridge {PROSE} {PROSE}"),
])
def test_frames_and_headings(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("tag", ["<span>", "<div>", "<li>", "<p><b>"])
def test_endless_open_elements_take_no_time(tag):
    start = time.perf_counter()
    assert main_text(tag * 200_000 + PROSE).endswith(PROSE)
    assert time.perf_counter() - start < 20


def test_large_ids_beside_nulls_come_back_whole(spark):
    ids = [2 ** 60 + n for n in range(40)] + [None, None, -1]
    rows = spark.createDataFrame([(i, 0.5, [i]) for i in ids], "doc_id long, target double, parts array<long>")
    found = shuffle_to_shards(rows.repartition(3), 4).collect()
    assert sorted(map(str, (r.doc_id for r in found))) == sorted(map(str, ids))
    assert all(r.parts == [r.doc_id] and r.target == 0.5 for r in found)
    assert sorted((r.shard, r.slot) for r in found) == [(s, n) for s in range(4) for n in range(11 if s < 3 else 10)]
