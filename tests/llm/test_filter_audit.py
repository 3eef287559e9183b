"""The filter audit against filters applied one after another, with files that arrive in any order."""

from __future__ import annotations

from itertools import permutations

import pytest

from parlastat.llm.filter_audit import count_masks, order_effects
from parlastat.streaming.counters import table_stream

FILTERS = {"A": lambda text: text.contains("a"), "B": lambda text: text.contains("b")}
SCHEMA = "doc_id long, text string, source string, mask int, part string"
#: Made-up documents. Copies of "ab" and "x" arrive before and after the ones with smaller ids.
FILES = [
    [(9, "ab", "s"), (8, "x", None), (7, "x", "s"), (None, "x", "s"), (6, "a", "t")],
    [(5, "ab", "t"), (4, "x", "s"), (3, None, ""), (2, "b", "s"), (2, "b", "s")],
    [(10, "ab", "s"), (1, "ab", None), (11, "", "s"), (12, "A", "t"), (None, None, "t")],
]
LABELS = [(9, 1, 0), (5, 0, 1), (1, 1, 1), (6, 1, None), (4, None, 1), (4, 1, 1), (99, 1, 1)]


def one_after_another(rows: list[tuple]) -> set[tuple]:
    good, toxic = {i for i, q, _ in LABELS if q == 1}, {i for i, _, t in LABELS if t == 1}
    ids = {}
    for i, text, _ in rows:
        ids.setdefault(text or "", []).append(i)
    docs = []
    for i, text, part in rows:
        text = text or ""
        fails = {name for name in "AB" if name.lower() in text}
        fails |= {"E"} if i is not None and any(j is not None and j < i for j in ids[text]) else set()
        docs.append((i, part or "", fails))
    found, removals = [], {}
    for part in {part for _, part, _ in docs}:
        mine = [(i, fails) for i, p, fails in docs if p == part]
        for order in permutations("ABE"):
            left = mine
            for step, name in enumerate(order):
                gone = [i for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                removals[part, name] = removals.get((part, name), 0) + len(gone)
                found.append((part, "".join(order), step + 1, len(left), len(gone),
                              sum(name in fails for _, fails in mine) - len(gone), sum(fails == {name} for _, fails in mine),
                              sum(i in good for i in gone), sum(i in toxic for i in gone), name))
    return {(*row[:-1], removals[row[0], row[-1]]) for row in found}


def write_file(spark, path: str, rows: list[tuple]) -> None:
    spark.createDataFrame([(*r, 1, "p") for r in rows], SCHEMA).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_counts_match_filters_applied_in_turn(spark, out_dir, order):
    docs, labels = f"{out_dir}/docs", spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    write_file(spark, docs, FILES[order[0]])
    write_file(spark, docs, FILES[order[1]])

    def run():
        masks = count_masks(table_stream(spark, docs, 1), labels, FILTERS, f"{out_dir}/audit")
        return [tuple(row) for row in order_effects(masks, "ABE").collect()]

    assert set(run()) == one_after_another(FILES[order[0]] + FILES[order[1]])
    # A later run goes on from the stored state and takes in the new file alone.
    write_file(spark, docs, FILES[order[2]])
    last = run()
    assert set(last) == one_after_another(sum(FILES, [])) and len(last) == len(set(last))
    assert set(run()) == set(last)


def test_empty_table_has_no_parts(spark, out_dir):
    write_file(spark, f"{out_dir}/docs", [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    masks = count_masks(table_stream(spark, f"{out_dir}/docs"), labels, FILTERS, f"{out_dir}/audit")
    assert order_effects(masks, "ABE").collect() == []
