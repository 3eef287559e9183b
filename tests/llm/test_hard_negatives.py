"""Hard negatives against a search over all pairs, on small made-up vectors with ties, repeats and gaps."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from parlastat.llm import hard_negatives
from parlastat.llm.hard_negatives import BestRows, mine_hard_negatives, product

SCHEMA = "vec_id long, label int, vector array<long>, score string, rank int"


@pytest.mark.parametrize("shape", [(100, 64, 333), (51, 97, 200), (49, 49, 49), (1, 70, 1), (0, 64, 80)])
def test_recursive_products_are_exact(shape):
    rng = np.random.default_rng(2)
    for largest in (10 ** 3, 2 ** 29):
        a, b = rng.integers(-largest, largest, shape[:2]), rng.integers(-largest, largest, shape[1:])
        assert (product(a, b) == a @ b).all()


def test_lists_keep_the_best_rows_and_the_smaller_ids():
    best = BestRows.empty(2, 2)
    best.add(np.array([0, 0, 0]), np.array([5, 7, 7]), np.array([1, 2, 3]))
    best.add(np.array([0, 1]), np.array([7, -4]), np.array([9, 9]))
    assert list(zip(*(x.tolist() for x in best.rows()))) == [(0, 7, 2), (0, 7, 3), (1, -4, 9)]


def brute_force(rows: list[tuple]) -> list[tuple]:
    rows = [r for r in rows if None not in r and None not in r[2]]
    found = []
    for anchor, label, vector in rows:
        if anchor % 5:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, other)), i, lab) for i, lab, other in rows)
        positives = [(-s, i) for s, i, lab in ranked if lab == label and i != anchor][:5]
        for p, positive in positives:
            near = [(-s, i) for s, i, lab in ranked if lab != label and 50 * p <= -100 * s <= 95 * p][:3]
            found += [(anchor, positive, place + 1, i, p, s) for place, (s, i) in enumerate(near)]
    return sorted(found)


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(0, 4)), rng.integers(-3, 6, 8).tolist()) for i in range(300)]
    rows += [(1000 + i, i % 2, [2] * 8) for i in range(60)]  # one common vector, so many equal scores
    return [*rows, (2000, 1, []), (2005, 1, [0] * 8), (2010, 9, [9] * 8), (2015, 1, [4, 4, 4]), (2020, None, [1] * 8),
            (2025, 1, None), (2030, 1, [1, None]), (None, 1, [1] * 8)]


@pytest.mark.parametrize("wave", [16384, 20])
def test_negatives_match_all_pairs(spark, monkeypatch, wave):
    monkeypatch.setattr(hard_negatives, "WAVE", wave)
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA).repartition(5)
    found = mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_no_anchors_give_no_negatives(spark):
    table = spark.createDataFrame([(1, 1, [1], "s", 1)], SCHEMA)
    assert mine_hard_negatives(table, F.lit(False)).collect() == []
    assert mine_hard_negatives(table.limit(0), F.lit(True)).collect() == []
