"""Text scores against counts made one by one, on made-up texts with nulls, repeats and many copies."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parlastat.llm import suffix_tree

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text: str | None) -> list[str]:
    return [*WORD.findall((text or "").translate(UPPER)), " end"]


def made_up_texts() -> list[tuple]:
    rnd = random.Random(8)
    words = ["the", "The", "É", "é", "a,b", "漢字", *(f"w{n}" for n in range(500))]
    rows = [(n, " ".join(rnd.choices(words, weights=[50] * 6 + [1] * 500, k=rnd.randint(0, 80)))) for n in range(300)]
    return [*rows, (300, None), (301, ""), (302, " \n\t "), (303, "new " * 3000), (304, "unseen"), (5, "same id again"), (None, "no id")]


def test_counts_and_base_scores_match_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1, 0.5) for r in rows], "doc_id long, text string, n long, score double")
    known = Counter(t for i, text in rows if i is not None and i % 3 for t in tokens(text))
    total = sum(known.values())
    expected = []
    for i, text in rows:
        base = sum(log10((known[t] + 1) / (total + len(known) + 1)) for t in tokens(text))
        expected.append((i, len(tokens(text)), sum(known[t] > 0 for t in tokens(text)), total, pytest.approx(base)))
    got = suffix_tree.score_texts(docs, F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))).collect()

    def order(row):
        return str(row[0]), row[1]

    assert sorted((tuple(r)[:5] for r in got), key=order) == sorted(expected, key=order)


def test_probabilities_after_a_context_sum_to_less_than_one(spark):
    # Made up: what follows "b" depends on the word before it.
    rows = [(n, "a b c" if n % 2 else "x b d") for n in range(400)]
    ends = ["a b c", "a b d", "a b x", "a b a", "a b b", "a b"]
    docs = spark.createDataFrame([*rows, *((1000 + n, text) for n, text in enumerate(ends))], "doc_id long, text string")
    got = {r.doc_id - 1000: r.score for r in suffix_tree.score_texts(docs, F.col("doc_id") < 1000).collect() if r.doc_id >= 1000}
    assert got[0] > got[1] + 1.5 and got[0] > log10(0.4)
    assert sum(10 ** score for score in got.values()) <= 1


def test_scores_are_the_same_when_most_passages_are_looked_up_in_parts(spark, monkeypatch):
    # Made up: a few sentences again and again, with other words in between.
    rnd = random.Random(10)
    some = [" ".join(f"w{rnd.randrange(40)}" for _ in range(6)) for _ in range(12)]
    rows = [(n, " ".join([*rnd.choices(some, k=4), f"x{rnd.randrange(90)}"])) for n in range(200)]
    docs = spark.createDataFrame([*rows, (200, None)], "doc_id long, text string")

    def scores():
        found = suffix_tree.score_texts(docs, F.col("doc_id") % 4 != 0).collect()
        return [pytest.approx(tuple(row)) for row in sorted(found)], sorted(map(tuple, found))

    expected, _ = scores()
    monkeypatch.setattr(suffix_tree, "HEAD", 20)
    monkeypatch.setattr(suffix_tree, "PART", 200)
    assert scores()[1] == expected


def test_words_are_hashed_as_white_space_parts_them():
    texts = ["a  B\tb\n", None, "", "É é\x1cx", "w" * 64 + " " + "W" * 65, "w" * 65, "b"]
    keys, sizes = suffix_tree.hash_words(pa.array(["left out", *texts])[1:])
    split = [[b"start ", *(text or "").encode().lower().split(), b"end "] for text in texts]
    assert sizes.tolist() == [len(words) for words in split]
    pairs = set(zip(keys.tolist(), (word for words in split for word in words)))
    assert len(pairs) == len({key for key, _ in pairs}) == len({word for _, word in pairs})


def test_many_copies_of_a_long_text_end(spark):
    # Made up: copies that differ here and there, so that ever longer contexts tell them apart.
    rnd = random.Random(9)
    text = [f"w{rnd.randrange(50)}" for _ in range(300)]
    rows = []
    for n in range(300):
        changed = list(text)
        for _ in range(5):
            changed[rnd.randrange(300)] = "other"
        rows.append((n, " ".join(changed)))
    got = suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 4 != 0).collect()
    assert all(r.score > 0.3 * r.base_score for r in got)


def test_long_contexts_are_counted_in_stretches_of_the_texts(spark, monkeypatch):
    # Made up: the last of six words depends on the first. In between are words that never repeat.
    asked = ["left one two three four east", "right one two three four west"]
    rows = [(n, " ".join(f"{asked[i % 2]} {' '.join(f'x{n}y{i}z{k}' for k in range(60))}" for i in range(10))) for n in range(120)]
    docs = spark.createDataFrame([*rows, (-1, asked[0]), (-2, "left one two three four west")], "doc_id long, text string")
    read, passages = {}, suffix_tree._passages

    def spy(texts, depth, *args):
        read[depth] = texts.agg(F.sum(F.length("words")) / 8).first()[0]
        return passages(texts, depth, *args)

    def scores():
        return {r.doc_id: r.score for r in suffix_tree.score_texts(docs, F.col("doc_id") >= 0).collect()}

    monkeypatch.setattr(suffix_tree, "_passages", spy)
    found = scores()
    assert found[-1] > found[-2] + 1
    assert max(read) > suffix_tree.SPARSE and read[max(read)] < read[1] / 3
    monkeypatch.setattr(suffix_tree, "SPARSE", 1000)
    assert scores() == pytest.approx(found)


def test_stretches_stay_in_their_texts():
    place = np.array([0, 1, 2, 3, 4, 5, 6, 7, 0, 1, 2, 0, 1])
    active = np.isin(np.arange(13), [3, 7, 8, 12])
    kept, inside = suffix_tree.stretches(active, place, 2)
    assert kept.tolist() == [1, 2, 3, 4, 8, 9] and inside.tolist() == [0, 1, 2, 3, 0, 1]
    assert [len(some) for some in suffix_tree.stretches(active & False, place, 2)] == [0, 0]
