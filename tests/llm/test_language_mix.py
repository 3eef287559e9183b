"""Languages of made-up texts: held-out accuracy, shares of mixed texts, and odd texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from parlastat.llm.language_mix import BLOCK, language_mix, learn_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "ten", "ar"], "bb": ["sch", "ei", "gro", "ung", "t"], "cc": ["да", "не", "ст", "о", "вый"]}
SCHEMA = "doc_id long, text string, lang string, source string, mix string"


def made_up_text(rnd: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rnd = random.Random(1)
    rows = [(i, made_up_text(rnd, lang, 60), lang, "s", "m") for i, lang in enumerate(sorted(SYLLABLES) * 40)]
    return learn_languages(spark.createDataFrame([*rows, (1, None, "aa", "s", "m"), (2, "x", None, "s", "m")], SCHEMA))


def found(spark, model, texts: list[str | None]) -> list:
    table = spark.createDataFrame([(i, t, None, "s", "m") for i, t in enumerate(texts)], SCHEMA)
    rows = table.select("doc_id", language_mix(F.col("text"), model).alias("found")).select("doc_id", "found.*")
    return sorted(rows.collect())


def test_new_texts_get_their_language(spark, model):
    rnd = random.Random(2)
    truth = sorted(SYLLABLES) * 30
    rows = found(spark, model, [made_up_text(rnd, lang, 12).upper() for lang in truth])
    assert sum(row.lang == lang for row, lang in zip(rows, truth)) >= 0.98 * len(truth)
    assert all(0 < row.score <= 1 for row in rows)


def test_mixed_texts_get_their_shares(spark, model):
    rnd = random.Random(3)
    mixed = made_up_text(rnd, "aa", 140) + ". " + made_up_text(rnd, "cc", 60)
    row, = found(spark, model, [mixed])
    assert [x.lang for x in row.mix] == ["aa", "cc"] and row.lang == "aa"
    assert row.score == row.mix[0].share == pytest.approx(0.7, abs=0.05)


def test_odd_texts(spark, model):
    rnd = random.Random(4)
    long = made_up_text(rnd, "bb", BLOCK // 4)
    rows = found(spark, model, [None, "", " 12 .\n!", "漢字", "\x00é", "t" * (BLOCK + 5), long, long])
    assert [(r.lang, r.score, r.mix) for r in rows[:3]] == [("und", 0.0, [])] * 3
    assert all(r.lang in SYLLABLES for r in rows[3:])
    assert rows[6].lang == "bb" and rows[6][1:] == rows[7][1:]


def test_nothing_learnt_gives_unknown(spark):
    empty = learn_languages(spark.createDataFrame([(1, "text", None, "s", "m")], SCHEMA))
    assert found(spark, empty, ["text", None])[0].lang == "und"
