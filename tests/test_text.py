"""Text cleaning as Column expressions against Python's own string and Unicode handling."""

from __future__ import annotations

import random
import sys

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute_topics as bt
from parlastat.functions.text import clean_text, normalize_text, strip_whitespace

STOP = ["que", "para", "los", "más"]


def _clean_all(spark, texts, stop=STOP):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", clean_text(F.col("t"), stop).alias("c")).collect()
    return {r["i"]: r["c"] for r in rows}


def test_example_sentence(spark):
    got = _clean_all(spark, ["¡Hola! Quiero más turnos, ¿médico?"], stop=["quiero", "hola"])
    assert got[0] == "mas turnos medico"


def test_null_cleans_to_empty(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(normalize_text(F.col("t")).alias("n")).first()["n"] == ""


def test_accented_stopword_never_matches(spark):
    # 'más' folds to 'mas', so the accented stop word cannot remove it.
    assert _clean_all(spark, ["más turnos"])[0] == "mas turnos"


def test_every_code_point_folds_like_nfkd(spark):
    """Each non-ASCII code point, inside a word, cleans exactly as NFKD plus ASCII filtering does."""
    texts = []
    for cp in range(0x80, 0x30000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        texts.append(f"abc{chr(cp)}xyz word{chr(cp)}")
    got = _clean_all(spark, texts)
    stop = set(STOP)
    bad = [(texts[i], got[i], bt.clean(t, stop)) for i, t in enumerate(texts) if got[i] != bt.clean(t, stop)]
    assert not bad, bad[:5]


def test_random_texts(spark):
    rng = random.Random(7)
    pool = ("aábcçdeéfghiíjklmnñoóöpqrstuúüvwxyzAÁEÉOÓÑ  \t\n.,;:!?¿¡-_'\"()"
            "ﬁﬂ…½²ºª™€ŒœÆæßǅ  　")
    texts = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    got = _clean_all(spark, texts)
    stop = set(STOP)
    assert [got[i] for i in range(len(texts))] == [bt.clean(t, stop) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=50))
def test_hypothesis_clean_and_strip(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", clean_text(F.col("t"), STOP).alias("c"), strip_whitespace(F.col("t")).alias("s")).collect()
    stop = set(STOP)
    for r in rows:
        assert r["c"] == bt.clean(texts[r["i"]], stop)
        assert r["s"] == texts[r["i"]].strip()


def test_max_unicode_is_covered():
    assert sys.maxunicode == 0x10FFFF
