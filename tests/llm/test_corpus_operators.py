"""The corpus operators against brute-force versions and round trips, on small rows that the tests make up.

The rows hold nulls, empty and blank texts, ties, repeated rows and ids, and columns named like the operators' own.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from math import comb

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parlastat.llm import (exact_dedup, main_text, mixing, packing, prefix_counts, quality_rules, sharding, simhash,
                           suffix_tree, token_store)
from parlastat.llm.components import components
from parlastat.llm.word_ids import WordIds

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = ("doc_id long, text string, source string, n_chars long, kept boolean, row long, digest string, place long, "
          "target double, verdict string")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def made_up_texts() -> list[str | None]:
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choices("abcdeéñ", k=rnd.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.choice([3, 40, 200]))) + "." for _ in range(60)]
    near = [texts[1] + " " + " ".join(rnd.choices(vocabulary, k=n % 3)) for n in range(20)]
    odd = [None, "", " \n\t", "one", "One", "ONE", "É", "é", "a b", "x" * 5000, "\x00 　 漢字 <|endoftext|> '", "long " * 9000]
    return texts + near + texts[:20] + [t.upper() for t in texts[:5]] + odd


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    found = [(n, text, [None, "b", "a", "é"][n % 4]) for n, text in enumerate(made_up_texts())]
    return [*found, found[5], found[5], (7, "another text under a used id", "a"), (None, "no id", "b"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, len(t or ""), None, 1, "d", 2, 3.0, "v") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_counts_and_line_removal(docs, none):
    judged = docs.select("text", quality_rules.verdict(F.col("text")).alias("v")).collect()
    for text, v in judged:
        words = WORD.findall(text or "")
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (v.n_words, v.word_chars, v.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert v.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
    assert quality_rules.clean_documents(none).columns == docs.columns
    prose = "This is a plain sentence of an article, and it goes on for a while until it ends. " * 2
    menu = "Home | News | Sport | Weather | Contact"
    different = " ".join(f"word{n}" for n in range(60)) + "."
    assert quality_rules.judge(f"{menu}\n{different}")[-1] == different
    assert quality_rules.judge(f"{different}\n{menu}")[-2]
    assert not quality_rules.judge("\n".join([prose, *[f"{menu} | {n}" for n in range(20)]]))[-2]


@pytest.mark.parametrize("line, rule", [
    ("She found the old prints in a catalog in the library of the town.", None),
    ("They share one room, and the two of them share on average four meals a week.", None),
    ("Pupils who read more at home also write better when they are older.", None),
    ("Guests log in once and can then use the network for the whole day.", None),
    ("Log in or sign up.", "boilerplate"), ("Read more...", "boilerplate"),
    ("Please click here if the page does not load within the next few seconds.", "boilerplate"),
])
def test_phrases_of_page_furniture_are_told_from_prose(line, rule):
    assert quality_rules.failed_rule(line) == rule


def test_cleaned_documents_keep_their_columns(docs):
    cleaned = quality_rules.clean_documents(docs)
    assert cleaned.schema.names == docs.columns and {r.verdict for r in cleaned.collect()} == {"v"}


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>a  b</p>c", "a b c"), ("<script>x</script>", ""), ("<![odd[ x>after", "after"),
    ("<nav><a href=x>Menu</a></nav><article><h1>T</h1><p><b>One<br><p>two &amp; &eacute;.</article><footer>F</footer>",
     "T One two & é."),
    ("<div class='ad'>Buy now, it is cheap.</div><div><p>Some text that is here to be read.<p>More.</div>"
     "<div id='comments'><p>I have read it and I have a lot to say about it.</div>",
     "Some text that is here to be read. More."),
    ("<article><p>We present a method and compare it.</p><section id='related-work'><h2 id='search'>Search</h2>"
     "<p>Others have looked at this before us.</p></section><div id='form-validation'><p>Here <math><mi>x</mi></math> "
     "is the input that we check.</p></div></article>",
     "We present a method and compare it. Search Others have looked at this before us. Here x is the input that we check."),
    ("<div><p>Some text that is here to be read.</p><div class='ad-box'>Buy now, it is cheap.</div>"
     "<div class='footer-nav-2024-en'><a href=a>Home</a> <a href=b>About us</a></div></div>",
     "Some text that is here to be read."),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def brute_fingerprint(text):
    words = WORD.findall(lowered(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_pair_within_the_radius_meets_in_a_table():
    for a in range(64):
        for b in range(64):
            assert any(not mask >> a & 1 and not mask >> b & 1 for mask in simhash.masks())


def test_near_copies_match_all_pairs(docs, none, rows):
    prints = [brute_fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    lowest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
              for g in set(group)}
    expected = Counter((i, p, lowest[g]) for (i, _, _), p, g in zip(rows, prints, group))
    got = Counter((i, p % 2 ** 64, c) for i, p, c in simhash.near_copies(docs).collect())
    assert got == expected
    assert simhash.drop_near_copies(docs).count() == len(lowest)
    assert simhash.near_copies(none).count() == simhash.drop_near_copies(none).count() == 0


def test_components_of_long_chains(spark):
    edges = [(n, n + 1) for n in range(0, 99)] + [(n * 7 % 200 + 1000, (n + 1) * 7 % 200 + 1000) for n in range(150)]
    got = components(spark.createDataFrame([*edges, (5, 5)], "a long, b long")).collect()
    assert Counter(root for _, root in got) == {0: 100, min(n for e in edges[99:] for n in e): 151}


def test_perfect_hash_is_a_permutation_and_finds_its_slots():
    for n in (1, 2, 3, 50, 5000):
        digests = b"".join(hashlib.sha256(b"%d" % i).digest() for i in range(n))
        seeds, slots = exact_dedup.build_table(digests)
        assert sorted(slots) == list(range(n))
        assert (exact_dedup.look_up(seeds, n, digests) == slots).all()


def test_exact_copies_match_grouping(docs, none, rows):
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[hashlib.sha256(lowered(text).encode()).digest()].append(i)
    got = exact_dedup.exact_copies(docs).collect()
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    for r in got:
        ids = [i for i in groups[bytes(r.digest)] if i is not None]
        assert (r.keep_id, r.group_size) == (max(ids, default=None), len(groups[bytes(r.digest)]))
        assert not r.kept or r.doc_id == r.keep_id
    left = exact_dedup.drop_exact_copies(docs)
    assert left.count() == len(groups) and left.columns == docs.columns
    assert exact_dedup.exact_copies(none).count() == exact_dedup.drop_exact_copies(none).count() == 0


def test_mixing_reaches_targets_and_repeats_documents(docs, none):
    plan = mixing.mixing_plan(docs).collect()
    assert plan and sorted(map(str, plan)) == sorted(map(str, mixing.mixing_plan(docs.orderBy("n_chars")).collect()))
    sizes = {r.source: (r.source_size, r.target) for r in plan}
    assert sum(t for _, t in sizes.values()) == pytest.approx(sum(s for s, _ in sizes.values()))
    for r in plan:
        expected = r.target / r.source_size
        assert r.target <= 3 * r.source_size and expected - 1 < r.copies < expected + 1 and r.copies <= 3
    assert mixing.mix_documents(docs).count() == sum(r.copies for r in plan)
    assert mixing.mixing_plan(none).count() == mixing.mix_documents(none).count() == 0


def test_capped_targets_are_shared_out_by_weight(spark):
    table = spark.createDataFrame([("a", 10), ("b", 100), ("c", 290), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert got == {"a": 30.0, "b": pytest.approx(370 * 2 / 3), "c": pytest.approx(370 / 3), None: 0.0}


@needs_tokenizers
def test_words_give_the_ids_of_the_whole_text(rows):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    texts = [t or "" for _, t, _ in rows]
    expected = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts[:1]]
    words, whole = WordIds(path), Tokenizer.from_file(path)
    assert words.by_word and expected[0] == whole.encode(texts[0], add_special_tokens=False).ids
    got = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(pa.array(texts))]
    assert got == [whole.encode(t, add_special_tokens=False).ids for t in texts]


@needs_tokenizers
def test_packing_is_gapless_and_tight(docs, none):
    pieces = packing.cut_documents(docs, f"{TOKENIZERS}/word_bpe_49k.json")
    placed = packing.pack(pieces, ["doc_id", "piece", "ids"])
    got, filled = placed.collect(), defaultdict(list)
    for r in got:
        filled[r.sequence_id].append((r.offset, r.length, bytes(r.ids)))
    for parts in filled.values():
        parts.sort()
        assert [o for o, _, _ in parts] == [sum(n for _, n, _ in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n, _ in parts) <= packing.CAPACITY
    assert len(filled) <= -(-sum(r.length for r in got) // packing.CAPACITY) + 1
    joined = {r.sequence_id: bytes(r.ids) for r in packing.sequences(placed).collect()}
    assert joined == {s: b"".join(ids for _, _, ids in parts) for s, parts in filled.items()}
    assert packing.pack(packing.cut_documents(none, f"{TOKENIZERS}/word_bpe_49k.json"), ["doc_id"]).count() == 0


@needs_tokenizers
def test_token_store_gives_every_document_back(spark, docs, none, rows, tmp_path):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    token_store.write_store(docs, f"{tmp_path}/store", path)
    got = sorted(token_store.read_store(spark, f"{tmp_path}/store").collect(), key=lambda r: r.start)
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    assert [r.doc_id for r in got] == sorted((i for i, _, _ in rows), key=lambda i: (i is not None, i))
    expected = Counter((i, *whole.encode(t or "", add_special_tokens=False).ids, 2) for i, t, _ in rows)
    assert Counter((r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in got) == expected
    found = token_store.read_document(spark, f"{tmp_path}/store", 7)
    assert Counter((7, *ids.tolist()) for ids in found) == Counter({k: n for k, n in expected.items() if k[0] == 7})
    token_store.write_store(none, f"{tmp_path}/empty", path)
    assert token_store.read_store(spark, f"{tmp_path}/empty").count() == 0


@needs_tokenizers
def test_dictionary_is_trained_on_all_parts_of_documents(spark, tmp_path, monkeypatch):
    path, seen = f"{TOKENIZERS}/word_bpe_49k.json", []
    train = token_store.train_dictionary
    monkeypatch.setattr(token_store, "train_dictionary", lambda samples: seen.extend(samples) or train(samples))
    table = spark.createDataFrame([(n, "first " * 1000 + "later " * 9000) for n in range(20)], "doc_id long, text string")
    token_store.write_store(table, f"{tmp_path}/store", path)
    later = Tokenizer.from_file(path).encode(" later", add_special_tokens=False).ids[0]
    assert any(later in np.frombuffer(ids, "<u4") for ids in seen)


def test_shards_are_exact_and_uniform(spark, docs, none):
    table = docs.select("doc_id", "text", "source")
    got = sharding.shuffle_to_shards(table, shards=3, block_rows=10).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter((r.doc_id, r.text, r.source) for r in got) == Counter(map(tuple, table.collect()))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_to_shards(none.select("doc_id")).count() == 0
    counts, sizes = np.array([5, 0, 7, 3]), np.array([4, 4, 7])
    drawn = np.array([[sharding.matrix_line(counts, sizes, p, seed) for p in range(4)] for seed in range(3000)])
    assert (drawn.sum(axis=1) == sizes).all() and (drawn.sum(axis=2) == counts).all()
    assert np.abs(drawn.mean(axis=0) - np.outer(counts, sizes) / 15).max() < 0.1


def test_few_rows_are_spread_over_very_many_blocks():
    sizes = np.full(60_000, 20_000)
    found = sharding.draw_split(np.random.default_rng(1), sizes, 6000)
    assert found.sum() == 6000 and found.max() < 6
    assert abs(found[:30_000].sum() - 3000) < 200
    drawn = [sharding.draw_taken(np.random.default_rng(n), 7, 8, 5) for n in range(5000)]
    expected = np.array([comb(7, k) * comb(8, 5 - k) / comb(15, 5) for k in range(6)])
    assert np.abs(np.bincount(drawn, minlength=6) / 5000 - expected).max() < 0.03


def test_scores_beat_single_words_on_held_out_texts(spark, docs, none):
    rnd = random.Random(4)
    follows = {w: rnd.sample(range(60), 3) for w in range(60)}

    def walk():
        word, words = rnd.randrange(60), []
        for _ in range(80):
            words.append(f"w{word}")
            word = rnd.choice(follows[word])
        return " ".join(words)

    table = spark.createDataFrame([(n, walk()) for n in range(400)], "doc_id long, text string")
    got = suffix_tree.score_texts(table, F.col("doc_id") % 5 != 0).filter("doc_id % 5 = 0").collect()
    assert len(got) == 80 and all(r.score > 0.75 * r.base_score for r in got)
    odd = suffix_tree.score_texts(docs, F.col("doc_id") % 2 == 0).collect()
    assert len(odd) == docs.count() and all(r.score < 0 and r.n_known <= r.n_tokens for r in odd)
    assert suffix_tree.score_texts(none, F.lit(True)).count() == 0
    assert {r.n_known for r in suffix_tree.score_texts(docs, F.lit(False)).collect()} == {0}


def test_rare_and_long_contexts_enter_the_tree(spark):
    # Made-up texts: which of two words comes last depends on the word three places before it.
    # Each of these contexts is a tiny share of all tokens, most of which are in texts of single words.
    rnd = random.Random(5)
    asked = [(n, f"{'left' if n % 2 else 'right'} then on {'east' if n % 2 else 'west'}") for n in range(90)]
    filler = [(n, " ".join(f"w{rnd.randrange(3000)}" for _ in range(2000))) for n in range(100, 3300)]
    table = spark.createDataFrame([*asked, *filler, (-1, "left then on east"), (-2, "left then on west")],
                                  "doc_id long, text string")
    got = {r.doc_id: r.score for r in suffix_tree.score_texts(table, F.col("doc_id") >= 0).collect() if r.doc_id < 0}
    assert got[-1] > got[-2] + 1


@needs_tokenizers
def test_words_stay_known_from_task_to_task(monkeypatch):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    text = "some words, 漢字 and Ünknown ones"
    steps = prefix_counts.shared(path).steps(text)
    monkeypatch.setattr(prefix_counts.PrefixCounts, "of_word", None)
    assert prefix_counts.shared(path).steps(text) == steps


@needs_tokenizers
def test_token_counts_hold_at_every_prefix(docs, none):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    model, counts = sentencepiece.SentencePieceProcessor(model_file=path), prefix_counts.PrefixCounts(path)
    for text in ["", " ", "x", "  a", "The  thing is\n done ", "漢字 \x00 ▁x", "aaaa====0000", "straße,\tunbelievably"]:
        expected = [len(model.encode(text[:i])) for i in range(len(text) + 1)]
        assert list(prefix_counts.counts_at(counts.steps(text))) == expected
    counted = prefix_counts.token_counts(docs, path, limit=50)
    expected = Counter((i, len((t or "").encode()), n, n > 50) for i, t, *_ in docs.collect() for n in [len(model.encode(t or ""))])
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in counted.collect()) == expected
    assert prefix_counts.token_counts(none, path).count() == 0


@needs_tokenizers
def test_texts_are_cut_to_a_budget_from_stored_counts(docs, out_dir):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    known = docs.filter("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text")
    prefix_counts.token_counts(known, path).write.parquet(f"{out_dir}/counts")
    stored = docs.sparkSession.read.parquet(f"{out_dir}/counts")
    cut = known.join(stored, "doc_id").select("text", prefix_counts.truncated(F.col("text"), F.col("prefix_steps"), 20))
    for text, start in cut.collect():
        if text is None:
            assert start is None
            continue
        assert text.startswith(start) and len(model.encode(start)) <= 20
        # No longer prefix fits; a further character can't join more than its own last piece.
        assert all(len(model.encode(text[:n])) > 20 for n in range(len(start) + 1, min(len(text), len(start) + 40) + 1))


def test_columns_named_like_the_helper_columns_stay(spark):
    # Texts made up for the test: two copies, and one of their own.
    long_text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, long_text, "a", "x", 5), (2, long_text, "a", "y", 6),
                                  (3, "other words", "b", "z", 7)],
                                 "doc_id long, text string, source string, document_key string, document_copies int")
    for kept in (exact_dedup.drop_exact_copies(docs), simhash.drop_near_copies(docs), mixing.mix_documents(docs)):
        assert kept.columns == docs.columns
        assert set(kept.collect()) <= set(docs.collect())
    assert {r.document_key for r in exact_dedup.drop_exact_copies(docs).collect()} == {"y", "z"}
    assert {r.document_key for r in simhash.drop_near_copies(docs).collect()} == {"x", "z"}
