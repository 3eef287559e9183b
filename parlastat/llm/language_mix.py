"""The languages of texts that may mix several, by expectation-maximisation.

Every word of a text comes from one language. How probable it is there, a model of the
letters that follow two others tells. A text's languages are chosen one by one: first the one
that alone makes the text most probable, then each time the one that promises the steepest
rise. It stays if the text's log-likelihood, with the shares of all chosen languages estimated
anew, rises by more than ``PENALTY`` times the logarithm of the number of words.

The model learns from at most about ``LEARN_TEXTS`` whole texts of each language, drawn by a
hash of the text, so it has the same size on any corpus. Its letter triples are counted in
``SLOTS`` slots, which bounds it for scripts with many letters too.

A word is a run of letters; all else separates words. Null and texts without a letter get the
language ``und`` with score 0, and so does every text where nothing could be learnt.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARN_TEXTS = 2000
SLOTS = 1 << 16
PENALTY = 3.0
#: Added to every count; a triple's first two letters are taken to have ``LETTERS`` successors.
SMOOTHING, LETTERS = 0.1, 100
ROUNDS, CLOSE_ENOUGH = 50, 1e-4
#: Characters looked at together. A word across the border of two such blocks counts as two.
BLOCK = 1 << 18
UNKNOWN = "und"
MIX = "lang string, score double, mix array<struct<lang: string, share: double>>"


@dataclass
class LanguageModel:
    """Logarithms of smoothed counts, one row per slot and one column per language."""

    languages: list[str]
    triples: np.ndarray
    pairs: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _slot(*letters: np.ndarray | int) -> np.ndarray:
    key = np.uint64(0)
    for letter in letters:
        key = (key ^ letter) * np.uint64(0x9E3779B97F4A7C15)
        key = key ^ key >> np.uint64(29)
    return (key >> np.uint64(40)).astype(np.int64) % SLOTS


def letter_steps(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of the text, the slots of its triples and of their first two letters, and where words begin.

    The end of a word counts as a letter after it, and what stands before a word as one letter.
    """
    for at in range(0, len(text), BLOCK):
        code = np.frombuffer(text[at:at + BLOCK].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        code = np.concatenate([[0, 0], np.where(_letters()[code], code, 0), [0]]).astype(np.uint64)
        last, this = code[1:-1], code[2:]
        steps = np.flatnonzero(last | this)
        if len(steps):
            last, this = last[steps], this[steps]
            before = np.where(last, code[steps], 0)
            with np.errstate(over="ignore"):
                yield _slot(before, last, this), _slot(before, last, 1 << 32), np.flatnonzero(last == 0)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            held = found.setdefault(lang.as_py(), np.zeros((2, SLOTS), np.int64))
            for triples, pairs, _ in letter_steps(text.as_py()):
                np.add.at(held[0], triples, 1)
                np.add.at(held[1], pairs, 1)
    for lang, held in found.items():
        slots = np.flatnonzero(held.any(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(slots), pa.string()), pa.array(slots), *map(pa.array, held[:, slots])],
            ["lang", "slot", "triples", "pairs"])


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """The model of the languages that ``docs`` names; rows without a text or a language teach nothing."""
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sizes = {name: n for name, n in known.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(sizes)
    triples, pairs = (np.zeros((SLOTS, len(languages)), np.float32) for _ in range(2))
    if languages:
        share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, LEARN_TEXTS / sizes[name]))])
        drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)
        counted = known.filter(drawn).mapInArrow(_counts, "lang string, slot long, triples long, pairs long")
        # At most SLOTS rows per language, however many texts there are.
        table = counted.groupBy("lang", "slot").agg(F.sum("triples").alias("triples"), F.sum("pairs").alias("pairs")).toArrow()
        at = table["slot"].to_numpy(), np.searchsorted(languages, table["lang"].to_numpy(zero_copy_only=False).astype(str))
        triples[at], pairs[at] = table["triples"].to_numpy(), table["pairs"].to_numpy()
    return LanguageModel(languages, np.log(triples + SMOOTHING), np.log(pairs + SMOOTHING * LETTERS))


def word_scores(text: str, model: LanguageModel) -> np.ndarray:
    """The logarithm of every word's probability in every language."""
    found = [np.add.reduceat(model.triples[triples] - model.pairs[pairs], words, dtype=np.float64)
             for triples, pairs, words in letter_steps(text)]
    return np.concatenate(found) if found else np.zeros((0, len(model.languages)))


def estimate_shares(likely: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, float]:
    """The shares of the languages that make the words most probable, and the logarithm of that probability."""
    reached = -np.inf
    for _ in range(ROUNDS):
        each = likely * shares
        whole = each.sum(1)
        before, reached = reached, float(np.log(whole).sum())
        if reached - before < CLOSE_ENOUGH * len(likely):
            break
        shares = (each / whole[:, None]).mean(0)
    return shares, reached


def mixture(scores: np.ndarray) -> dict[int, float]:
    """The chosen languages with their shares of the words."""
    # Relative to each word's best language; the floor keeps impossible words from dividing by zero.
    likely = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -50.0))
    chosen = [int(scores.sum(0).argmax())]
    shares, reached = np.ones(1), float(np.log(likely[:, chosen[0]]).sum())
    needed = PENALTY * np.log(len(likely) + 1)
    while len(chosen) < likely.shape[1]:
        slope = (likely / (likely[:, chosen] * shares).sum(1, keepdims=True)).sum(0) - len(likely)
        slope[chosen] = 0.0
        new = int(slope.argmax())
        # As the log-likelihood is concave in the shares, it can't rise by more than the slope.
        if slope[new] <= needed:
            break
        wider, higher = estimate_shares(likely[:, [*chosen, new]], np.append(shares * 0.9, 0.1))
        if higher - reached <= needed:
            break
        chosen, shares, reached = [*chosen, new], wider, higher
    return dict(zip(chosen, shares.tolist()))


def language_mix(text: Column, model: LanguageModel) -> Column:
    """A struct of the main language, its share as ``score``, and all languages of each text by falling share."""
    def find(value: str | None) -> tuple:
        scores = word_scores(value or "", model)
        if not scores.size:
            return UNKNOWN, 0.0, []
        mix = sorted(((share, model.languages[i]) for i, share in mixture(scores).items()), key=lambda x: (-x[0], x[1]))
        return mix[0][1], min(mix[0][0], 1.0), [{"lang": lang, "share": share} for share, lang in mix]

    @F.pandas_udf(MIX)
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            yield pd.DataFrame([find(value) for value in series], columns=["lang", "score", "mix"])

    # Else the optimiser may evaluate it once for every field that is read.
    return found.asNondeterministic()(text)
