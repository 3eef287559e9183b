"""Line-first cleaning of documents.

Every line is held against punctuation, navigation and boilerplate rules. Lines
that fail are removed, and a document that loses too much of its text this way
is rejected as a whole. So a good article with a menu line in it stays, without
the menu, while a page that is mostly menu goes.

Two measures of the whole text come first: a document with fewer than
``MIN_WORDS`` words, or with over ``MAX_REPEATED`` percent of its words inside
repeated eight-word passages, is rejected whatever its lines look like.

Odd input: a null or empty text has no words, keeps its (null or empty) text and
is rejected. Repeated rows are judged each for itself. Other columns pass through
untouched, whatever their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from parlastat.llm.rows import free_name

MIN_WORDS = 20
MAX_REPEATED = 30
WINDOW = 8

#: A document is rejected when its failed lines hold more than this share of its characters.
MAX_LOST = 0.3

#: A line of fewer words that doesn't close like a sentence is a heading, a label or a menu entry.
SENTENCE_WORDS = 10
#: Marks with which a sentence may close, also inside quotes or brackets.
CLOSING = tuple(".!?…:;。！？\"'”’»)]")
#: Words that stand between the entries of a menu, a tag list or a breadcrumb trail.
SEPARATORS = frozenset("| / > » › • · - – —".split())
SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture; they count in lines of up to ``PHRASE_WORDS`` words.
PHRASES = re.compile(
    r"\b(all rights reserved|accept (all )?cookies|uses cookies|cookie policy|privacy policy|terms of (use|service)"
    r"|enable javascript|click here|subscribe to our|share this (article|page|post|story)|follow us on|lorem ipsum)\b",
    re.IGNORECASE)
#: Phrases that prose has too; they count where they make up most of a line's words.
COMMON_PHRASES = re.compile(r"\b(read more|sign up|log in|subscribe to|share (this|on)|follow us)\b", re.IGNORECASE)
PHRASE_WORDS = 25

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines_removed", "lost_chars"]
VERDICT = StructType([StructField(name, LongType()) for name in COUNTS]
                     + [StructField(name, BooleanType()) for name in ("base_failed", "kept")]
                     + [StructField("clean_text", StringType())])


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of eight words that occurs at least twice in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    if len(codes) == len(words):
        return 0
    # Windows of 2, 4 and 8 words get numbers of their own from those of their halves.
    for half in (1, 2, 4):
        ids = np.unique(ids[:-half] * (int(ids.max()) + 1) + ids[half:], return_inverse=True)[1]
    again = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[WINDOW:] -= again
    return int(np.count_nonzero(np.cumsum(edges)))


def failed_rule(line: str) -> str | None:
    """The rule that a line with at least one word breaks, or None for a line of text."""
    words = line.split()
    n = len(words)
    if n < SENTENCE_WORDS and not line.rstrip().endswith(CLOSING):
        return "punctuation"
    # Prose has an exclamation or a currency sign now and then, not in every third word.
    if n >= 3 and 3 * (line.count("!") + sum(map(line.count, SYMBOLS))) > n:
        return "punctuation"
    if 5 * sum(w in SEPARATORS for w in words) > n:
        return "navigation"
    if n <= PHRASE_WORDS and (PHRASES.search(line) or 4 * sum(1 for _ in COMMON_PHRASES.finditer(line)) > n):
        return "boilerplate"
    stutters = sum(map(eq, words, words[1:]))
    if n >= 5 and line.isupper() or stutters >= 3 and 5 * stutters > n:
        return "boilerplate"
    return None


def judge(text: str | None) -> tuple:
    """The verdict on one text, in the order of ``VERDICT``; ``clean_text`` is None where no line was removed."""
    text = text or ""
    words = text.encode().split()
    seen, repeats, removed, lost, left = set(), 0, 0, 0, []
    for line in text.split("\n"):
        if line.encode().split():
            repeats += line in seen
            seen.add(line)
            if failed_rule(line):
                removed += 1
                lost += len(line)
                continue
        left.append(line)
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    inside = repeated_words(words)
    base_failed = len(words) < MIN_WORDS or 100 * inside > MAX_REPEATED * len(words)
    return (len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), repeats, inside, removed, lost,
            base_failed, not base_failed and lost <= MAX_LOST * len(text), "\n".join(left) if removed else None)


@F.pandas_udf(VERDICT)
def _verdicts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for series in texts:
        yield pd.DataFrame([judge(text) for text in series], columns=VERDICT.names)


def verdict(text: Column) -> Column:
    """A struct with the counts and the verdict of ``judge`` for every text."""
    # Else the optimiser may evaluate it once for a filter and again for the output.
    return _verdicts.asNondeterministic()(text)


def clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, without their failed lines and with the columns they came with.

    A column ``n_chars``, where there is one, follows the shortened text.
    """
    name = free_name(docs, "verdict")
    judged = docs.withColumn(name, verdict(F.col(text))).filter(F.col(f"{name}.kept"))
    changed = F.col(f"{name}.clean_text").isNotNull()
    judged = judged.withColumn(text, F.coalesce(f"{name}.clean_text", text))
    if "n_chars" in docs.columns:
        judged = judged.withColumn("n_chars", F.when(changed, F.char_length(text)).otherwise(F.col("n_chars"))
                                   .cast(docs.schema["n_chars"].dataType))
    return judged.drop(name)
