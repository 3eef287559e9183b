"""Text cleaning for topic classification, as JVM-side Column expressions.

The cleaning order is: lower-case, delete ASCII punctuation, compatibility
decomposition (NFKD), drop every non-ASCII character, split on whitespace,
drop short tokens and stop words, join with single spaces.

Spark has no Unicode normalisation function, so the decomposition is a
character table generated from ``unicodedata`` when this module is imported.
Only the ASCII part of each decomposition survives the next step, so a
character maps either to one ASCII character (one ``translate``), to several
(a literal map looked up only on the rare rows that still hold a non-ASCII
character after the ``translate``) or to nothing (the final non-ASCII sweep).
"""

from __future__ import annotations

import string
import sys
import unicodedata
from functools import lru_cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_PUNCTUATION = string.punctuation

# Whitespace as Python's str.strip()/str.split() see it, written as a Java class.
WHITESPACE_CLASS = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
                    "\\u2028\\u2029\\u202F\\u205F\\u3000]")
ASCII_WHITESPACE_CLASS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x20]"
NON_ASCII = "[^\\x00-\\x7F]"
# Every character Python's str.isspace() accepts, in code point order.
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


@lru_cache(maxsize=1)
def _decomposition_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """(single-char sources, their ASCII targets, multi-char expansions)."""
    single_from, single_to, multi = [], [], []
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        ascii_part = "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 128)
        if not ascii_part:
            continue
        if len(ascii_part) == 1:
            single_from.append(ch)
            single_to.append(ascii_part)
        else:
            multi.append((ch, ascii_part))
    return "".join(single_from), "".join(single_to), tuple(multi)


def to_ascii_folded(c: Column) -> Column:
    """NFKD followed by dropping non-ASCII characters.

    Every character that folds to one ASCII character goes through a single
    ``translate``. Only rows that still hold a non-ASCII character afterwards
    (a character expanding to several ASCII characters, or one with no ASCII
    part at all) are split into code points and looked up in one literal map
    of expansions; the test for that is a plain range check, so the common
    row pays for one ``translate`` and one scan.
    """
    single_from, single_to, multi = _decomposition_tables()
    expansions = F.map_from_arrays(F.lit([m[0] for m in multi]), F.lit([m[1] for m in multi]))
    c = F.translate(c, single_from, single_to)
    code_points = F.regexp_extract_all(c, F.lit("(?s)."), 0)
    expanded = F.array_join(
        F.transform(code_points, lambda ch: F.coalesce(F.try_element_at(expansions, ch), ch)), "")
    c = F.when(c.rlike(NON_ASCII), expanded).otherwise(c)
    return F.regexp_replace(c, NON_ASCII, "")


def normalize_text(c: Column | str) -> Column:
    """Lower-case, delete ASCII punctuation, fold to ASCII. Null gives ''."""
    col = F.col(c) if isinstance(c, str) else c
    lowered = F.lower(F.coalesce(col, F.lit("")))
    no_punct = F.translate(lowered, ASCII_PUNCTUATION, "")
    return to_ascii_folded(no_punct)


def remove_stopwords(c: Column, stopwords: list[str], min_len: int = 3) -> Column:
    """Split on whitespace, drop tokens shorter than ``min_len`` and stop words, rejoin.

    Stop words are compared as given (an accented entry never matches folded text).
    """
    tokens = F.split(c, ASCII_WHITESPACE_CLASS + "+")
    stop = F.array(*[F.lit(w) for w in stopwords]) if stopwords else F.array().cast("array<string>")
    kept = F.filter(tokens, lambda t: (F.length(t) >= min_len) & ~F.array_contains(stop, t))
    return F.array_join(kept, " ")


def clean_text(c: Column | str, stopwords: list[str]) -> Column:
    return remove_stopwords(normalize_text(c), stopwords)


def classify_topic(clean: Column, taxonomy: list[tuple[int, str, list[str]]], fallback: str | None) -> Column:
    """First topic, in priority order, with a keyword that is a substring of ``clean``."""
    ordered = sorted(taxonomy, key=lambda r: r[0])
    expr = None
    for _, topic, keywords in ordered:
        if not keywords:
            continue
        cond = reduce(lambda a, b: a | b, [clean.contains(kw) for kw in keywords])
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    if expr is None:
        return F.lit(fallback)
    return expr.otherwise(F.lit(fallback))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (as Python's ``str.strip``).

    ``btrim`` with the whitespace set trims without a regular expression, so
    the many places Catalyst copies this expression into stay cheap.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def regex_quote(text: str) -> str:
    """Escape a literal for a Java regular expression."""
    return "".join("\\" + ch if (ch.isascii() and not ch.isalnum() and ch != " ") else ch for ch in text)


def contains_any_ignore_case(c: Column, patterns: list[str]) -> Column:
    """True if ``c`` contains any literal pattern, ignoring case (Unicode-aware)."""
    if not patterns:
        return F.lit(False)
    return c.rlike("(?iu)(?:" + "|".join(regex_quote(p) for p in patterns) + ")")


def contains_ignore_case(c: Column, pattern: str) -> Column:
    return c.rlike("(?iu)" + regex_quote(pattern))


def starts_with_any(c: Column, prefixes: list[str]) -> Column:
    if not prefixes:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [c.startswith(p) for p in prefixes])
