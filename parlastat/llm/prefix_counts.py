"""Exact token counts at every prefix of a text.

For a byte-pair vocabulary, the encoding of a prefix is that of a shorter prefix and one
last token, and which token it is can be told from the token before it alone: the two must
stay apart when they are encoded together. So one pass over a text finds the count at every
position, and then any question about truncation or budgets is a lookup.

Tokens never span the start of a word, so the pass is made once for each distinct word,
and a text's table is put together from those of its words. A table is stored as its steps:
one signed byte per character, by which the count changes there. A step can be negative, as
a further character may turn several tokens into one.

The pass needs a sentencepiece BPE model whose pieces have word marks only in front.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from parlastat.llm.rows import texts_of

MARK = "▁"
#: Stretches whose borders no token crosses: a word with the spaces before it, or a line break.
UNITS = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
#: Words remembered at once; forgetting them changes no result.
REMEMBERED = 600_000
LIMIT = 4096
#: Prefix counts that a task collects before it hands them on.
HELD_BYTES = 1 << 24


class PrefixCounts:
    """Token counts of the prefixes of texts, as the sentencepiece model at ``path`` encodes them."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.pieces = {self.model.id_to_piece(i): i for i in ids
                       if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        if any(MARK in piece.lstrip(MARK) or "\n" in piece for piece in self.pieces):
            raise ValueError("the model has pieces that span words")
        self.longest = max(map(len, self.pieces))
        if self.longest > 127:
            raise ValueError("the model has pieces of more than 127 characters")
        # By piece, whether the tokens before it stay apart from it.
        self.apart: dict[str, dict[str, bool]] = {piece: {} for piece in self.pieces}
        self.beginnings = {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        self.reached: dict[str, tuple[str, list[tuple[int, str, dict[str, bool]]]]] = {}
        self.words: dict[str, bytes] = {}

    def of_word(self, word: str) -> list[int]:
        """Tokens in each prefix of a stretch without inner word starts, from its first character on."""
        reached, begun = self.reached, ""
        counts, last = [0], [""]
        for end, character in enumerate(word, 1):
            begun += character
            if begun not in reached:
                if len(reached) >= REMEMBERED:
                    reached.clear()
                reached[begun] = self._reach(begun)
            begun, ending = reached[begun]
            for size, piece, apart in ending:
                start = end - size
                before = last[start]
                fits = apart.get(before)
                if fits is None:
                    fits = apart[before] = self._stay_apart(before, piece)
                if fits:
                    counts.append(counts[start] + 1)
                    last.append(piece)
                    break
            else:  # a character outside the vocabulary becomes its bytes, which join nothing
                counts.append(counts[-1] + len(word[end - 1].encode()))
                last.append("")
        return counts[1:]

    def _reach(self, text: str) -> tuple[str, list[tuple[int, str, dict[str, bool]]]]:
        """The longest end of the text with which a piece begins, and all pieces at the text's end, longest first."""
        ends = [text[start:] for start in range(len(text) + 1)]
        return (next(end for end in ends if end in self.beginnings),
                [(len(end), end, self.apart[end]) for end in ends if end in self.pieces])

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether both tokens come out again when their text is encoded."""
        return self._encode(before + piece) == [self.pieces[token] for token in (before, piece) if token]

    def _encode(self, text: str) -> list[int]:
        """Without the space that the model puts before a text: it stays with a line break in front."""
        return self.model.encode("\n" + text)[2:]

    def _word_steps(self, word: str) -> bytes:
        # Steps modulo 256 are signed bytes. Words are too short for numpy to pay off.
        return bytes([(after - before) & 255 for before, after in pairwise([0, *self.of_word(word)])])

    def steps(self, text: str) -> bytes:
        """By how much each character of the text changes the number of tokens."""
        if not text:
            return b""
        units = UNITS.findall(self._marked(text))
        words = self.words
        for unit in set(units).difference(words):
            if len(words) >= REMEMBERED:
                words.clear()
            words[unit] = self._word_steps(unit)
        try:
            found = b"".join(map(words.__getitem__, units))
        except KeyError:  # forgotten meanwhile
            found = b"".join(words[unit] if unit in words else self._word_steps(unit) for unit in units)
        # The model puts a space before the text: it counts with the first character.
        first = int.from_bytes(found[:1], signed=True) + int.from_bytes(found[1:2], signed=True)
        return first.to_bytes(1, signed=True) + found[2:]

    @staticmethod
    def _marked(text: str) -> str:
        return MARK + text.replace(" ", MARK)


@cache
def shared(path: str) -> PrefixCounts:
    """One table of words for all tasks that a Python worker runs, so that words stay known from task to task."""
    return PrefixCounts(path)


def counts_at(steps: bytes) -> np.ndarray:
    """Tokens in each prefix of a text with these steps, from the empty one to the whole."""
    counts = np.zeros(len(steps) + 1, np.int64)
    np.cumsum(np.frombuffer(steps, np.int8), out=counts[1:])
    return counts


def fitting_prefix(prefix_steps: Column, budget: int) -> Column:
    """The characters in the longest prefix of at most ``budget`` tokens, from a text's stored steps; null for null."""
    @F.pandas_udf(LongType())
    def longest(column: pd.Series) -> pd.Series:
        return pd.Series([None if s is None else np.flatnonzero(counts_at(s) <= budget)[-1] for s in column], dtype="Int64")

    return longest(prefix_steps)


def truncated(text: Column, prefix_steps: Column, budget: int) -> Column:
    """The longest prefix of the text with at most ``budget`` tokens, without encoding it again."""
    return F.substring(text, F.lit(1), fitting_prefix(prefix_steps, budget).cast("int"))


def token_counts(docs: DataFrame, model: str, limit: int = LIMIT, id_col: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Per row of ``docs``: id, n_bytes, n_tokens, over_limit and prefix_steps.

    The last holds the text's table of prefix counts, a byte per character, for ``fitting_prefix`` and ``truncated``.
    Null counts as the empty text, which has no tokens.
    """
    fields = [(id_col, pa.int64(), "long"), ("n_bytes", pa.int64(), "long"), ("n_tokens", pa.int64(), "long"),
              ("over_limit", pa.bool_(), "boolean"), ("prefix_steps", pa.binary(), "binary")]
    schema = pa.schema([(name, kind) for name, kind, _ in fields])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), schema.types)], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared(model)
        for batch in batches:
            rows, held = [], 0
            for key, text in zip(batch.column(0).to_pylist(), texts_of(batch, 1)):
                steps = counts.steps(text.decode())
                tokens = int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))
                rows.append((key, len(text), tokens, tokens > limit, steps))
                held += len(steps)
                if held >= HELD_BYTES:
                    yield as_batch(rows)
                    rows, held = [], 0
            if rows:
                yield as_batch(rows)

    slim = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text))
    return slim.mapInArrow(count, ", ".join(f"`{name}` {kind}" for name, _, kind in fields))
