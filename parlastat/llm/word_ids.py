"""Token ids of whole texts, with each distinct word encoded once.

A tokenizer that drops white space and never joins words gives a text the ids of its
words, one after another. Encoding the words that are new and looking up the rest is
several times as fast as encoding whole texts.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words remembered at once; forgetting them bounds memory and changes no result.
REMEMBERED = 1_000_000
#: Texts worth encoding at once: a word is looked up once for all of them.
TEXTS = 1024
#: Longer words are not remembered, so that the memory for the others stays small.
LONGEST = 64
#: Texts with all kinds of white space and joints, to see whether a tokenizer works word by word.
PROBES = ("a b", "the cat's  tail\tis\n long", " 1 2 3 ", "x , y . z", "é\vè\fê\r\nñ ʼn", "don 't ca n't")

#: Words of Western European letters, perhaps with punctuation after them, are as the tokenizer's model wants them
#: once they are lower-cased and their bytes written as characters. Going to the model directly halves the time.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]{0,3})")
PLAIN_PROBES = ("The", "ÉTÉ,", "straße.", "Ñandú", "unbelievably", "ÿ", "don", "so!!", "a-", "x&&&", "No:$",
                "b_", "c<|", "d)].")


class Remembered(dict):
    """The results of a function by argument, computed when first asked for; long unused ones are forgotten."""

    def __init__(self, compute: Callable, most: int):
        super().__init__()
        self.compute, self.half, self.older = compute, most // 2, {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.compute(key)
        if len(key) <= LONGEST:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found


def _byte_characters() -> dict[int, str]:
    """The characters by which byte-level vocabularies write the bytes of the letters from À to ÿ.

    Visible Latin-1 characters stand for themselves, the others for those from code point 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    names = {byte: chr(byte) for byte in shown}
    names |= {byte: chr(256 + n) for n, byte in enumerate(b for b in range(256) if b not in shown)}
    return {code: "".join(names[b] for b in chr(code).encode()) for code in range(0xC0, 0x100)}


@cache
def shared(path: str) -> WordIds:
    """One encoder for all tasks that a Python worker runs, so that words stay known from task to task."""
    return WordIds(path)


class WordIds:
    """Encodes texts to little-endian unsigned 32-bit token ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.characters = self.tokenizer.model, _byte_characters()
        self.words = Remembered(self._word, REMEMBERED)
        self.marks = Remembered(self._whole, REMEMBERED)
        self.plain = True
        self.plain = all(self._word(word) == self._whole(word) for word in PLAIN_PROBES)
        self.by_word = all(b"".join(map(self._word, text.split())) == self._whole(text) for text in PROBES)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text, without special tokens of the tokenizer's own; null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self.by_word:
            return [self._whole(text.as_py()) for text in texts]
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids = pa.array(map(self.words.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), pa.large_binary())
        # The ids of all words stand one after another; a text's begin where those of its first word do.
        joined = pa.concat_arrays([ids.take(words.indices), pa.array([b""], pa.large_binary())])
        _, borders, data = joined.buffers()
        first = split.offsets.to_numpy() - split.offsets[0].as_py()
        borders = np.frombuffer(borders, np.int64)[first]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(borders), data]).to_pylist()

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        parts = PLAIN.fullmatch(word) if self.plain else None
        if not parts:
            return self._whole(word)
        letters, mark = parts.groups()
        letters = letters.lower()
        if not letters.isascii():
            letters = letters.translate(self.characters)
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes() + self.marks[mark]
