"""Token ids of whole texts, as little-endian unsigned 32-bit integers.

The tokenizer never looks across white space, so a text's ids are those of its words in turn. Words
recur, and their ids are kept, which makes long runs of text several times cheaper.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from struct import pack

import numpy as np
from tokenizers import Tokenizer

# Python splits at these, the tokenizer doesn't.
ODD_SPACES = re.compile("[\x1c-\x1f]")
# Letters whose small form is more than one character or depends on their neighbours.
ODD_CAPITALS = re.compile("[İΣ]")
MARKS = ".,;:!?"
KEPT_WORDS = 150_000

# Byte-level models name every byte by a visible character: its own, or the next free one from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {b: b if b in VISIBLE else 256 + sum(c not in VISIBLE for c in range(b)) for b in range(256)}


class WordIds(dict):
    """The ids of words seen lately, as bytes. When it holds ``KEPT_WORDS``, they move to ``earlier`` and
    come back as they recur, so rare words are forgotten and memory is bounded."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word) or self._ids(word)
        if len(self) >= KEPT_WORDS:
            self.earlier = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _ids(self, word: str) -> bytes:
        # Marks at a word's end are tokens of their own, so the word shares its stem's ids.
        stem = word.rstrip(MARKS)
        if stem != word and (stem[-1:].isalpha() or stem[-1:].isdecimal()):
            return self[stem] + self[word[len(stem) :]]
        if word.isalpha() and not ODD_CAPITALS.search(word):
            small = unicodedata.normalize("NFC", word).lower()
            return self[small] if small != word else self._one_run(word)
        return whole_ids(self.tokenizer, word)

    def _one_run(self, word: str) -> bytes:
        name = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_NAMES)
        return pack(f"<{len(found := self.model.tokenize(name))}I", *[t.id for t in found])


def whole_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class TextTokenizer:
    """``encode`` gives the ids of ``Tokenizer.encode`` without special tokens, for a lower-casing
    byte-level tokenizer that splits at white space, letters, digits and marks."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.words = WordIds(self.tokenizer)

    def encode(self, text: str) -> bytes:
        if ODD_SPACES.search(text):
            return whole_ids(self.tokenizer, text)
        return b"".join(map(self.words.__getitem__, text.split()))


@functools.cache
def text_tokenizer(path: str) -> TextTokenizer:
    """This process's tokenizer for the file ``path``."""
    return TextTokenizer(path)
