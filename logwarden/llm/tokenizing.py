"""Tokenizing texts piecewise: each distinct white-space-delimited word is encoded once.

Tokenizers that drop white space give a text the ids of its words, one after the
other. :class:`WordEncoder` checks that property of the loaded tokenizer and then
encodes only words it has not met, which is several times faster than encoding
running text. Tokenizers without the property encode whole texts.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np

#: Words that one Python worker remembers in each of two generations, about 60 MB in all.
REMEMBERED_WORDS = 250_000
#: Separators for ``str.split`` that tokenizers see as ordinary characters.
NOT_WHITE_SPACE = "[\x1c-\x1f]"
#: Latin words, perhaps followed by a comma or full stop, whose case folds the same way everywhere.
_PLAIN_WORD = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f]+)([,.]*)")
_WORD_END = "</w>"


class WordEncoder:
    """Token ids of texts for one tokenizer file, with a bounded table of known words.

    ``measure`` turns the ids of a word into what the caller keeps of it, for example
    ``len`` for counting or bytes for joining. The measure of joined id lists must be
    the sum of their measures. ``by_word`` tells whether the tokenizer encodes words apart.

    If the tokenizer folds case, parts letters from punctuation and marks the last token
    of a word, new plain words are encoded many at a time as one text. Words used lately
    are remembered; when the newer generation of the table is full, the older one goes.
    """

    def __init__(self, tokenizer_file: str, measure):
        # Spark already runs a task on every core; threads of the library would only compete
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._measure = measure
        self._known: dict[str, object] = {}
        self._older: dict[str, object] = {}
        self._marks = lru_cache(maxsize=1000)(lambda marks: measure(self._ids([marks])[0]))
        self.by_word = self._joins("ab  cd\n,e", ["ab", "cd", ",e"])
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(_WORD_END)]] = True
        parted = self._joins("Ab,", ["ab", ","]) and self._joins("\u00c0b..", ["\u00e0b", ".."])
        self._by_letters = self.by_word and parted and self._ends_word.any()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joins(self, text: str, parts: list[str]) -> bool:
        return self._ids([text])[0] == [i for ids in self._ids(parts) for i in ids]

    def _encode_letters(self, words: list[str]) -> dict[str, object]:
        """Measures of words that hold only letters, encoded as one text."""
        ids = self._ids([" ".join(words)])[0]
        ends = (np.flatnonzero(self._ends_word[ids]) + 1).tolist()
        return {w: self._measure(ids[a:b]) for w, a, b in zip(words, [0, *ends], ends, strict=False)}

    def learn(self, words: set[str]) -> dict[str, object]:
        """Measures of words that are not in the newer generation."""
        learned = {w: self._older[w] for w in words if w in self._older}
        new = [w for w in words if w not in learned]
        plain = {w: m for w in new if (m := _PLAIN_WORD.fullmatch(w))} if self._by_letters else {}
        others = [w for w in new if w not in plain]
        learned.update(zip(others, map(self._measure, self._ids(others))))
        if plain:
            letters = self._encode_letters(list({m[1].lower() for m in plain.values()}))
            learned.update({w: letters[m[1].lower()] + self._marks(m[2]) for w, m in plain.items()})
        return learned

    def whole(self, text: str) -> object:
        """The measure of ``text``, encoded as it stands."""
        return self._measure(self._ids([text])[0])

    def recall(self, words: list[str]) -> list:
        """The measure of each of ``words``, which are distinct."""
        found = list(map(self._known.get, words))
        learned = self.learn({w for w, m in zip(words, found) if m is None})
        if len(self._known) + len(learned) > REMEMBERED_WORDS:
            self._known, self._older = {}, self._known
        self._known.update(learned)
        return [learned[w] if m is None else m for w, m in zip(words, found)]


def ids_as_bytes(ids: list[int]) -> bytes:
    """Ids as consecutive little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)
