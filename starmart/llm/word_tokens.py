"""Token ids of whole texts, each distinct word tokenised once for each worker.

The vocabulary drops white space and never joins characters across it, so the ids
of a text are the ids of its words in a row.
"""

from __future__ import annotations

import os
import re

import numpy as np

#: Words a worker remembers; beyond it the memory is emptied between two batches.
REMEMBERED_WORDS = 600_000


#: A full stop or comma that ends a word; it is a token of its own wherever it stands after a letter.
_STOP = re.compile(rb"[.,](?<=[a-z].)(?=[ \n])")
#: How the vocabulary writes the 256 bytes: printable ones as they are, the rest from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_LETTERS = {b: 0x100 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordTokens(dict):
    """Maps a word, as UTF-8 bytes, to its number; ``ids`` holds the ids of all numbered words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self._encode("\x01")
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 1
        self.start, self.length = np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int64)
        self.length[0], self.known = 1, 1  # number 0 is the end of a text, id 0

    def __missing__(self, word: bytes) -> int:
        number = self[word] = self.known + len(self.new)
        self.new.append(word)
        return number

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of(self, words: list[str]) -> list[list[int]]:
        """The ids of each word, many words in one text, told apart by a mark that stands alone."""
        ids, parts = self._encode(" \x01 ".join(words)), [[]]
        for token in ids:
            if token == self.mark[0]:
                parts.append([])
            else:
                parts[-1].append(token)
        if len(self.mark) == 1 and len(parts) == len(words):
            return parts
        return [self._encode(w) for w in words]  # a word holds the mark itself

    def _learn(self) -> None:
        """Tokenise the new words.

        A word of Latin letters is one unit to the vocabulary's merges and skips
        the splitting that other words need.
        """
        tokenize, parts, rest = self.tokenizer.model.tokenize, [], []
        for k, raw in enumerate(self.new):
            word = raw.decode("utf-8", "replace").lower()
            if word.isalpha() and max(word) < "\u0250":
                letters = word if word.isascii() else word.encode().decode("latin-1").translate(_LETTERS)
                parts.append([token.id for token in tokenize(letters)])
            else:
                parts.append([])
                rest.append(k)
        for k in range(0, len(rest), 4096):
            some = rest[k : k + 4096]
            for at, ids in zip(some, self._ids_of([self.new[j].decode("utf-8", "replace") for j in some]), strict=True):
                parts[at] = ids
        lengths = np.array(list(map(len, parts)), np.int64)
        flat = np.array([token for ids in parts for token in ids], np.uint32)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.known + len(parts) > len(self.start):
            self.start, self.length = (np.concatenate([x, np.zeros_like(x)]) for x in (self.start, self.length))
        self.ids[self.used : self.used + len(flat)] = flat
        new = slice(self.known, self.known + len(parts))
        self.length[new], self.start[new] = lengths, self.used + np.cumsum(lengths) - lengths
        self.used, self.known = self.used + len(flat), self.known + len(parts)
        self.new = []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text ended by id 0, and where each text ends."""
        if self.known > REMEMBERED_WORDS:
            self.forget()
        numbers: list[int] = []
        word_ends = np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            numbers.extend(map(self.__getitem__, _STOP.sub(rb" \g<0>", text.encode("utf-8", "replace").lower()).split()))
            numbers.append(0)
            word_ends[k] = len(numbers)
        self._learn()
        number = np.array(numbers, np.int64)
        lengths = self.length[number]
        ends = np.cumsum(lengths)
        at = np.repeat(self.start[number] - (ends - lengths), lengths)
        at += np.arange(len(at))
        return self.ids[at], ends[word_ends - 1]
