"""Token ids of whole texts, encoded once per distinct word.

The tokenizer drops white space and never joins across it, so the ids of a text are those
of its blank-separated words in order. Each worker remembers the words it has met.
"""

from __future__ import annotations

import os
from functools import lru_cache
from struct import pack

from tokenizers import Tokenizer

#: Words that a worker remembers; when there are more, it starts afresh.
REMEMBERED_WORDS = 800_000
#: Longer runs without a blank are encoded each time.
REMEMBERED_LENGTH = 48


def default_tokenizer() -> str:
    """The word tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else the next free one from 256."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in printed)
    return {b: chr(b) for b in printed} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordIds(dict):
    """The ids of a word (UTF-8 bytes) as packed little-endian 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._split = self._tokenizer.model.tokenize
        self._letters = _byte_letters()

    def _encode(self, word: bytes) -> bytes:
        text = word.decode()
        # A point stands alone after a letter, but joins a mark, such as the one that lower-casing gives a dotted capital I.
        if text[-1] in ",." and text[:-1].lower()[-1:].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        lower = text.lower()
        if lower != text and lower.isascii():
            return self[lower.encode()] if "<" not in text else self._whole(text)
        if lower.isalpha() and (lower.isascii() or max(lower) < "\u0250"):
            # One run of composed letters: normalising and splitting would leave it as it is.
            if not lower.isascii():
                lower = lower.encode().decode("latin-1").translate(self._letters)
            ids = [x.id for x in self._split(lower)]
        else:
            return self._whole(text)
        return pack(f"<{len(ids)}I", *ids)

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def text(self, text: str | None) -> bytes:
        """The packed ids of a whole text; a null text has none."""
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """This process's encoder for the tokenizer file at ``path``."""
    return WordIds(path)
