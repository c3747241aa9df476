"""The normaliser of a SentencePiece model, as a transducer from raw to normalised characters.

A model stores its normalisation rules as one block: the size of an automaton in bytes, the
automaton (a double array of 32-bit units over UTF-8 bytes), and the replacements, each ended by a
zero byte. The rules are read out of the automaton once. At each place of a text, the longest
rule that fits is applied; characters without a rule stay as they are.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import regex

#: A unit holds the byte that leads to it, or its top bit and the place of a replacement.
_LABEL, _PLACE = 0x800000FF, 0x7FFFFFFF


def read_rules(block: bytes) -> dict[str, str]:
    """The replacement of each character sequence that has one."""
    size = int.from_bytes(block[:4], "little")
    units, texts = np.frombuffer(block, "<u4", size // 4, 4), block[4 + size :]
    letters = np.arange(1, 256)

    def follow(at: int) -> int:
        unit = int(units[at])
        return at ^ (unit >> 10 << (8 if unit >> 9 & 1 else 0))

    # Sequences share their ends, so each state is looked at once.
    @lru_cache(maxsize=None)
    def endings(state: int) -> list[tuple[bytes, int]]:
        found = []
        reached = (state ^ letters)[(state ^ letters) < units.size]
        for at in reached[units[reached] & _LABEL == reached ^ state].tolist():
            letter, to = bytes([at ^ state]), follow(at)
            if units[at] >> 8 & 1:
                found.append((letter, int(units[to]) & _PLACE))
            found += [(letter + rest, place) for rest, place in endings(to)]
        return found

    return {key.decode(): texts[place : texts.index(b"\0", place)].decode() for key, place in endings(follow(0))}


class Normaliser:
    """Applies a model's rules, and leaves one blank of several and none at the ends if ``trim`` is set."""

    def __init__(self, block: bytes, trim: bool):
        self._rules, self._trim = read_rules(block) if block else {}, trim
        self._single = str.maketrans({k: v for k, v in self._rules.items() if len(k) == 1})
        self._longest = max(map(len, self._rules), default=0)
        # Longer sequences can only stand where one of the characters that continue them does.
        later = "".join(regex.escape(c, special_only=False) for c in sorted({c for k in self._rules for c in k[1:]}))
        self._runs = regex.compile(f"(?s)(.[{later}]+)") if later else None

    def _replaced(self, run: str) -> str:
        parts, at = [], 0
        while at < len(run):
            fits = (run[at : at + n] for n in range(min(self._longest, len(run) - at), 0, -1))
            found = next((part for part in fits if part in self._rules), None)
            parts.append(run[at] if found is None else self._rules[found])
            at += len(found or " ")
        return "".join(parts)

    def __call__(self, text: str) -> str:
        if self._runs:
            parts = self._runs.split(text)
            parts[::2] = [part.translate(self._single) for part in parts[::2]]
            parts[1::2] = map(self._replaced, parts[1::2])
            text = "".join(parts)
        elif self._single:
            text = text.translate(self._single)
        return regex.sub("  +", " ", text).strip(" ") if self._trim else text
