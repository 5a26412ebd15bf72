"""Splitting text for byte-level byte-pair encoding.

Byte-level vocabularies encode each match of :data:`SPLIT` on its own.  Running
that pattern over every text is slow, and most texts repeat the same words, so
texts are first cut at single spaces into chunks whose matches do not depend on
their neighbours; callers remember the answer for a chunk.
"""

from __future__ import annotations

import re

import regex

# The published split pattern of the 50k byte-level vocabularies.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space with white space on both sides (or at the end of the text) belongs to a longer
# white-space match, so a cut there would change the matches.
_INSIDE_RUN = re.compile(r" (?=\s|\Z)(?<=\s.)")


def chunks(text: str) -> list[str]:
    """Cut ``text`` into pieces whose SPLIT matches together are those of the text."""
    if not text:
        return []
    if _INSIDE_RUN.search(text):
        return SPLIT.findall(text)
    first, *rest = text.split(" ")
    parts = [" " + part for part in rest]
    return [first, *parts] if first else parts


def is_word(chunk: str) -> bool:
    """Whether a chunk is letters after at most one space, which is a single match of SPLIT."""
    return chunk.isalpha() or (chunk[:1] == " " and chunk[1:].isalpha())


class Remembered(dict):
    """A bounded memory of ``answer(key)``; emptied when full, so its size never follows the data."""

    def __init__(self, answer, limit: int = 400_000, longest: int = 64):
        super().__init__()
        self._answer, self._limit, self._longest = answer, limit, longest

    def __missing__(self, key):
        value = self._answer(key)
        if len(key) <= self._longest:
            if len(self) >= self._limit:
                self.clear()
            self[key] = value
        return value
