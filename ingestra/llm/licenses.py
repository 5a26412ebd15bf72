"""License scans by conditional compression.

A compressor that already knows a licence's wording needs few bytes for a text
that repeats it.  Every block of lines that might state a licence is compressed
alone and with each known wording as a raw dictionary; the bytes saved rank the
wordings.  Compression forgives small changes that can alter a licence, so a
winner only counts once a word-by-word comparison finds hardly any difference, and
none in the phrases that tell the licence from its relatives.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from ingestra.llm.license_texts import WORDINGS

# Words that every known wording has in at least one of its lines.
_CUE = re.compile(r"licen[cs]e|copyright|permission|redistribut|warrant", re.IGNORECASE)
_GAP_LINES = 6
# Lines without a cue word that a wording may have before its first and after its last one.
_MARGIN = 4
_WORD = re.compile(r"\w+")
LICENSES = "array<struct<license:string,saved_bytes:int,differences:array<string>>>"


def candidate_blocks(text: str | None) -> list[str]:
    """Runs of lines from one with a cue word to another, with at most a few lines between cues.

    Each comes by itself and with some lines around it, since a wording can begin or
    end in lines that have no cue.
    """
    if not text or not _CUE.search(text):
        return []
    lines = text.split("\n")
    cues = [i for i, line in enumerate(lines) if _CUE.search(line)]
    blocks, first = [], cues[0]
    for last, after in zip(cues, [*cues[1:], None]):
        if after is None or after - last > _GAP_LINES:
            blocks.append("\n".join(lines[first:last + 1]))
            if len(lines) > last + 1 - first:
                blocks.append("\n".join(lines[max(0, first - _MARGIN):last + 1 + _MARGIN]))
            first = after
    return blocks


def _plain(text: str) -> bytes:
    """Words alone, so that line breaks, letter case and decoration do not cost bytes."""
    return " ".join(_WORD.findall(text.lower())).encode()


class Wording:
    """One wording of a licence, as words and as a compression dictionary."""

    def __init__(self, license_id: str, text: str):
        self.license_id = license_id
        plain = _plain(text)
        self.words = plain.decode().split()
        # Word ranges of the phrases in brackets.
        ends = [len(_WORD.findall(part)) for part in re.split(r"[\[\]]", text)]
        ends = [sum(ends[:i + 1]) for i in range(len(ends))]
        self.exact = list(zip(ends[::2], ends[1::2]))
        known = zstandard.ZstdCompressionDict(plain, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
        self.full_saving = max(1, self.saving(plain, compressed_size(plain)))

    def saving(self, block: bytes, alone: int) -> int:
        """Bytes that knowing the wording saves on a block that takes ``alone`` bytes by itself."""
        return alone - len(self._compressor.compress(block))

    def differences(self, words: list[str]) -> list[str] | None:
        """Words missing from (``-``) or added to (``+``) the wording where the block comes closest to it.

        None when a phrase that must be exact differs.
        """
        blocks = [b for b in SequenceMatcher(None, self.words, words, autojunk=False).get_matching_blocks() if b.size]
        if not blocks or not all(any(b.a <= low and high <= b.a + b.size for b in blocks) for low, high in self.exact):
            return None
        found, at, own = [], blocks[0].b, 0
        for block in blocks:
            found += [f"-{word}" for word in self.words[own:block.a]] + [f"+{word}" for word in words[at:block.b]]
            own, at = block.a + block.size, block.b + block.size
        return found + [f"-{word}" for word in self.words[own:]]


def compressed_size(block: bytes) -> int:
    """The size of a block compressed without a dictionary."""
    return len(zstandard.ZstdCompressor(level=3).compress(block))


@lru_cache(maxsize=1)
def wordings() -> tuple[Wording, ...]:
    """All known wordings, prepared once per process."""
    return tuple(Wording(license_id, text) for license_id, texts in WORDINGS.items() for text in texts)


def find_licenses(text: str | None, least_saving: float = 0.5, tolerance: float = 0.05) -> list[dict]:
    """The licences that a whole text states, each with its best wording's saving and differences."""
    best: dict[str, dict] = {}
    for block in candidate_blocks(text):
        plain = _plain(block)
        alone, words = compressed_size(plain), plain.decode().split()
        ranked = sorted(((w.saving(plain, alone), w) for w in wordings()), key=lambda x: -x[0] / x[1].full_saving)
        for saved, wording in ranked:
            if saved < least_saving * wording.full_saving:
                break
            differences = wording.differences(words)
            if (differences is not None and len(differences) <= tolerance * len(wording.words)
                    and saved > best.get(wording.license_id, {"saved_bytes": -1})["saved_bytes"]):
                best[wording.license_id] = {"license": wording.license_id, "saved_bytes": saved, "differences": differences}
    return [best[name] for name in sorted(best)]


def stated_licenses(text: Column) -> Column:
    """The licences stated in each whole text of a column, as an array of structs.

    A wording counts when it saves at least half of what it saves on itself and at
    most one word in twenty differs, none of them in a phrase that tells the licence
    from its relatives.  Null and empty texts state none.
    """
    @F.arrow_udf(LICENSES)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("license", pa.string()), ("saved_bytes", pa.int32()), ("differences", pa.list_(pa.string()))]))
        return pa.array([find_licenses(t.as_py()) for t in texts], kind)

    return scan(text)
