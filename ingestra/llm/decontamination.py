"""Benchmark decontamination: training texts that contain test items, found by BM25.

The test items are the index and the training texts are the queries.  Every text
is cut into overlapping passages long enough to hold any item whole.  An item's
BM25 score for a passage is taken relative to the score of the item itself, so
one threshold suits short and long items.  As in block-max WAND, postings carry
the largest impact of each block of items, and an item is scored only when its
block's largest impacts reach the threshold together; a passage's blocks are
tested at once, so no cursors move and nothing above the threshold is missed.
An item found this way counts as leaked when the word sequences of both its
question and its answer are in the passage.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"\w+")
_BLOCK = 8
_K1, _B = 1.2, 0.75
# How much of the overlap that is asked of a whole item its question and its answer need each: one changed
# word breaks five sequences, which is much of a short part.
_PART_SHARE = 0.6
LEAKS = "array<struct<item_id:string,score:double,question_overlap:double,answer_overlap:double>>"


def terms(text: str | None) -> list[str]:
    """The lower-case words of a text, without punctuation."""
    return _WORD.findall((text or "").lower())


def _shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[i:] for i in range(min(size, len(words)))))) if words else set()


class ItemIndex:
    """An inverted index over test items, with the largest impact of each block of postings."""

    def __init__(self, items: list[tuple[str, str, str]], threshold: float, overlap: float, shingle_words: int):
        self._threshold, self._overlap, self._size = threshold, overlap, shingle_words
        parts = [(item_id, [terms(question), terms(answer)]) for item_id, question, answer in items]
        # Items of like length have like impacts, so sorting makes the blocks' maxima tight.
        parts = sorted((x for x in parts if any(x[1])), key=lambda x: sum(map(len, x[1])))
        self._ids = [item_id for item_id, _ in parts]
        self._parts = [[_shingles(part, shingle_words) for part in (*both, both[0] + both[1])] for _, both in parts]
        bags = [Counter(question + answer) for _, (question, answer) in parts]
        lengths = [sum(bag.values()) for bag in bags]
        self.passage_words = 2 * max(lengths, default=1)
        average = sum(lengths) / max(1, len(lengths))
        known = Counter(term for bag in bags for term in bag)
        rarity = {term: math.log(1 + (len(bags) - n + 0.5) / (n + 0.5)) for term, n in known.items()}
        self._terms = {term: i for i, term in enumerate(known)}
        self._impacts: list[dict[int, float]] = []
        self._block_max = np.zeros((len(known), len(bags) // _BLOCK + 1), np.float32)
        for item, (bag, length) in enumerate(zip(bags, lengths)):
            impacts = {self._terms[term]: rarity[term] * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * length / average))
                       for term, n in bag.items()}
            whole = sum(impacts.values())
            self._impacts.append({term: impact / whole for term, impact in impacts.items()})
            for term, impact in self._impacts[-1].items():
                self._block_max[term, item // _BLOCK] = max(self._block_max[term, item // _BLOCK], impact)

    def retrieve(self, query: set[int]) -> list[tuple[int, float]]:
        """Every item whose relative score for the query's terms reaches the threshold."""
        bounds = self._block_max[list(query)].sum(axis=0)
        found = []
        for block in np.flatnonzero(bounds >= self._threshold - 1e-4).tolist():
            for item in range(block * _BLOCK, min((block + 1) * _BLOCK, len(self._ids))):
                impacts = self._impacts[item]
                score = sum(impacts[term] for term in impacts.keys() & query)
                if score >= self._threshold - 1e-9:
                    found.append((item, score))
        return found

    def leaks(self, text: str | None) -> list[dict]:
        """The leaked items of a whole text, each once with its best passage's figures."""
        words = terms(text)
        if not words or not self._ids:
            return []
        size, step = self.passage_words, self.passage_words // 2
        known = list(map(self._terms.get, words))
        best: dict[int, dict] = {}
        for start in range(0, max(1, len(words) - step), step):
            inside, passage = None, words[start:start + size]
            for item, score in self.retrieve(set(known[start:start + size]) - {None}):
                inside = inside or {n: _shingles(passage, n) for n in range(1, self._size + 1)}
                hits = [len(part & inside[len(next(iter(part)))]) if part else 0 for part in self._parts[item]]
                sizes = list(map(len, self._parts[item]))
                shares = [hit / size if size else 1.0 for hit, size in zip(hits, sizes)]
                # Question and answer may stand apart, so the sequences across their border don't have to be there.
                whole = max(shares[2], (hits[0] + hits[1]) / (sizes[0] + sizes[1]))
                if whole >= self._overlap and min(shares[:2]) >= _PART_SHARE * self._overlap and score > best.get(item, {"score": -1})["score"]:
                    best[item] = {"item_id": self._ids[item], "score": score,
                                  "question_overlap": shares[0], "answer_overlap": shares[1]}
        return [best[item] for item in sorted(best)]


def leaked_items(text: Column, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8,
                 shingle_words: int = 5, index_items: int = 1_000) -> Column:
    """The test items that each whole text of a column contains, as an array of structs.

    ``items`` has ``item_id``, ``question`` and ``answer``.  An item is leaked when
    its relative BM25 score reaches ``threshold`` and at least ``overlap`` of its
    five-word sequences, and six tenths of that share of its question's and of its answer's, are in one passage.
    The driver reads the items in blocks of ``index_items``, and one index of that
    bounded size at a time goes to the executors.  Items without words are never
    leaked, and null or empty texts leak nothing; an empty part of an item needs
    no proof.
    """
    context = items.sparkSession.sparkContext
    rows = ((str(r.item_id), r.question, r.answer) for r in items.select("item_id", "question", "answer").toLocalIterator())
    found = [F.array().cast(LEAKS)]
    while block := list(islice(rows, index_items)):
        found.append(_search(context.broadcast(ItemIndex(block, threshold, overlap, shingle_words)))(text))
    return F.concat(*found) if len(found) > 2 else found[-1]


def _search(shipped):
    @F.arrow_udf(LEAKS)
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.string()), *((n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap"))]))
        return pa.array([shipped.value.leaks(t.as_py()) for t in texts], kind)

    return search
