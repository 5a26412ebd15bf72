"""Token counts by byte-pair merging with a heap and a linked list.

A count needs no token ids: a word starts as one symbol per byte, every merge
joins two neighbours, so the count is the initial symbols minus the merges.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ingestra.llm.pretokens import SPLIT, Remembered, chunks, is_word


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class MergeCounter:
    """Counts the tokens of texts under the merges of a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        self._byte_ids = [vocab[s] for _, s in sorted(byte_symbols().items())]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        self._size = max(vocab.values()) + 1
        self._ranks = {vocab[left] * self._size + vocab[right]: rank for rank, (left, right) in enumerate(pairs)}
        self._joined = [vocab[left + right] for left, right in pairs]
        added = spec.get("added_tokens") or []
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that strip or need word borders are not supported")
        # The library takes an added token's string inside a text as that one token.
        self._added = [t["content"] for t in added]
        self._words = Remembered(self._count_word)
        self._chunks = Remembered(self._count_chunk)

    def count(self, text: str | None) -> int:
        """Tokens of a text; null counts as empty."""
        parts, specials = [text or ""], 0
        for token in self._added:
            cut = [piece for part in parts for piece in part.split(token)]
            specials += len(cut) - len(parts)
            parts = cut
        return specials + sum(sum(map(self._chunks.__getitem__, chunks(part))) for part in parts)

    def _count_chunk(self, chunk: str) -> int:
        return self._count_word(chunk) if is_word(chunk) else sum(map(self._words.__getitem__, SPLIT.findall(chunk)))

    def _count_word(self, word: str) -> int:
        """Merge the lowest-ranked neighbours until none is left; ties go to the leftmost pair."""
        symbols = list(map(self._byte_ids.__getitem__, word.encode()))
        n, size, rank_of, joined = len(symbols), self._size, self._ranks.get, self._joined
        # ranks[i] is the rank of symbol i with its right neighbour; a heap entry is stale once it differs.
        ranks = [rank_of(a * size + b, -1) for a, b in zip(symbols, symbols[1:])]
        heap = [rank * n + i for i, rank in enumerate(ranks) if rank >= 0]
        if not heap:
            return n
        heapq.heapify(heap)
        ranks.append(-1)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merged = 0
        while heap:
            rank, i = divmod(heapq.heappop(heap), n)
            if ranks[i] != rank:
                continue
            merged += 1
            j = after[i]
            symbols[i], ranks[j] = joined[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                ranks[i] = found = rank_of(symbols[i] * size + symbols[k], -1)
                if found >= 0:
                    heapq.heappush(heap, found * n + i)
            else:
                ranks[i] = -1
            if (h := before[i]) >= 0:
                ranks[h] = found = rank_of(symbols[h] * size + symbols[i], -1)
                if found >= 0:
                    heapq.heappush(heap, found * n + h)
        return n - merged


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> MergeCounter:
    return MergeCounter(tokenizer_json)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of a text column under a byte-level ``tokenizers`` file, as BIGINT.

    Whole texts are counted, without begin or end tokens.  Null and empty texts
    have none.  The file is read by the driver and shipped to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shipped = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(shipped.value)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return count(text)
