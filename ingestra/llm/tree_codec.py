"""Byte-level byte-pair encoding and decoding as a tree reduction.

Encodings form a monoid: the encoding of ``x + y`` follows from those of ``x``
and ``y`` by re-encoding only around the seam.  A word is encoded by halves;
two neighbours are joined by re-encoding a window around their border, grown
until the tokens outside it are provably unaffected.  The proof is pairwise: a
token sequence is the encoding of its bytes exactly when every two neighbours
are the encoding of their joint bytes, so only the two pairs at the window's
edges need a look.  Decoding is a plain homomorphism: bytes are concatenated.
"""

from __future__ import annotations

import array
import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ingestra.llm.pretokens import SPLIT, Remembered, chunks, is_word

LEAF_BYTES = 16
_BYTES = [bytes([b]) for b in range(256)]


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in rank_file.splitlines() if line)}


class LeafMerger:
    """Merges many short byte strings at once.

    Strings of one length form a matrix with a string in each row.  Every step
    joins the lowest-ranked neighbours of each row, leftmost first, so all rows
    get one token shorter and the matrix stays whole; rows without a pair left
    are done.
    """

    _NO_RANK = np.iinfo(np.int32).max

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {ranks[token[:i]] << 32 | ranks[token[i:]]: rank
                 for token, rank in ranks.items() for i in range(1, len(token))
                 if token[:i] in ranks and token[i:] in ranks}
        keys = sorted(pairs)
        # The last key is above all others, so every search ends inside the array.
        self._pairs = np.array([*keys, np.iinfo(np.int64).max], np.int64)
        self._joined = np.array([*map(pairs.__getitem__, keys), self._NO_RANK], np.int32)
        self._ids = np.array([ranks[byte] for byte in _BYTES], np.int32)
        self._byte_pairs = self._rank(self._ids[:, None], self._ids[None, :])
        self._edge = max(ranks.values()) + 1

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[found] == pairs, self._joined[found], self._NO_RANK)

    def merge(self, strings: bytes, count: int) -> list[bytes]:
        """The ids, as 32-bit integers, of ``count`` byte strings of one length, given end to end."""
        data = np.frombuffer(strings, np.uint8).reshape(count, -1)
        # An id that joins with nothing stands at both ends; ranks[:, i] is that of tokens i and i + 1.
        tokens = np.pad(self._ids[data], ((0, 0), (1, 1)), constant_values=self._edge)
        ranks = np.pad(self._byte_pairs[data[:, :-1], data[:, 1:]], ((0, 0), (1, 1)), constant_values=self._NO_RANK)
        rows, merged = np.arange(count), [b""] * count
        while len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            done = lowest == self._NO_RANK
            if done.any():
                ids, width = tokens[done, 1:-1].tobytes(), 4 * (tokens.shape[1] - 2)
                for i, row in enumerate(rows[done].tolist()):
                    merged[row] = ids[i * width:(i + 1) * width]
                tokens, ranks, rows, at, lowest = (x[~done] for x in (tokens, ranks, rows, at, lowest))
            every = np.arange(len(rows))
            stays = np.ones(tokens.shape, bool)
            stays[every, at + 1] = False
            tokens[every, at] = lowest
            tokens = tokens[stays].reshape(len(rows), tokens.shape[1] - 1)
            ranks = ranks[stays[:, :-1]].reshape(len(rows), ranks.shape[1] - 1)
            ranks[every, at] = self._rank(lowest, tokens[every, at + 1])
            ranks[every, at - 1] = self._rank(tokens[every, at - 1], lowest)
        return merged


class TreeEncoder:
    """Encodes texts under a rank file; ``leaf`` is the longest byte string merged directly.

    Answers are remembered for as many characters as ``memory`` says, and texts
    are taken in groups of about ``group`` characters, so that the words a group
    brings for the first time are merged together.
    """

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF_BYTES, memory: int = 2_000_000,
                 group: int = 1_000_000):
        self._ranks, self._leaf, self._memory, self._group = ranks, leaf, memory, group
        self._fits = Remembered(lambda pair: self._merge(b"".join(pair)) == list(pair))
        self._leaves = LeafMerger(ranks)
        self._known: dict[str, bytes] = {}
        self._held = 0

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each whole text as 32-bit integers; null counts as empty."""
        group, size = [], 0
        for text in texts:
            group.append(chunks(text or ""))
            size += len(text or "")
            if size >= self._group:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[list[str]]) -> list[bytes]:
        if self._held > self._memory:
            self._known.clear()
            self._held = 0
        self._learn(set().union(*texts).difference(self._known))
        return [b"".join(map(self._known.__getitem__, text)) for text in texts]

    def _learn(self, new: set[str]) -> None:
        words = set(filter(is_word, new))
        matches = {chunk: SPLIT.findall(chunk) for chunk in new - words}
        words.update(*matches.values())
        words.difference_update(self._known)
        self._learn_words(words)
        for chunk, parts in matches.items():
            if len(parts) > 1:
                self._known[chunk] = b"".join(map(self._known.__getitem__, parts))
        self._held += sum(map(len, words)) + sum(map(len, matches))

    def _learn_words(self, words: set[str]) -> None:
        leaves = defaultdict(list)
        for word in words:
            data = word.encode()
            if data not in self._ranks and len(data) <= self._leaf:
                leaves[len(data)].append(word)
            else:
                tokens = [data] if data in self._ranks else self._reduce(data)
                self._known[word] = array.array("i", map(self._ranks.__getitem__, tokens)).tobytes()
        for same_length in leaves.values():
            self._known.update(zip(same_length, self._leaves.merge("".join(same_length).encode(), len(same_length))))

    def _reduce(self, data: bytes) -> list[bytes]:
        if len(data) <= self._leaf:
            return self._merge(data)
        middle = len(data) // 2
        return self._join(self._reduce(data[:middle]), self._reduce(data[middle:]))

    def _join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        reach = 1
        while True:
            start, end = max(0, len(left) - reach), min(reach, len(right))
            window = self._merge(b"".join(left[start:] + right[:end]))
            if ((start == 0 or self._fits[left[start - 1], window[0]])
                    and (end == len(right) or self._fits[window[-1], right[end]])):
                return left[:start] + window + right[end:]
            reach *= 2

    def _merge(self, data: bytes) -> list[bytes]:
        """Join the lowest-ranked neighbours, leftmost first, until none has a rank."""
        rank_of, none = self._ranks.get, len(self._ranks) + 1
        parts = list(map(_BYTES.__getitem__, data))
        ranks = [rank_of(data[i:i + 2], none) for i in range(len(data) - 1)]
        while ranks and (lowest := min(ranks)) < none:
            i = ranks.index(lowest)
            parts[i:i + 2] = [joined := parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(joined + parts[i + 1], none)
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] + joined, none)
        return parts


def token_bytes(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of every token id."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> TreeEncoder:
    return TreeEncoder(read_ranks(rank_file))


@lru_cache(maxsize=2)
def _tokens(rank_file: bytes) -> list[bytes]:
    return token_bytes(read_ranks(rank_file))


def encode_bpe(spark: SparkSession, text: Column, rank_file: str) -> Column:
    """The token ids of a text column as ARRAY<INT>, without special tokens.

    Whole texts are encoded.  Null and empty texts give an empty array.  The
    rank file is read by the driver and shipped to the executors.  The function
    is marked as non-deterministic, although it is not, so that Spark encodes a
    text once however many columns are derived from its ids.
    """
    with open(rank_file, "rb") as file:
        shipped = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = list(_encoder(shipped.value).encode(text.as_py() for text in texts))
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32))

    return encode.asNondeterministic()(text)


def decode_bpe(spark: SparkSession, ids: Column, rank_file: str) -> Column:
    """The bytes that a column of token ids stands for, as BINARY; a null array gives null."""
    with open(rank_file, "rb") as file:
        shipped = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        token = _tokens(shipped.value).__getitem__
        values, offsets = np.asarray(lists.values), lists.offsets.to_pylist()
        missing = lists.is_null().to_pylist()
        return pa.array([None if gone else b"".join(map(token, values[start:end].tolist()))
                         for gone, start, end in zip(missing, offsets, offsets[1:])], pa.binary())

    return decode(ids)
