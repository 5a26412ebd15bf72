"""Log-probabilities of texts under a word-pair model in an Elias-Fano trie.

The model counts every word and every pair of neighbouring words of the training
texts, with an end mark that also stands before the first word.  A pair's
probability is discounted by how rare the pair is, and what the discounts free goes
to the word's own smoothed frequency.

The trie is cut by first word into shards that grow in number with the corpus.  A
shard keeps its words in sorted order; a monotone list of pointers in Elias-Fano
form tells where each word's successors begin; successors and their quantised
probabilities lie in flat levels.  A pair is found by searching its second word
among the successors of its first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ingestra.llm.exchange import answers, pack, read_in_blocks, shard_count, unpack, with_answers

# The end mark has the hash of the empty word, which no text contains.
END = xxh3_64_intdigest(b"")
_STEPS_PER_DECADE = 4096
_BYTE_SELECT = np.array([[([b for b in range(8) if byte >> b & 1] + [0] * 8)[r] for r in range(8)] for byte in range(256)], np.int64)


class EliasFano:
    """A monotone list of numbers: low bits as they are, high bits in unary, about two bits more a number."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.int64)
        top = int(values[-1]) + 1 if len(values) else 1
        self._low_bits = max(0, (top // max(len(values), 1)).bit_length() - 1)
        self._width = max(self._low_bits, 1)
        low = values & ((1 << self._low_bits) - 1)
        self._low = np.packbits((low[:, None] >> np.arange(self._width) & 1).astype(np.uint8))
        high = np.zeros(len(values) + (top >> self._low_bits) + 1, np.uint8)
        high[(values >> self._low_bits) + np.arange(len(values))] = 1
        self._high = np.packbits(high, bitorder="little")
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._high), dtype=np.int64)])[::64].copy()

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The numbers at some positions."""
        # The 64-byte stretch with the wanted one-bit, then the byte, then the bit.
        stretch = np.searchsorted(self._before, at, "right") - 1
        byte, left = stretch * 64, at - self._before[stretch]
        waiting = np.arange(len(at))
        while len(waiting):
            ones = np.bitwise_count(self._high[byte[waiting]])
            waiting = waiting[ones <= left[waiting]]
            left[waiting] -= np.bitwise_count(self._high[byte[waiting]])
            byte[waiting] += 1
        high = byte * 8 + _BYTE_SELECT[self._high[byte], left] - at
        bits = at[:, None] * self._width + np.arange(self._width)
        low = ((self._low[bits >> 3] >> (7 - (bits & 7)) & 1).astype(np.int64) << np.arange(self._width)).sum(axis=1)
        return high << self._low_bits | low


def quantised(probability: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit steps of their logarithm; 0 stands for none."""
    with np.errstate(divide="ignore"):
        steps = -np.log10(probability) * _STEPS_PER_DECADE
    return np.where(probability > 0, 1 + np.minimum(np.rint(steps), 65534), 0).astype(np.uint16)


def restored(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 10.0 ** (-(codes.astype(np.float64) - 1) / _STEPS_PER_DECADE), 0.0)


def discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off pairs seen once, twice, and more often, from how many pairs are that rare."""
    once, twice, thrice, four = (int((counts == i).sum()) for i in (1, 2, 3, 4))
    if not once or not twice:
        return np.full(3, 0.75)
    share = once / (once + 2 * twice)
    found = [1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / max(thrice, 1)]
    return np.clip(found, 0.1, [0.999, 1.9, 2.9])


class Trie:
    """The word pairs of one shard with their discounted probabilities."""

    def __init__(self, words: np.ndarray, firsts: np.ndarray, seconds: np.ndarray, counts: np.ndarray):
        """``words`` are sorted hashes; a pair is the position of its first word and 32 bits of its second's hash."""
        keys = firsts.astype(np.uint64) << np.uint64(32) | seconds
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        counts = np.add.reduceat(counts[order].astype(np.int64), begins) if len(keys) else np.zeros(0, np.int64)
        keys, counts = keys[begins][counts > 0], counts[counts > 0]
        firsts = (keys >> np.uint64(32)).astype(np.int64)
        totals = np.bincount(firsts, counts, len(words))
        taken = discounts(counts)[np.minimum(counts, 3) - 1] if len(counts) else np.zeros(0)
        self._words = words
        self._pointers = EliasFano(np.searchsorted(firsts, np.arange(len(words) + 1)))
        self._seconds = keys.astype(np.uint32)
        self._probabilities = quantised((counts - taken) / totals[firsts])
        # A word without successors in training leaves all to the second word's own frequency.
        freed = np.bincount(firsts, taken, len(words))
        self._freed = quantised(np.where(totals > 0, freed / np.maximum(totals, 1), 1.0))

    def freed(self, words: np.ndarray) -> np.ndarray:
        """The quantised probability that is left after each word for the second word's own frequency."""
        return self._freed[np.searchsorted(self._words, words)]

    def probabilities(self, firsts: np.ndarray, fan: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        """The quantised probabilities of pairs: each first word, how many seconds follow it, and these."""
        at = np.searchsorted(self._words, firsts)
        low, end = np.repeat(self._pointers[at], fan), np.repeat(self._pointers[at + 1], fan)
        high = end.copy()
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            below = open_ & (self._seconds[np.minimum(middle, len(self._seconds) - 1)] < seconds)
            low = np.where(below, middle + 1, low)
            high = np.where(open_ & ~below, middle, high)
        if not len(self._seconds):
            return np.zeros(len(seconds), np.uint16)
        there = (low < end) & (self._seconds[np.minimum(low, len(self._seconds) - 1)] == seconds)
        return np.where(there, self._probabilities[np.minimum(low, len(self._seconds) - 1)], 0).astype(np.uint16)


def _reply(questions: list[bytes]) -> tuple[int, list[bytes]]:
    """Build a shard's trie from the counts of all blocks and look up what each block asks."""
    asked = [unpack(question) for question in questions]
    words = np.unique(np.concatenate([a[0] for a in asked]))
    totals = np.zeros(len(words), np.int64)
    for hashes, counts, *_ in asked:
        totals[np.searchsorted(words, hashes)] += counts
    trie = Trie(words, np.concatenate([np.repeat(np.searchsorted(words, a[0]), a[2]) for a in asked]),
                np.concatenate([a[3] for a in asked]), np.concatenate([a[4] for a in asked]))
    return int((totals > 0).sum()), [
        pack(totals[np.searchsorted(words, hashes)], trie.freed(hashes), trie.probabilities(hashes, fan, seconds))
        for hashes, _, fan, seconds, _ in asked]


def _pairs(tokens: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct neighbours in a block and which of them each token forms with the one before."""
    return np.unique(firsts.astype(np.int64) * size + tokens, return_inverse=True)


def _before(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The token before each token; before a text's first one stands its end mark."""
    ends = np.cumsum(lengths) - 1
    before = np.concatenate([tokens[-1:], tokens[:-1]])
    before[ends - lengths + 1] = tokens[ends]
    return before


def score_texts(docs: DataFrame, train_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every whole text under a model of the rows where ``train_col`` is true.

    Returns one row per row of ``docs``: the id, ``train_col``, ``n_tokens``, ``n_known`` (tokens
    that training texts have), ``train_tokens``, ``base_score`` (from smoothed word
    frequencies alone) and ``score``.  ASCII letters are lower-cased, words are what ASCII
    white space separates, and each text ends with a mark that counts as a token; null and
    empty texts have only that.  A null in ``train_col`` counts as false.
    """
    spark = docs.sparkSession
    shards = shard_count(docs, text_col)
    id_type = docs.schema[id_col].dataType.simpleString()

    def read(rows: pa.Table) -> tuple[dict, bytes, dict[int, bytes]]:
        numbers: dict[bytes, int] = {b"": 0}
        tokens, lengths = [], []
        for text in rows["text"]:
            words = (text.as_py() or "").encode().lower().split()
            words.append(b"")
            tokens.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words)))
            lengths.append(len(words))
        hashes = np.fromiter(map(xxh3_64_intdigest, numbers), np.uint64, len(numbers))
        # Words are numbered by shard and hash, so that each shard's part is one sorted range.
        shard = hashes % np.uint64(shards)
        order = np.lexsort((hashes, shard))
        number = np.empty(len(order), np.int32)
        number[order] = np.arange(len(order))
        hashes, shard, tokens, lengths = hashes[order], shard[order], number[np.concatenate(tokens)], np.array(lengths)
        trains = np.repeat(np.array(rows["train"].to_pylist(), bool), lengths)
        pairs, of = _pairs(tokens, _before(tokens, lengths), len(hashes))
        counts = np.bincount(tokens, trains, len(hashes)).astype(np.int32)
        pair_counts = np.bincount(of, trains, len(pairs)).astype(np.int32)
        firsts, seconds = np.divmod(pairs, len(hashes))
        seconds = hashes[seconds].astype(np.uint32)
        fan = np.bincount(firsts, minlength=len(hashes)).astype(np.int32)
        edges = np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))
        pair_edges = np.searchsorted(firsts, edges)
        asked = {s: pack(hashes[a:b], counts[a:b], fan[a:b], seconds[c:d], pair_counts[c:d])
                 for s, (a, b, c, d) in enumerate(zip(edges, edges[1:], pair_edges, pair_edges[1:])) if b > a}
        kept = {"ids": rows["id"].combine_chunks(), "trains": pa.array(rows["train"].to_pylist(), pa.bool_()),
                "lengths": pa.array(lengths, pa.int64())}
        return kept, pack(tokens), asked

    columns = docs.select(F.col(id_col).alias("id"), F.coalesce(train_col, F.lit(False)).alias("train"), F.col(text_col).alias("text"))
    blocks = read_in_blocks(columns, ["id", "train", "text"], "text", read,
                            f"ids array<{id_type}>, trains array<boolean>, lengths array<bigint>", "token-blocks")
    replies = answers(blocks, _reply, "model-answers")
    known = replies.groupBy("shard").agg(F.first("size").alias("size")).agg(F.sum("size")).first()[0] or 0
    in_training = F.aggregate(F.arrays_zip("lengths", "trains"), F.lit(0).cast("bigint"),
                              lambda total, x: total + F.when(x["trains"], x["lengths"]).otherwise(0))
    total = blocks.select(in_training.alias("n")).agg(F.sum("n")).first()[0] or 0

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, trains, lengths, body, replies = (batch.column(name)[i] for name in ("ids", "trains", "lengths", "body", "answers"))
                (tokens,), lengths = unpack(body.as_py()), np.asarray(lengths.values)
                counts, freed, codes = (np.concatenate(a) for a in zip(*(unpack(r["answer"]) for r in replies.as_py())))
                firsts = _before(tokens, lengths)
                _, of = _pairs(tokens, firsts, len(counts))
                frequency = ((counts + 1) / (total + known + 1))[tokens]
                starts = np.cumsum(lengths) - lengths
                per_text = lambda values: np.add.reduceat(values, starts)
                yield pa.record_batch(
                    [ids.values, trains.values, pa.array(lengths), pa.array(per_text((counts > 0)[tokens].astype(np.int64))),
                     pa.array(np.full(len(lengths), total, np.int64)), pa.array(per_text(np.log10(frequency))),
                     pa.array(per_text(np.log10(restored(codes)[of] + restored(freed)[firsts] * frequency)))],
                    [id_col, train_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return with_answers(blocks, replies).mapInArrow(
        finish, f"`{id_col}` {id_type}, `{train_col}` boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
                " base_score double, score double")
