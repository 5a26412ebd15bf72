"""Which tokens of two tokenizers stand for the same text.

Each tokenizer's tokens over the bytes of a text are a sparse incidence matrix in
compressed rows.  The product of one with the transpose of the other, built row by
row, has an entry for every two tokens that overlap.  Where no overlap crosses from
one token to the next, both tokenizers have a border and a new group begins.  The
product of the tokens' incidence with groups then links all tokens that share a
group.  How many texts link two token ids is counted over the whole corpus, so that
steady counterparts stand out from chance.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ingestra.llm.exchange import answers, pack, read_in_blocks, shard_count, unpack, with_answers
from ingestra.llm.token_counts import byte_symbols

# Entries of a product that are held at once, and text bytes that are aligned together.
_ENTRIES = 2_000_000
_SLICE = 500_000
# How many words a task remembers the ids of.
_REMEMBERED = 300_000
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


@dataclass
class Incidence:
    """A sparse 0/1 matrix in compressed rows: row i has its ones at ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Incidence:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        return Incidence(np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))]), rows[order],
                         len(self.starts) - 1)

    def times(self, other: Incidence) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The product as ``(row, column, value)`` entries, some rows at a time.

        A row of the product is the sum of the other matrix's rows at this row's ones.
        """
        fan = np.diff(other.starts)[self.columns]
        reach = np.concatenate([[0], np.cumsum(fan)])[self.starts]
        row, rows = 0, len(self.starts) - 1
        while row < rows:
            end = max(row + 1, int(np.searchsorted(reach, reach[row] + _ENTRIES, "right")) - 1)
            ones = slice(self.starts[row], self.starts[end])
            sizes, begin = fan[ones], other.starts[self.columns[ones]]
            at = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
            entries = np.repeat(np.repeat(np.arange(row, end), np.diff(self.starts[row:end + 1])), sizes)
            keys = entries * other.width + other.columns[at]
            # Tokens are in text order, so equal entries mostly lie together already.
            if (keys[1:] < keys[:-1]).any():
                keys.sort(kind="stable")
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
            yield *np.divmod(keys[first], other.width), np.diff(np.append(first, len(keys)))
            row = end


def _spans(sizes: np.ndarray) -> Incidence:
    """The incidence of tokens with the bytes they cover, end to end."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return Incidence(starts, np.arange(starts[-1]), int(starts[-1]))


def shared_groups(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of two tokenizations of the same bytes, from the tokens' sizes in bytes."""
    first, last = np.full(len(sizes_a), len(sizes_b)), np.full(len(sizes_a), -1)
    for a, b, _ in _spans(sizes_a).times(_spans(sizes_b).transposed()):
        np.minimum.at(first, a, b)
        np.maximum.at(last, a, b)
    begins = np.concatenate([[True], first[1:] > last[:-1]]) if len(first) else np.zeros(0, bool)
    return np.cumsum(begins) - 1, np.searchsorted(first[begins], np.arange(len(sizes_b)), "right") - 1


def group_links(groups_a: np.ndarray, groups_b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of tokens that share a group, some at a time."""
    count = int(groups_a[-1]) + 1 if len(groups_a) else 0
    member = lambda groups: Incidence(np.arange(len(groups) + 1), groups, count)
    for a, b, _ in member(groups_a).times(member(groups_b).transposed()):
        yield a, b


class TokenizerPair:
    """A byte-level ``tokenizers`` file (A) and a ``sentencepiece`` model (B), with the bytes of each token."""

    def __init__(self, json_file: str, model: bytes):
        self._a = Tokenizer.from_str(json_file)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte_of = {symbol: byte for byte, symbol in byte_symbols().items()}
        names = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self.bytes_a = [bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode() for name in names]
        pieces = [(i, self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())]
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in pieces]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        # No piece goes on after a word's end, so words between single spaces can be encoded one by one.
        self._cuts = not any("▁" in piece.lstrip("▁") for _, piece in pieces)
        self._known: dict[str, tuple[bytes, bytes] | None] = {}
        # Ids as text with what follows them: within a tokenizer's part of a group, and at its end.
        self._shown = [f"{i}{mark}" for count, end in ((len(names), "|"), (len(pieces), ";")) for mark in (",", end) for i in range(count)]

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both tokenizers' ids of each text after a space; none where the text's bytes are not kept."""
        cut = [self._parts(" " + text) if text else [] for text in texts]
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        self._learn(list(set().union(*cut).difference(self._known)))
        found = []
        for parts in cut:
            ids = list(map(self._known.__getitem__, parts))
            if None in ids or not ids:
                found.append((np.zeros(0, np.int32), np.zeros(0, np.int32)))
            else:
                found.append(tuple(np.frombuffer(b"".join(side), np.int32) for side in zip(*ids)))
        return found

    def _parts(self, text: str) -> list[str]:
        """Parts of a text that both tokenizers encode by themselves; each begins with its space."""
        if not self._cuts:
            return [text]
        first, *rest = _SINGLE_SPACE.split(text)
        return [first, *map(" ".__add__, rest)]

    def _learn(self, parts: list[str]) -> None:
        a_ids = [e.ids for e in self._a.encode_batch_fast(parts, add_special_tokens=False)]
        # The piece model puts a space before every text by itself.
        for part, a, b in zip(parts, a_ids, self._b.encode([part[1:] for part in parts], num_threads=1)):
            kept = b"".join(map(self.bytes_a.__getitem__, a)) == part.encode() == b"".join(map(self.bytes_b.__getitem__, b))
            self._known[part] = (array("i", a).tobytes(), array("i", b).tobytes()) if kept else None

    def shown_groups(self, a: np.ndarray, b: np.ndarray, groups_a: np.ndarray, groups_b: np.ndarray) -> str:
        """Groups as ``a1,a2|b1;a3|b2``, by the ids of both tokenizers."""
        ends = lambda groups: np.append(groups[1:] != groups[:-1], True)
        codes = np.concatenate([a + len(self.sizes_a) * ends(groups_a),
                                b + 2 * len(self.sizes_a) + len(self.sizes_b) * ends(groups_b)])
        order = np.argsort(np.concatenate([2 * groups_a, 2 * groups_b + 1]), kind="stable")
        return "".join(map(self._shown.__getitem__, codes[order].tolist()))[:-1]


@lru_cache(maxsize=1)
def _tokenizers(json_file: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(json_file, model)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sums of their counts."""
    keys, of = np.unique(np.concatenate(keys), return_inverse=True)
    return keys, np.bincount(of, np.concatenate(counts), len(keys)).astype(np.int64)


def _slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= _SLICE:
            yield held
            held, size = [], 0
    if held:
        yield held


def align_tokenizers(docs: DataFrame, json_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                     digest_groups: bool = False) -> DataFrame:
    """How two tokenizers' tokens correspond in every whole text, weighed by the whole corpus.

    Returns one row per row of ``docs``: the id, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links`` (pairs of tokens that share a group), ``n_best`` (links whose two ids are
    linked in as many texts as the first id is with any other), ``count_sum`` (the number
    of texts that link the same ids, added up over the links) and ``groups``, the
    aligned ids as text or, with ``digest_groups``, its SHA-256 in hex.  Null and empty texts, and
    texts whose bytes a tokenizer changes, have no tokens: zeros and an empty text.
    """
    with open(json_file, encoding="utf-8") as a, open(model_file, "rb") as b:
        shipped = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    shards = shard_count(docs, text_col)
    id_type = docs.schema[id_col].dataType.simpleString()

    def read(rows: pa.Table) -> tuple[dict, bytes, dict[int, bytes]]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        pair = _tokenizers(*shipped.value)
        wide = len(pair.sizes_b)
        facts, shown, linked, times = [], [], [], []
        for texts in _slices(rows["text"].to_pylist()):
            encoded = pair.encode(texts)
            a, b = (np.concatenate([e[i] for e in encoded]).astype(np.int64) for i in (0, 1))
            ends_a, ends_b = (np.cumsum([len(e[i]) for e in encoded]) for i in (0, 1))
            groups_a, groups_b = shared_groups(pair.sizes_a[a], pair.sizes_b[b])
            text_of = np.repeat(np.arange(len(texts)), np.diff(ends_a, prepend=0))
            keys, counts, links = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], np.zeros(len(texts), np.int64)
            for i, j in group_links(groups_a, groups_b):
                found, n = np.unique((text_of[i] * len(pair.sizes_a) + a[i]) * wide + b[j], return_counts=True)
                keys.append(found)
                counts.append(n)
                links += np.bincount(text_of[i], minlength=len(texts))
            keys, counts = _merged(keys, counts)
            texts_of_keys, ids = np.divmod(keys, len(pair.sizes_a) * wide)
            linked.append(ids)
            times.append(counts)
            start_a = start_b = 0
            kinds = np.bincount(texts_of_keys, minlength=len(texts))
            for k, (end_a, end_b) in enumerate(zip(ends_a.tolist(), ends_b.tolist())):
                mine_a, mine_b = slice(start_a, end_a), slice(start_b, end_b)
                text = pair.shown_groups(a[mine_a], b[mine_b], groups_a[mine_a], groups_b[mine_b]) if end_a > start_a else ""
                groups = int(groups_a[end_a - 1] - groups_a[start_a]) + 1 if text else 0
                shown.append(sha256(text.encode()).hexdigest() if text and digest_groups else text)
                facts.append((end_a - start_a, end_b - start_b, groups, int(links[k]), int(kinds[k])))
                start_a, start_b = end_a, end_b
        ids, of, texts = np.unique(np.concatenate(linked), return_inverse=True, return_counts=True)
        # Pairs are numbered by the shard of their first id, so that each shard's part is one range.
        shard = ids // wide % shards
        order = np.argsort(shard, kind="stable")
        number = np.empty(len(order), np.int32)
        number[order] = np.arange(len(order))
        edges = np.searchsorted(shard[order], np.arange(shards + 1))
        asked = {s: pack(ids[order[x:y]], texts[order[x:y]]) for s, (x, y) in enumerate(zip(edges, edges[1:])) if y > x}
        facts = np.array(facts, np.int64).reshape(-1, 5)
        kept = {"ids": rows["id"].combine_chunks(), "groups": pa.array(shown, pa.string())}
        return kept, pack(facts.reshape(-1), number[of], np.concatenate(times)), asked

    def reply(questions: list[bytes]) -> tuple[int, list[bytes]]:
        wide = len(_tokenizers(*shipped.value).sizes_b)
        asked = [unpack(question) for question in questions]
        ids, texts = _merged([a[0] for a in asked], [a[1] for a in asked])
        first = np.flatnonzero(np.diff(ids // wide, prepend=-1))
        best = texts == np.repeat(np.maximum.reduceat(texts, first), np.diff(np.append(first, len(ids))))
        places = [np.searchsorted(ids, a[0]) for a in asked]
        return len(ids), [pack(texts[at], best[at].astype(np.uint8)) for at in places]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in ("ids", "groups", "body", "answers")}
                facts, pairs, times = unpack(row["body"].as_py())
                facts = facts.reshape(-1, 5)
                heard = [unpack(r["answer"]) for r in row["answers"].as_py() or []]
                texts, best = (np.concatenate([h[k] for h in heard]) if heard else np.zeros(0, np.int64) for k in (0, 1))
                ends = np.cumsum(facts[:, 4])

                def per_text(values: np.ndarray) -> pa.Array:
                    total = np.concatenate([[0], np.cumsum(values)])
                    return pa.array(total[ends] - total[ends - facts[:, 4]], pa.int64())

                yield pa.record_batch([row["ids"].values, *map(pa.array, facts[:, :4].T.copy()), per_text(times * best[pairs]),
                                       per_text(times * texts[pairs]), row["groups"].values],
                                      [id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    columns = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = read_in_blocks(columns, ["id", "text"], "text", read, f"ids array<{id_type}>, groups array<string>", "aligned-blocks")
    return with_answers(blocks, answers(blocks, reply, "link-counts")).mapInArrow(
        finish, f"`{id_col}` {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint,"
                " count_sum bigint, groups string")
