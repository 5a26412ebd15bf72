"""Removal of passages that occur more than once, found by sorting fixed-length windows in groups.

A suffix tree over a whole corpus fits nowhere, and only its internal nodes at the
window's depth matter here: they are exactly the windows that occur twice.  Sorted
suffixes, cut at the window's length, show the same windows as equal neighbours,
so no tree is built.

Two things keep the groups small.  Windows are grouped by their anchor, the
eight-word gram with the smallest hash inside them: equal windows have equal
anchors, and one row carries all neighbouring windows of an anchor.  And only
anchors that occur twice are looked at.  Where an anchor is so common that its
group would not fit in memory, the prefix is lengthened to the whole window, so
its suffixes spread over many groups that need no sorting.  Copies of such a window
that one task reads are settled there; only the first goes on to its group, which
thus grows with the number of tasks and not with the number of copies.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ingestra.session import scratch_path

GRAM = 8
# How many windows a task remembers to recognise their copies.
_REMEMBERED = 100_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(29)


def _gram_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - size + 1
    grams = np.zeros(count, np.uint64)
    for i in range(size):
        grams = grams * _MIX + hashes[i:i + count]
    grams = (grams ^ (grams >> _FOLD)) * _MIX
    return grams ^ (grams >> _FOLD)


def anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a text's windows: ``key``, and the ``first`` and ``last`` window start of each."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    gram = min(GRAM, window)
    grams = _gram_hashes(words, gram)
    reach = window - gram + 1
    at = np.concatenate([
        start + np.lib.stride_tricks.sliding_window_view(grams[start:start + 65536 + reach - 1], reach).argmin(axis=1)
        for start in range(0, len(grams) - reach + 1, 65536)]) if reach > 1 else np.zeros(len(grams), np.int64)
    at += np.arange(len(at)) - (np.arange(len(at)) // 65536 * 65536 if reach > 1 else 0)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return grams[at[first]].view(np.int64), first, np.append(first[1:], len(at)) - 1


def repeated_windows(fragments: list[bytes], window: int) -> list[np.ndarray]:
    """For each of some different texts, which of its windows also start elsewhere among them.

    Sorting the suffixes, cut at the window's length, lists the leaves of their
    suffix tree in order; neighbours that agree in full hang below one internal
    node of that depth.
    """
    marks, suffixes = [], []
    for number, fragment in enumerate(fragments):
        starts = np.concatenate([[0], np.flatnonzero(np.frombuffer(fragment, np.uint8) == 32) + 1, [len(fragment) + 1]]).tolist()
        count = len(starts) - window
        marks.append(np.zeros(count, bool))
        suffixes += [(fragment[starts[i]:starts[i + window] - 1], number, i) for i in range(count)]
    suffixes.sort()
    for (text, number, i), (after, next_number, j) in zip(suffixes, suffixes[1:]):
        if text == after:
            marks[number][i] = marks[next_number][j] = True
    return marks


def _ranges(marks: np.ndarray, start: int, window: int) -> Iterator[tuple[int, int]]:
    """Word ranges that runs of marked windows cover."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    for low, high in edges.reshape(-1, 2).tolist():
        yield start + low, start + high - 1 + window


class _Copies:
    """Finds windows that a task has seen before, and collects the word ranges they cover."""

    def __init__(self, window: int):
        self._window = window
        self._seen: dict[bytes, tuple | None] = {}
        self._ranges: tuple[list[list], list[list]] = [], []

    def is_first(self, digest: bytes, one: object, start: int) -> bool:
        """Whether the window is new; if not, both it and the first one like it are covered."""
        if digest not in self._seen:
            if len(self._seen) >= _REMEMBERED:
                self._seen.clear()
            self._seen[digest] = one, start
            return True
        first, self._seen[digest] = self._seen[digest], None
        self._cover(self._ranges[1], one, start)
        if first:
            self._cover(self._ranges[0], *first)
        return False

    def _cover(self, ranges: list[list], one: object, start: int) -> None:
        if ranges and ranges[-1][0] == one and ranges[-1][2] == start + self._window - 1:
            ranges[-1][2] += 1
        else:
            ranges.append([one, start, start + self._window])

    def take(self) -> list[list]:
        """The ranges ``[id, start, end]`` collected since the last call."""
        found = self._ranges[0] + self._ranges[1]
        self._ranges = [], []
        return found


def _repeats(docs: DataFrame, window: int, group_rows: int) -> DataFrame:
    """Word ranges ``(id, start, end)`` that repeated windows cover; ``docs`` has ``id`` and ``text``."""
    spark, id_type = docs.sparkSession, docs.schema["id"].dataType.simpleString()
    id_arrow = pa.schema(docs.select("id").limit(0).toArrow().schema).field("id").type

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, text in zip(batch.column(0), batch.column(1)):
                keys, n = np.unique(anchors((text.as_py() or "").encode().split(), window)[0], return_counts=True)
                if len(keys):
                    yield pa.record_batch([pa.array([one.as_py()] * len(keys), id_arrow), pa.array(keys), pa.array(n)], ["id", "key", "n"])

    stored = scratch_path(spark, "anchors")
    docs.where("id IS NOT NULL").mapInArrow(list_anchors, f"id {id_type}, key bigint, n bigint").write.parquet(stored)
    found = spark.read.parquet(stored)
    common = found.groupBy("key").agg(F.sum("n").alias("rows")).where("rows > 1")
    wanted = (found.join(common, "key").groupBy("id")
              .agg(F.collect_list(F.when(F.col("rows") <= group_rows, F.col("key"))).alias("keys"),
                   F.collect_list(F.when(F.col("rows") > group_rows, F.col("key"))).alias("hot_keys")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies = _Copies(window)
        for batch in batches:
            rows: list[tuple] = []
            for one, text, keys, hot_keys in zip(*batch.columns):
                keys, hot = set(keys.as_py() or ()), set(hot_keys.as_py() or ())
                if not keys and not hot:
                    continue
                words = text.as_py().encode().split()
                for key, first, last in zip(*(column.tolist() for column in anchors(words, window))):
                    if key in keys:
                        rows.append((key, one.as_py(), first, None, b" ".join(words[first:last + window])))
                    elif key in hot:
                        for start in range(first, last + 1):
                            passage = b" ".join(words[start:start + window])
                            digest = _digest(passage)
                            # The longer prefix is the whole window: its hash is the group, its digest the proof.
                            if copies.is_first(digest, one.as_py(), start):
                                rows.append((xxh3_64_intdigest(passage) - (1 << 63), one.as_py(), start, None, digest))
            # Ranges that are settled have an end and no words, and keys that spread them evenly.
            rows += [(xxh3_64_intdigest(f"{one} {low}") - (1 << 63), one, low, high, None) for one, low, high in copies.take()]
            columns = list(zip(*rows)) or [(), (), (), (), ()]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                columns, (pa.int64(), id_arrow, pa.int32(), pa.int32(), pa.binary()))], ["key", "id", "start", "end", "words"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            found: list[tuple] = []
            texts = [text for text, _ in group if text and b" " in text]
            marks = dict(zip(texts, repeated_windows(texts, window)))
            for text, members in group:
                if text is None:
                    found += members
                    continue
                windows = marks.get(text, np.zeros(1, bool))
                if len(members) > 1:
                    windows = np.ones(len(windows), bool)
                if windows.any():
                    found += [(one, low, high) for one, start, _ in members for low, high in _ranges(windows, start, window)]
            if found:
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                    zip(*found), (id_arrow, pa.int32(), pa.int32()))], ["id", "start", "end"])

    return (docs.join(wanted, "id", "left").select("id", "text", "keys", "hot_keys")
            .mapInArrow(cut, f"key bigint, id {id_type}, start int, end int, words binary")
            .repartition("key").sortWithinPartitions("key", "words")
            .mapInArrow(search, f"id {id_type}, start int, end int"))


def _digest(passage: bytes) -> bytes:
    """Sixteen bytes without a space, which marks the row as a single window."""
    return b"%016x%016x" % (xxh3_64_intdigest(passage, 1), xxh3_64_intdigest(passage, 2))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[bytes, list[tuple]]]]:
    """The rows of each key, as different texts with the ``(id, start, end)`` of their copies."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, group in groupby(rows, key=lambda row: row[0]):
        copies: dict[bytes, list[tuple]] = defaultdict(list)
        for _, one, start, end, text in group:
            copies[text].append((one, start, end))
        yield list(copies.items())


def remove_repeated_passages(docs: DataFrame, window: int = 35, group_rows: int = 20_000,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that a window occurring elsewhere covers, in this or another text.

    A window is ``window`` consecutive words; words are compared as they are and
    windows are judged on the input.  Returns one row per input row: the id,
    ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by single
    spaces.  Null texts have no words.  Rows with the same id must have the same
    text; a text without an id is returned whole.  Other columns are ignored.
    """
    base = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    covered = _repeats(base, window, group_rows).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    @F.arrow_udf("n_words bigint, n_removed bigint, kept_text string")
    def drop(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        sizes, removed, kept = [], [], []
        for text, cuts in zip(texts, ranges):
            words = (text.as_py() or "").encode().split()
            keep = np.ones(len(words), bool)
            for cut in cuts.as_py() or ():
                keep[cut["start"]:cut["end"]] = False
            sizes.append(len(words))
            removed.append(len(words) - int(keep.sum()))
            kept.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()]).decode())
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "kept_text"])

    return (base.join(covered, "id", "left").select(F.col("id").alias(id_col), drop("text", "ranges").alias("result"))
            .select(id_col, "result.*"))
