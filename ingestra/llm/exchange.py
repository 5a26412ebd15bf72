"""Statistics over a whole corpus for texts that no task can hold together.

Texts are read in blocks.  A block asks each shard of the statistics one question
about all keys it holds, with its own counts of them; a shard adds up the counts
of all blocks and answers each.  So a key costs one entry per block, however often
it occurs there, and no statistic passes through the driver or has to fit a task:
the number of shards grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestra.session import scratch_path

# Text bytes whose keys one shard takes care of, and those that make a block.
SHARD_BYTES = 32_000_000
BLOCK_BYTES = 12_000_000

_ASKED = pa.list_(pa.struct([("shard", pa.int32()), ("question", pa.binary())]))


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of numbers as compressed bytes; equal bytes of neighbouring numbers lie together."""
    parts = [np.array([len(arrays)], np.int64).tobytes()]
    for a in arrays:
        parts += [np.array([ord(a.dtype.char), len(a)], np.int64).tobytes()]
        parts += [np.ascontiguousarray(a.view(np.uint8).reshape(len(a), a.itemsize).T).tobytes()] if len(a) else []
    return zstandard.ZstdCompressor(level=1).compress(b"".join(parts))


def unpack(data: bytes) -> list[np.ndarray]:
    """The arrays that :func:`pack` was given."""
    raw = zstandard.ZstdDecompressor().decompress(data)
    count, at, arrays = int(np.frombuffer(raw, np.int64, 1)[0]), 8, []
    for _ in range(count):
        kind, size = np.frombuffer(raw, np.int64, 2, at).tolist()
        dtype = np.dtype(chr(kind))
        at += 16
        planes = np.frombuffer(raw, np.uint8, size * dtype.itemsize, at).reshape(dtype.itemsize, size)
        arrays.append(np.ascontiguousarray(planes.T).reshape(-1).view(dtype))
        at += size * dtype.itemsize
    return arrays


def shard_count(docs: DataFrame, text_col: str) -> int:
    """How many shards a corpus needs; it depends on the texts alone, not on how they are stored."""
    size = docs.agg(F.sum(F.octet_length(text_col).cast("bigint"))).first()[0] or 0
    return 1 + size // SHARD_BYTES


def read_in_blocks(docs: DataFrame, columns: list[str], text_col: str,
                   read: Callable[[pa.Table], tuple[dict, bytes, dict[int, bytes]]], kept: str, name: str) -> DataFrame:
    """Read the texts in blocks and store what ``read`` makes of each.

    ``read`` takes a table of some rows and returns lists for the columns
    ``kept`` (one entry per row), the block's own data, and its question to each
    shard.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        number = 0

        def block(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows, body, asked = read(pa.Table.from_batches(parts))
            asked = [{"shard": shard, "question": question} for shard, question in asked.items()]
            return pa.record_batch([pa.array([first + number], pa.int64()), *(pa.array([v], pa.list_(v.type)) for v in rows.values()),
                                    pa.array([body], pa.binary()), pa.array([asked], _ASKED)],
                                   ["block", *rows, "body", "asked"])

        held, size = [], 0
        for batch in batches:
            for part in _slices(batch, batch.schema.get_field_index(text_col)):
                if held and size + part[1] > BLOCK_BYTES:
                    yield block(held)
                    number, held, size = number + 1, [], 0
                held.append(part[0])
                size += part[1]
        if held:
            yield block(held)

    path = scratch_path(docs.sparkSession, name)
    (docs.select(*columns).mapInArrow(run, f"block bigint, {kept}, body binary, asked array<struct<shard:int,question:binary>>")
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _slices(batch: pa.RecordBatch, text_at: int) -> Iterator[tuple[pa.RecordBatch, int]]:
    """A batch cut into slices of at most about a block's bytes, each with its size."""
    sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(text_at)], np.int64)
    number = np.cumsum(sizes) // BLOCK_BYTES
    edges = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(sizes)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start), int(sizes[start:end].sum())


def answers(blocks: DataFrame, reply: Callable[[list[bytes]], tuple[int, list[bytes]]], name: str) -> DataFrame:
    """Let every shard answer the blocks' questions: ``block``, ``shard``, ``answer`` and the shard's ``size``.

    ``reply`` takes the questions of all blocks to one shard and returns the number of
    keys it counted and one answer per question.
    """
    def run(questions: pa.Table) -> pa.Table:
        size, replies = reply(questions["question"].to_pylist())
        return pa.table({"block": questions["block"], "shard": questions["shard"], "answer": pa.array(replies, pa.binary()),
                         "size": pa.array([size] * len(replies), pa.int64())})

    path = scratch_path(blocks.sparkSession, name)
    (blocks.select("block", F.explode("asked").alias("asked")).select("block", "asked.shard", "asked.question")
     .groupBy("shard").applyInArrow(run, "block bigint, shard int, answer binary, size bigint")
     .write.parquet(path))
    return blocks.sparkSession.read.parquet(path)


def with_answers(blocks: DataFrame, replies: DataFrame) -> DataFrame:
    """Every block with the ``answers`` it got, by shard."""
    gathered = replies.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "answer"))).alias("answers"))
    return blocks.drop("asked").join(gathered, "block", "left")
