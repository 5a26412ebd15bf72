"""Near-duplicate texts by SimHash fingerprints and BK-trees.

Two texts are linked when their 64-bit fingerprints differ in few bits.  A
BK-tree keys each child by its Hamming distance to the parent, so a search
follows only edges within the radius.  One tree over all fingerprints would not
fit a task, and handing trees to every executor would take all fingerprints
through the driver.  So the tree is sharded by the fingerprint's own bits: cut
into blocks, two fingerprints within the radius agree on all but that many
blocks.  Every choice of the agreeing blocks gives a shard key, and each shard's
tree is built and searched where the shuffle brings its fingerprints together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ingestra.llm.components import connected_components
from ingestra.session import scratch_path

HASH_SEED = 42
_BITS = 64
_ROWS = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    ASCII letters are lower-cased and words are what ASCII white space
    separates.  A bit is set when over half of the shingles' hashes have it.
    Texts with fewer words are one shingle; texts without words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(words) - width + 1)
    votes = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _ROWS):
        part = hashes[start:start + _ROWS]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column, as BIGINT."""
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return prints(text)


class BKTree:
    """A metric tree over 64-bit fingerprints; children are keyed by their distance to the parent."""

    def __init__(self):
        self._nodes: list[tuple[int, dict[int, int]]] = []

    def add(self, value: int) -> None:
        """Insert a fingerprint that the tree does not have yet."""
        at, nodes = 0, self._nodes
        while nodes:
            parent, children = nodes[at]
            distance = (parent ^ value).bit_count()
            if distance not in children:
                children[distance] = len(nodes)
                break
            at = children[distance]
        nodes.append((value, {}))

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Every fingerprint at most ``radius`` bits from ``value``."""
        left, nodes = [0] if self._nodes else [], self._nodes
        while left:
            parent, children = nodes[left.pop()]
            distance = (parent ^ value).bit_count()
            if distance <= radius:
                yield parent
            left += [node for edge, node in children.items() if abs(edge - distance) <= radius]


def shard_masks(radius: int) -> list[int]:
    """Bit masks of which two fingerprints within ``radius`` agree on at least one.

    With ``radius + 4`` blocks and four of them in each mask, a shard of one mask
    leaves few bits free, which bounds how many distinct fingerprints it can hold.
    """
    count = radius + 4
    edges = [i * _BITS // count for i in range(count + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, 4)]


def _signed(value: int) -> int:
    return value - (1 << _BITS) if value >> (_BITS - 1) else value


def _shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Link each fingerprint of a shard to the smallest one reachable inside the shard."""
    tree, parent = BKTree(), {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in values:
        parent[value] = value
        for near in tree.within(value, radius):
            a, b = root(near), root(value)
            parent[max(a, b)] = min(a, b)
        tree.add(value)
    return ((value, top) for value in values if (top := root(value)) != value)


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(node, other)`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one column, ``fingerprint``, without repeats.
    """
    masks = [F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m)).cast("bigint")).alias("bits"))
             for i, m in enumerate(shard_masks(radius))]
    shards = (prints.select("fingerprint", F.explode(F.array(*masks)).alias("shard"))
              .select("shard.mask", "shard.bits", "fingerprint")
              .repartition("mask", "bits").sortWithinPartitions("mask", "bits", "fingerprint"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = (1 << _BITS) - 1
        held_key, held = None, []
        for batch in batches:
            masks_, bits, values = (np.asarray(column) for column in batch.columns)
            if not len(values):
                continue
            starts = np.flatnonzero(np.concatenate(
                [[True], (masks_[1:] != masks_[:-1]) | (bits[1:] != bits[:-1])]))
            ends = np.append(starts[1:], len(values))
            found: list[tuple[int, int]] = []
            # A shard may go on from the last batch and into the next; others of one row have no link.
            for start, end in zip(starts.tolist(), ends.tolist()):
                if start and end - start == 1 and end < len(values):
                    continue
                key = (masks_[start], bits[start])
                if key != held_key:
                    found += _shard_links(held, radius) if len(held) > 1 else []
                    held_key, held = key, []
                held += [v & full for v in values[start:end].tolist()]
            yield _link_batch(found)
        yield _link_batch(list(_shard_links(held, radius)))

    return shards.mapInArrow(search, "node bigint, other bigint")


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.uint64).reshape(-1, 2).astype(np.int64)
    return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["node", "other"])


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_distance: int,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every text: ``(id, fingerprint, component_id)``.

    Texts are linked when their fingerprints differ in at most ``max_distance``
    bits, and a component is named after its smallest id.  Returns one row per
    input row.  Null and empty texts have fingerprint zero and are linked like any
    other; a null id names no component, so a component of null ids alone has a
    null name.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "fingerprints")
    (docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("fingerprint"))
     .write.parquet(stored))
    prints = spark.read.parquet(stored)
    # Copies share a fingerprint and meet here, combined before the shuffle.
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
