"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

Each bit of a fingerprint is the majority vote of the hashes of the document's word shingles, so a small edit
flips few bits. Similar fingerprints are found by joining a binary trie of all fingerprints with itself: pairs of
nodes go down together, add up the bits in which they differ, and stop once there are too many.

Fingerprints meet in groups that share a part of their bits, and each group is a trie of its own that is joined with
itself. A dense group is cut again by further bits, so that no task gets more than a bounded number of fingerprints.
Equal fingerprints are one leaf, so exact copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.operators.joins import bounded_broadcast
from tessera.session import read_table, shared_root

SHINGLE = 3
MAX_BITS = 2
SEED = 42
DENSE = 1 << 17  # fingerprints in a group that is not cut again
TOGETHER = 1 << 17  # fingerprints whose groups are joined in one go
MAX_BROADCAST_GROUPS = 1_000_000
CHUNK = 1 << 16  # shingles per vote count
FRONTIER = 1 << 21  # node pairs that go down together


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint as an unsigned number: A-Z lower-cased, shingles of words, repeats counted.

    A text with fewer words is a single shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    count = len(words) - size + 1
    votes = np.zeros(64, np.int64)
    for start in range(0, count, CHUNK):
        part = words[start : min(start + CHUNK, count) + size - 1]
        joined = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in joined), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.uint64)[0])


def simhash_column(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of a text column as a bigint with the same bits."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprints(text)


def trie_join(prints: np.ndarray, depth: int, seeds: list[tuple], max_bits: int) -> Iterator[tuple]:
    """Index pairs (i, j) of sorted fingerprints that differ in at most ``max_bits`` bits, each pair once.

    A node of the trie is a range of the array. ``seeds`` are node pairs at ``depth`` as (first, end, first, end,
    bits that differ so far).
    """
    stack = [(depth, np.array(seeds, np.int64).reshape(-1, 5))]
    ones = {}
    while stack:
        depth, pairs = stack.pop()
        if len(pairs) > FRONTIER:  # bounded memory: one half first
            half = len(pairs) // 2
            stack += [(depth, pairs[:half]), (depth, pairs[half:])]
            continue
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        i, j = pairs[single, 0], pairs[single, 2]
        near = (i != j) & (np.bitwise_count(prints[i] ^ prints[j]) <= max_bits)
        if near.any():
            yield i[near], j[near]
        pairs = pairs[~single]
        if not len(pairs):
            continue
        if depth not in ones:
            bit = (prints >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])
        a, b, c, d, bits = pairs.T
        left, right = b - ones[depth][b] + ones[depth][a], d - ones[depth][d] + ones[depth][c]
        other = a != c  # of a node with itself, the crossed pair would come twice
        below = [
            np.column_stack((a, left, c, right, bits)),
            np.column_stack((left, b, right, d, bits)),
            np.column_stack((a, left, right, d, bits + 1)),
            np.column_stack((left, b, c, right, bits + 1))[other],
        ]
        pairs = np.concatenate(below)
        alive = (pairs[:, 1] > pairs[:, 0]) & (pairs[:, 3] > pairs[:, 2]) & (pairs[:, 4] <= max_bits)
        stack.append((depth + 1, pairs[alive]))


def _connect(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root``, which names the smallest member of each item's group, after linking i and j.

    Only items that lead a group are pointed at another one, so that no earlier link is lost.
    """
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def _joiner(max_bits: int):
    """For mapInArrow over rows (mask, shared, fingerprint, head) sorted by group: links (a, b) between heads."""

    def links_of(rows: list[np.ndarray]) -> pa.RecordBatch:
        mask, shared, prints, heads = rows
        prints = prints.view(np.uint64)
        order = np.lexsort((prints, shared, mask))
        mask, shared, prints, heads = mask[order], shared[order], prints[order], heads[order]
        new = np.r_[True, (np.diff(mask) != 0) | (prints[1:] != prints[:-1])]  # two ways can lead to one group
        mask, shared, prints, heads = mask[new], shared[new], prints[new], heads[new]
        first = np.flatnonzero(np.r_[True, (np.diff(mask) != 0) | (np.diff(shared) != 0)])
        ends = np.append(first[1:], len(prints))
        several = ends - first > 1
        first, ends = first[several], ends[several]
        root = np.arange(len(prints))
        for i, j in trie_join(prints, 0, np.column_stack((first, ends, first, ends, np.zeros_like(first))), max_bits):
            root = _connect(root, i, j)
        linked = root != np.arange(len(root))
        return pa.RecordBatch.from_pydict({"a": heads[linked], "b": heads[root[linked]]})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            held.append([column.to_numpy() for column in batch.columns])
            if sum(len(part[0]) for part in held) < TOGETHER:
                continue
            rows = [np.concatenate(parts) for parts in zip(*held)]
            open_from = int(np.argmax((rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])))  # its group may go on
            if open_from:
                yield links_of([column[:open_from] for column in rows])
            held = [[column[open_from:] for column in rows]]
        if held:
            yield links_of([np.concatenate(parts) for parts in zip(*held)])

    return join


def _parts(free: int, count: int) -> list[int]:
    """The set bits of ``free`` cut into ``count`` masks of about equal size, as signed 64-bit numbers."""
    bits = [b for b in range(63, -1, -1) if free >> b & 1]
    cuts = [len(bits) * i // count for i in range(count + 1)]
    masks = [sum(1 << b for b in bits[s:e]) for s, e in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def group_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, dense: int = DENSE) -> DataFrame:
    """(mask, shared, fingerprint, head): groups in which all fingerprints that differ in few bits meet.

    Cut into one part more than bits may differ, two linked fingerprints agree in a whole part, so each goes to one
    group per part. The bits that a group does not share are cut again while it has more than ``dense``
    fingerprints and enough free bits to hold them.
    """
    masks, done = {0: _parts((1 << 64) - 1, max_bits + 1)}, []
    rows = prints.select(F.lit(0).cast("bigint").alias("mask"), "fingerprint", "head")
    while True:
        finer = F.create_map(*[F.lit(x) for m, parts in masks.items() for x in (m, F.array(*[F.lit(m | p).cast("bigint") for p in parts]))])
        rows = rows.select(F.explode(finer[F.col("mask")]).alias("mask"), "fingerprint", "head")
        rows = rows.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("mask"))).select("mask", "shared", "fingerprint", "head")
        masks = {m | p: [] for m, parts in masks.items() for p in parts}
        for mask in masks:
            free = ~mask & ((1 << 64) - 1)
            masks[mask] = _parts(free, max_bits + 1) if 1 << free.bit_count() > dense and free.bit_count() > max_bits else []
        masks = {m: parts for m, parts in masks.items() if parts}
        large = rows.where(F.col("mask").isin(list(masks))).groupBy("mask", "shared").count().where(F.col("count") > F.lit(dense))
        large = large.select("mask", "shared").checkpoint()
        if large.isEmpty():
            return reduce(DataFrame.unionByName, done, rows)
        large = bounded_broadcast(large, MAX_BROADCAST_GROUPS)
        done.append(rows.join(large, ["mask", "shared"], "left_anti"))
        rows = rows.join(large, ["mask", "shared"], "left_semi")


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, dense: int = DENSE) -> DataFrame:
    """(a, b) from (fingerprint, head), one row per fingerprint: heads to connect so that all links are respected.

    Two fingerprints are linked when they differ in at most ``max_bits`` bits. Each group returns a tree of links
    per connected set, not all its pairs; nothing that the links connect is lost.
    """
    return (
        group_fingerprints(prints, max_bits, dense)
        .repartition("mask", "shared")
        .sortWithinPartitions("mask", "shared")
        .mapInArrow(_joiner(max_bits), "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` has 16 hex digits. ``component_id`` is the smallest key that can be reached over fingerprints
    differing in at most ``max_bits`` bits, the document's own included. Null texts count as empty; texts without
    words have fingerprint zero and are linked like any other. Rows with a null key are kept and lead no group.
    Other columns are ignored; an empty table gives an empty result.
    """
    shared_root(docs.sparkSession)  # makes sure a checkpoint folder is set
    marked = docs.select(F.col(key).alias("doc"), simhash_column(F.col(text), shingle).alias("fingerprint")).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc").alias("head")).checkpoint()
    links = link_fingerprints(prints.where(F.col("head").isNotNull()), max_bits)
    groups = connected_components(links)
    named = prints.join(groups, F.col("head") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "head").alias("component_id")
    )
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return marked.join(named, F.col("fingerprint") == F.col("_print")).select(
        F.col("doc").alias(key), digits.alias("fingerprint"), "component_id"
    )


def run_simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all ``documents`` whose fingerprints of three-word shingles differ in at most two bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
