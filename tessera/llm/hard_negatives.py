"""Mining of hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are scaled to whole numbers, and scores are their exact inner products. Each product of two blocks of vectors is
computed modulo a few small primes in float32, where the sums stay exact, and put together by the Chinese remainder
theorem. Anchors and rows are dealt into blocks of bounded size, every pair of blocks is one group of a co-group, and the
best rows of each group are ranked again across groups.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_root

SCALE = 256
BLOCK = 1 << 14  # anchors and rows in a block
SCORES = 1 << 21  # scores held at a time
DEPTH = 256  # components added up before a sum is reduced
PRIMES = (509, 503, 499, 491, 487, 479, 467)  # the largest whose sums of DEPTH centred products stay below 2**24
LONGEST = float(1 << 28)  # scores of longer vectors might not fit 64 bits when they are compared

_NONE = np.iinfo(np.int64).min


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, exact up to about 2**61."""

    def length(rows: np.ndarray) -> float:
        return float(np.sqrt((rows.astype(np.float64) ** 2).sum(1).max(initial=0)))

    def centred(rows: np.ndarray, prime: int) -> np.ndarray:
        return ((rows + prime // 2) % prime - prime // 2).astype(np.float32)

    bound = 2 * length(left) * length(right) + 2
    scores, modulus = np.zeros((len(left), len(right)), np.int64), 1
    for prime in PRIMES:
        a, b = centred(left, prime), centred(right, prime).T
        rest = np.zeros(scores.shape, np.int32)
        for at in range(0, left.shape[1], DEPTH):
            rest = (rest + (a[:, at : at + DEPTH] @ b[at : at + DEPTH]).astype(np.int32)) % prime
        # the multiple of the modulus that leads from the scores so far to the remainder by this prime
        steps = (rest - scores % prime) * pow(modulus, -1, prime) % prime
        scores += modulus * steps
        modulus *= prime
        if modulus > bound:
            break
    scores[scores > modulus // 2] -= modulus
    return scores


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Rows of whole numbers; shorter ones are filled up with zeros."""
    lists = lists.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lists), int(sizes.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, score) of the ``count`` largest scores in each row, the first of equal ones; clears them."""
    every, found = np.arange(len(scores)), [np.zeros((3, 0), np.int64)]
    for _ in range(min(count, scores.shape[1])):
        column = scores.argmax(1)
        best = np.stack([every, column, scores[every, column]])
        found.append(best[:, best[2] != _NONE])
        scores[every, column] = _NONE
    return tuple(np.concatenate(found, 1))


def _nearest(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """(anchor, other, score): the best ``count`` other rows with the anchor's label in two blocks."""
    ids, labels, vectors = _columns(anchors)
    others, classes, targets = _columns(rows.sort_by("id"))
    found = []
    for label in np.intersect1d(labels, classes):
        inside = np.flatnonzero(classes == label)
        mine = np.flatnonzero(labels == label)
        step = max(1, SCORES // len(inside))
        for part in (mine[at : at + step] for at in range(0, len(mine), step)):
            scores = exact_scores(*_same_width(vectors[part], targets[inside]))
            scores[ids[part, None] == others[inside]] = _NONE
            row, column, score = _best(scores, count)
            found.append((ids[part[row]], others[inside[column]], score))
    return _table(found, ["anchor", "other", "score"])


def _in_window(anchors: pa.Table, rows: pa.Table, count: int, low: int, high: int) -> pa.Table:
    """(anchor, positive, positive_score, other, score): the best ``count`` rows of other labels below each positive."""
    ids, labels, vectors = _columns(anchors)
    others, classes, targets = _columns(rows.sort_by("id"))
    positives, limits = _matrix(anchors["positives"]), _matrix(anchors["limits"])
    known = np.arange(positives.shape[1]) < anchors["positives"].combine_chunks().value_lengths().to_numpy()[:, None]
    found, step = [], max(1, SCORES // max(1, len(others)))
    for part in (slice(at, at + step) for at in range(0, len(ids), step)):
        scores = exact_scores(*_same_width(vectors[part], targets))
        scores[labels[part, None] == classes] = _NONE
        for nth in range(positives.shape[1]):
            positive, limit = positives[part, nth], limits[part, nth]
            fits = (scores >= -(-low * limit // 100)[:, None]) & (scores <= (high * limit // 100)[:, None])
            fits &= known[part, nth, None] & (scores != _NONE)
            some = np.flatnonzero(fits.any(1))
            row, column, score = _best(np.where(fits[some], scores[some], _NONE), count)
            row = some[row]
            found.append((ids[part][row], positive[row], limit[row], others[column], score))
    return _table(found, ["anchor", "positive", "positive_score", "other", "score"])


def _columns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])


def _same_width(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = min(left.shape[1], right.shape[1])
    return left[:, :width], right[:, :width]


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)


def _each_pair(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], function, schema: str) -> DataFrame:
    """``function`` applied to every pair of an anchor block and a row block."""
    own = F.pmod(F.xxhash64("id", "vector"), F.lit(blocks[0])).cast("int").alias("a")
    part = F.pmod(F.xxhash64("vector", "id"), F.lit(blocks[1])).cast("int").alias("b")

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    anchors = anchors.toDF(*anchors.columns)  # both sides may come from one table
    left = anchors.select("*", own, all_of(blocks[1]).alias("b")).groupBy("a", "b")
    right = rows.select("*", all_of(blocks[0]).alias("a"), part).groupBy("a", "b")
    return left.cogroup(right).applyInArrow(function, schema)


def _first(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "other")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(count))


def whole_vectors(rows: DataFrame, key: str, label: str, vector: str, scale: int = SCALE) -> DataFrame:
    """(id, label, vector) with components floor(scale * x), for the rows that can take part; equal rows once."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("double"))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(LONGEST), F.lit(False)))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    own = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    own = own.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), scaled.alias("vector"))
    return own.where(length <= F.lit(LONGEST)).withColumn("vector", F.col("vector").cast("array<int>")).distinct()


def mine_negatives(
    rows: DataFrame,
    anchor: Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): negatives for each anchor's positives.

    ``anchor`` is a condition on the column ``id``. An anchor's positives are its ``positives`` best other rows of the
    same label; each gets the ``negatives`` best rows of other labels that score ``low`` to ``high`` percent of the
    positive. Equal scores are ordered by the smaller id. Rows with a null key, label, vector or component, or with a
    component that is not finite, take no part, nor do vectors longer than 2**28 after scaling, whose scores might not fit
    64 bits. Equal rows count once; where vectors differ in length, the surplus counts as zero.
    """
    shared_root(rows.sparkSession)  # makes sure a checkpoint folder is set
    own = whole_vectors(rows, key, label, vector).checkpoint()
    anchors = own.where(anchor)
    blocks = tuple(max(1, -(-table.count() // BLOCK)) for table in (anchors, own))
    near = _each_pair(anchors, own, blocks, partial(_nearest, count=positives), "anchor bigint, other bigint, score bigint")
    near = _first(near, ["anchor"], positives).groupBy("anchor")
    near = near.agg(F.sort_array(F.collect_list(F.struct("other", "score"))).alias("best"))
    near = near.select("anchor", F.col("best.other").alias("positives"), F.col("best.score").alias("limits"))
    limited = anchors.join(near, F.col("id") == F.col("anchor")).drop("anchor")
    schema = "anchor bigint, positive bigint, positive_score bigint, other bigint, score bigint"
    found = _each_pair(limited, own, blocks, partial(_in_window, count=negatives, low=low, high=high), schema)
    return _first(found, ["anchor", "positive"], negatives).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("other").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
