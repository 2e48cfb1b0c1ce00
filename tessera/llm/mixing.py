"""Mixing sources to target weights: how many copies of each document a training mix takes.

Every source gets a target number of words. Its documents would each be taken ``target / source size`` times,
which is rarely a whole number. Pivotal rounding makes it whole: two documents of a source meet, one passes
words to the other at random until it is taken a whole number of times, and the other goes on to the next
meeting. The words taken from the pair never change, so the source as a whole stays at its target.

Meetings happen in small groups whose leftovers meet again, a tree in which no task sees a whole source. A few
documents may hold much of a source's words, so those above ``HEAVY`` of it are rounded first and the others
make up for what that changed. What a source still misses then is at most part of one document, which is much of a
source with few documents; single documents whose size is near the miss are taken once more or once less for it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text import unit, word_count
from tessera.operators.joins import bounded_broadcast
from tessera.session import read_table, shared_root

SHARE = 1.5  # words in the mix per word in the corpus
WEIGHTS = (3, 1, 2)
LIMIT = 2.0  # most copies of a document
HEAVY = 1 / 256
FAN_IN = 64  # documents, on average, that meet in one group
MAX_BROADCAST_SOURCES = 100_000
SETTLING_STEPS = 3  # documents of a source that may change for its last miss


def source_targets(sizes: DataFrame, share: float, weights: tuple[float, ...], limit: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources take the weights in turn, in code point order with null last. A target stops at ``limit`` times the
    source's size, and the excess is shared out again by weight. In order of size per weight, the level that the
    open sources reach is the highest of the levels found by closing the first 0, 1, 2... of them. The windows see
    one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("_turn") + F.lit(1))
    everything = Window.partitionBy()
    ranked = sizes.withColumn("_turn", ((F.row_number().over(order) - F.lit(1)) % F.lit(len(weights))).cast("int"))
    ranked = ranked.select(
        "source",
        "source_size",
        weight.alias("_weight"),
        (F.col("source_size") * F.lit(limit)).alias("_most"),
        (F.sum("source_size").over(everything) * F.lit(share)).alias("_all"),
    )
    closing = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    closed = F.coalesce(F.sum("_most").over(closing.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(closing.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("_level", (F.col("_all") - closed) / open_weight)
    top = F.max("_level").over(everything)
    return levels.select("source", "source_size", F.least(F.col("_most"), top * F.col("_weight")).alias("target"))


def _meet(state: Column, other: Column) -> Column:
    """One meeting. ``state`` holds the document on the move and those settled; ``other`` joins."""
    mover = state["mover"]
    up = F.least((F.lit(1.0) - mover["part"]) * mover["size"], other["part"] * other["size"])
    down = F.least(mover["part"] * mover["size"], (F.lit(1.0) - other["part"]) * other["size"])
    gains = unit(mover["doc"], mover["size"], other["doc"], other["size"]) * (up + down) < down
    words = F.when(gains, up).otherwise(-down)

    def after(doc: Column, change: Column) -> Column:
        part = doc["part"] + change / doc["size"]
        whole = F.when(part < F.lit(1e-9), F.lit(0.0)).when(part > F.lit(1 - 1e-9), F.lit(1.0)).otherwise(part)
        return F.struct(doc["doc"].alias("doc"), doc["size"].alias("size"), whole.alias("part"))

    first, second = after(mover, words), after(other, -words)
    settled = first["part"].isin(0.0, 1.0)
    return F.struct(
        F.when(settled, second).otherwise(first).alias("mover"),
        F.concat(state["settled"], F.array(F.when(settled, first).otherwise(second))).alias("settled"),
    )


def _meetings(rows: DataFrame) -> DataFrame:
    """(source, group, mover, settled) from (source, group, doc, size, part): all meetings of each group."""
    entry = F.struct("doc", "size", "part")
    groups = rows.groupBy("source", "group").agg(F.sort_array(F.collect_list(entry)).alias("_docs"))
    first = F.element_at("_docs", 1)
    start = F.struct(first.alias("mover"), F.slice("_docs", 1, 0).alias("settled"))
    others = F.slice(F.col("_docs"), F.lit(2), F.size("_docs"))
    return groups.select("source", "group", F.aggregate(others, start, _meet).alias("_end")).select(
        "source", "group", "_end.*"
    )


def pivotal_rounding(rows: DataFrame) -> DataFrame:
    """(source, doc, size, whole) from (source, doc, size, part): each part between 0 and 1 becomes 0 or 1.

    ``doc`` is unique and ``size`` a positive double. The sum of ``size * part`` of a source changes only with its
    last leftover, which goes to the nearer end. The choices depend on the documents alone, so reruns agree. Each
    level of the tree is checkpointed; the next is about ``FAN_IN`` times smaller.
    """
    shared_root(rows.sparkSession)  # makes sure a checkpoint folder is set
    counts = rows.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("_rows"))
    groups = counts.select("_source", F.ceil(F.col("_rows") / F.lit(FAN_IN)).alias("_groups")).checkpoint()
    most = groups.agg(F.max("_groups")).first()[0]
    if most is None:  # no rows
        return rows.withColumnRenamed("part", "whole")
    level = _with_source(rows, groups).select(
        "source", F.pmod(F.xxhash64("doc", "size"), F.col("_groups")).alias("group"), "doc", "size", "part"
    )
    settled = []
    for _ in range(1 + math.ceil(math.log(most, FAN_IN) - 1e-9)):
        met = _meetings(level).checkpoint()
        settled.append(met.select("source", F.explode("settled").alias("_doc")).select("source", "_doc.*"))
        above = F.floor(F.col("group") / F.lit(FAN_IN))
        level = met.select("source", above.alias("group"), "mover.*")
    result = level.select("source", "doc", "size", F.round("part").alias("part"))
    for more in settled:
        result = result.unionByName(more)
    return result.withColumnRenamed("part", "whole")


def settle_misses(mix: DataFrame, targets: DataFrame, limit: float, steps: int = SETTLING_STEPS) -> DataFrame:
    """``mix`` (source, doc, size, copies, row) with sources nearer to their target in ``targets`` (_source, target).

    In each step, the document of a source whose size is nearest to the source's miss is taken once more or once less,
    if that brings the source nearer. Copies stay between 0 and ``limit``. Equal distances go by document. ``row`` is
    a stored number that tells repeated and missing keys apart.
    """
    for _ in range(steps):
        taken = mix.groupBy(F.col("source").alias("_of")).agg(F.sum(F.col("copies") * F.col("size")).alias("_taken"))
        misses = targets.join(taken, F.col("_source").eqNullSafe(F.col("_of"))).select(
            "_source", (F.col("target") - F.col("_taken")).alias("_miss")
        )
        step, left = F.signum("_miss"), F.abs(F.abs("_miss") - F.col("size"))
        able = (F.col("copies") + step).between(0, limit) & (left < F.abs("_miss"))
        choice = F.struct(left.alias("left"), "doc", "size", "row", step.alias("step"))
        best = _with_source(mix, misses).where(able).groupBy(F.col("source").alias("_source")).agg(
            F.min(choice).alias("_best")
        )
        change = F.when(F.col("row") == F.col("_best.row"), F.col("_best.step")).otherwise(F.lit(0.0))
        mix = _with_source(mix, best.checkpoint(), "left").select(
            "source", "doc", "size", (F.col("copies") + change).alias("copies"), "row"
        )
    return mix


def mix_sources(
    docs: DataFrame,
    share: float = SHARE,
    weights: tuple[float, ...] = WEIGHTS,
    limit: float = LIMIT,
    key: str = "doc_id",
) -> DataFrame:
    """(key, size, source_size, target, copies, taken) for every row of ``docs`` (key, source, text).

    ``size`` counts words, ``taken = copies * size`` those in the mix; ``copies`` is at most ``limit`` rounded up.
    Documents without words, null texts included, are never taken. A null source is a source. Keys must be
    unique; other columns are ignored; an empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    sized = docs.select(
        F.col(key).alias("doc"), "source", word_count(F.col("text")).cast("double").alias("size")
    ).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, share, weights, limit).withColumnRenamed("source", "_source").checkpoint()
    rows = _with_source(sized, targets)
    is_heavy = F.col("size") > F.col("source_size") * F.lit(HEAVY)
    average = targets.select("_source", F.try_divide("target", "source_size").alias("_ratio"))
    heavy = _copies(rows.where(is_heavy), average).checkpoint()
    done = heavy.groupBy(F.col("source").alias("_done")).agg(
        F.sum("size").alias("_size"), F.sum(F.col("copies") * F.col("size")).alias("_taken")
    )
    rest = targets.join(done, F.col("_source").eqNullSafe(F.col("_done")), "left").na.fill(0.0, ["_size", "_taken"])
    ratio = (F.col("target") - F.col("_taken")) / (F.col("source_size") - F.col("_size"))
    rest = rest.where(F.col("source_size") > F.col("_size")).select(
        "_source", F.greatest(F.lit(0.0), F.least(F.lit(float(limit)), ratio)).alias("_ratio")
    )
    light = _copies(rows.where(~is_heavy & (F.col("size") > F.lit(0))), rest.checkpoint())
    never = sized.where(F.col("size") == F.lit(0)).withColumn("copies", F.lit(0.0))
    rounded = heavy.unionByName(light).unionByName(never.select(heavy.columns))
    rounded = rounded.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    return _with_source(settle_misses(rounded, targets.select("_source", "target"), limit), targets).select(
        F.col("doc").alias(key),
        F.col("size").cast("bigint").alias("size"),
        F.col("source_size").cast("bigint").alias("source_size"),
        "target",
        F.col("copies").cast("int").alias("copies"),
        (F.col("copies") * F.col("size")).cast("bigint").alias("taken"),
    )


def _with_source(rows: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of their source, from a table with one row per ``_source``."""
    same = F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(bounded_broadcast(per_source, MAX_BROADCAST_SOURCES), same, how).drop("_source")


def _copies(rows: DataFrame, ratios: DataFrame) -> DataFrame:
    """(source, doc, size, copies) when each source's documents are taken ``_ratio`` times on average."""
    part = F.col("_ratio") - F.floor("_ratio")
    rounded = pivotal_rounding(_with_source(rows.select("source", "doc", "size"), ratios).select(
        "source", "doc", "size", part.alias("part")
    ))
    return _with_source(rounded, ratios).select(
        "source", "doc", "size", (F.floor("_ratio") + F.col("whole")).alias("copies")
    )


def take_copies(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` with each row repeated as often as ``mix`` (key, copies) says; columns unchanged.

    Rows that share a key are each taken as often as the most taken of them. Rows without a key are taken once.
    """
    copies = mix.groupBy(F.col(key).alias("_mixed")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    joined = docs.join(copies, F.col(key) == F.col("_mixed"))
    repeated = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*[joined[c] for c in docs.columns]).unionByName(docs.where(F.col(key).isNull()))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide how many words of each of the ``documents`` enter a mix of one and a half times the corpus."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("copies")
