"""Detection of periodic runs: stretches of words that repeat themselves with a fixed period.

A run is a stretch in which words ``period`` apart are equal, that cannot be made longer on either side, and that is at
least ``REPEATS`` periods and ``SHORTEST`` words long. Two copies of such a run, laid over each other one period apart,
agree over ``REPEATS - 1`` periods. So periods are searched by size class: for the class from ``low`` on, every run holds
two equal grams of ``(REPEATS - 1) * low`` words one period apart. Grams are indexed, each one is paired with its next
occurrence in the same document, and a pair is extended along its diagonal to both sides. A gram no shorter than the
period returns inside a run after exactly one period, so the next occurrence is the only one that needs a look, and what
is extended has no smaller period. A table of the furthest place covered at each lag skips pairs inside a known run.

Grams are compared by 64 bits of hash, the words of a run exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEATS = 4
SHORTEST = 6
SLICE = 1 << 18  # words searched at a time

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive values, built from hashes of half the length."""

    def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        both = first * np.uint64(0x9E3779B97F4A7C15) + second
        both ^= both >> np.uint64(29)
        return both * np.uint64(0xBF58476D1CE4E5B9)

    hashes, length = codes.astype(np.uint64), 1
    while 2 * length <= size:
        hashes, length = joined(hashes[:-length], hashes[length:]), 2 * length
    if length < size:  # two overlapping halves
        hashes = joined(hashes[: length - size], hashes[size - length :])
    return hashes


def matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading values of two arrays agree."""
    count, step = min(len(left), len(right)), 64
    at = 0
    while at < count:
        differs = left[at : min(at + step, count)] != right[at : min(at + step, count)]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, 2 * step
    return count


def periodic_runs(codes: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of every run in ``codes``, the words of texts of at most ``longest`` words.

    Texts are kept apart by values that occur once.
    """
    low = 1
    while REPEATS * low <= longest:
        size = max((REPEATS - 1) * low, SHORTEST - low)
        if len(codes) <= size:
            return
        hashes = gram_hashes(codes, size)
        order = np.argsort(hashes, kind="stable")
        lags = np.diff(order)
        pairs = np.flatnonzero((hashes[order[1:]] == hashes[order[:-1]]) & (lags >= low) & (lags <= size))
        pairs = pairs[np.argsort(order[pairs], kind="stable")]
        covered: dict[int, int] = {}  # by lag, the end of the last extension
        for at, lag in zip(order[pairs].tolist(), lags[pairs].tolist()):
            if at < covered.get(lag, 0):
                continue
            before = matching(codes[:at][::-1], codes[lag : at + lag][::-1])
            after = matching(codes[at:], codes[at + lag :])
            covered[lag] = at + after
            if before + after + lag >= max(SHORTEST, REPEATS * lag):
                yield at - before, before + after + lag, lag
        low = size + 1


def _slices(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of each text, for as many texts at a time as have about ``SLICE`` words."""
    held, size = [], 0
    for text in texts.cast(pa.binary()):
        held.append((text.as_py() or b"").split())
        size += len(held[-1])
        if size >= SLICE:
            yield held
            held, size = [], 0
    yield held


def _search(texts: list[list[bytes]]) -> Iterator[tuple[list[tuple], bytes]]:
    """The runs of each text, by start and period, and its words after collapsing them."""
    known: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts], np.int64)
    codes = np.empty(int(sizes.sum()) + len(texts), np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    for at, words in zip(begins.tolist(), texts):
        codes[at : at + len(words)] = [known.setdefault(word, len(known)) for word in words]
    codes[begins + sizes] = -1 - np.arange(len(texts))
    runs: list[list[tuple]] = [[] for _ in texts]
    for start, length, period in periodic_runs(codes, int(sizes.max())):
        text = int(np.searchsorted(begins, start, "right")) - 1
        runs[text].append((start - int(begins[text]), length, period))
    for words, found in zip(texts, runs):
        found.sort(key=lambda run: (run[0], run[2]))
        kept, at = [], 0
        for start, end in sorted((start + period, start + length) for start, length, period in found):
            kept += words[at:start]
            at = max(at, end)
        yield found, b" ".join(kept + words[at:])


def _collapsed(texts: pa.Array) -> pa.Array:
    runs, ends, kept = [], [0], []
    for part in _slices(texts):
        for found, words in _search(part) if part else ():
            runs += found
            ends.append(len(runs))
            kept.append(words)
    columns = np.array(runs, np.int64).reshape(-1, 3).T
    found = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)
    return pa.StructArray.from_arrays([lists, pa.array(kept, pa.binary()).cast(pa.string())], names=["runs", "collapsed"])


def collapse_runs(text: Column) -> Column:
    """struct(runs, collapsed) of a text: its periodic runs, and its words with each run cut to its first period.

    ``runs`` are (start, length, period) in words, by start and period. A word goes if any run holds it after that
    run's first period. The words that stay are joined by one space. Null and empty texts have no words and no runs.
    """
    return F.arrow_udf(_collapsed, f"struct<runs: {_RUNS}, collapsed: string>")(text)


def strongest(runs: Column) -> Column:
    """struct(start, length, period) of the run with the most periods, null if there is none.

    Of equal ones the first counts, then the one of the smaller period. Exact for texts of up to 2**26 words.
    """
    ranked = F.transform(
        runs, lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length"))
    )
    best = F.array_max(ranked)
    return F.when(
        best.isNotNull(),
        F.struct((-best["col2"]).alias("start"), best["length"].alias("length"), (-best["col3"]).alias("period")),
    )


def run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: how many periodic runs its text has, the strongest of them, and digests.

    Returns (key, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256). ``exponent_milli`` is
    the length in thousandths of the period. ``runs_sha256`` covers one line ``start,length,period`` per run,
    ``collapsed_sha256`` the text that is left. Texts without a run have four nulls; repeated and null keys are kept as
    they are, and other columns are ignored.
    """
    found = docs.select(F.col(key), collapse_runs(F.col(text)).alias("_found"))
    found = found.select(key, F.col("_found.runs").alias("_runs"), F.col("_found.collapsed").alias("_text"))
    lines = F.transform("_runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("_best", strongest(F.col("_runs")))
    return best.select(
        key,
        F.size("_runs").cast("bigint").alias("n_runs"),
        "_best.start",
        "_best.length",
        "_best.period",
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("_text", 256).alias("collapsed_sha256"),
    )
