"""Removal of passages that repeat earlier text, in the same document or another.

A window is ``WINDOW`` consecutive words. Where a window's words also start earlier in the corpus (a smaller
document id, or an earlier place in the same document), they are removed. The search uses FM-indexes, one per
shard. A document is not compared with every shard: each window belongs to the shard that its smallest hash of
``ANCHOR`` consecutive words names, so equal windows always meet. Neighbouring windows mostly share that hash and
travel together as one piece of text. Pieces whose hash occurs once in the corpus cannot repeat and stay at home.
Where a common phrase gives more than ``COMMON`` pieces the same hash, their windows travel alone, each to the shard
that the hash of all its words names, so no shard grows with the number of places where a phrase stands.

Words are compared by 32 bits of their hash, 640 bits for a window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.fm_index import FmIndex
from tessera.llm.text import text_of, words
from tessera.operators.joins import bounded_broadcast
from tessera.session import read_table

WINDOW = 20
ANCHOR = 6
PIECE = 40  # most windows in a piece
SLICE = 1 << 20  # words cut into pieces at a time
INDEX = 1 << 19  # words in an index before the next anchor starts a new one
COMMON = 1 << 14  # most pieces with one anchor that are kept together
REMEMBERED = 1 << 19  # pieces a task remembers to recognise equal ones
NO_ID = -(1 << 63)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive values."""
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(runs) + i]
    runs ^= runs >> np.uint64(31)
    return runs * np.uint64(0xD6E8FEB86659FD93)


def cut_pieces(hashes: np.ndarray, document: np.ndarray, window: int = WINDOW, anchor: int = ANCHOR):
    """(start, windows, anchor hash, periodic) of each piece of a run of word hashes.

    ``document`` numbers the documents of the words. A piece may be periodic, that is, hold a window twice, only if
    one of its hashes returns within a window's length.
    """
    count = len(hashes) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    grams = run_hashes(hashes, anchor)
    wide, reach = grams, 1  # the smallest of ``reach`` hashes
    while 2 * reach <= window - anchor + 1:
        wide, reach = np.minimum(wide[:-reach], wide[reach:]), 2 * reach
    shift = window - anchor + 1 - reach
    smallest = np.minimum(wide[:count], wide[shift : count + shift])
    whole = document[:count] == document[window - 1 :]
    new = np.ones(count, bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (document[1:count] != document[: count - 1])
    runs = np.flatnonzero(new)
    inside = np.arange(count) - np.repeat(runs, np.diff(np.append(runs, count)))
    starts = np.flatnonzero(whole & (inside % PIECE == 0))
    ends = np.flatnonzero(whole & np.append(~whole[1:] | (inside[1:] % PIECE == 0), True))
    returns = np.zeros(len(grams) + 1, np.int64)
    for distance in range(1, min(window, len(grams))):
        returns[1:-distance] |= grams[:-distance] == grams[distance:]
    returns = np.cumsum(returns)
    periodic = returns[np.minimum(ends + window - anchor + 1, len(grams))] > returns[starts]
    return starts, ends - starts + 1, smallest[starts], periodic


def _slices(ids: np.ndarray, lists: pa.Array) -> Iterator[tuple]:
    """(first row, hashes, document numbers, offsets) for runs of rows with about ``SLICE`` words."""
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
    row = 0
    while row < len(ids):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE, "right")) - 1)
        sizes = np.diff(offsets[row : end + 1])
        yield row, values[offsets[row] : offsets[end]], np.repeat(np.arange(end - row), sizes), offsets[row:end] - offsets[row]
        row = end


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, hashes) to (doc, start, anchor, times), one row per piece; ``times`` is 2 if it may be periodic."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for row, hashes, document, offsets in _slices(ids, batch.column(1)):
            starts, _, anchors, periodic = cut_pieces(hashes, document)
            place = document[starts]
            columns = [ids[row + place], (starts - offsets[place]).astype(np.int32), anchors.view(np.int64), 1 + periodic]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["doc", "start", "anchor", "times"])


def _single_windows(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray, anchors: np.ndarray, common: np.ndarray):
    """(start, words, anchor) of pieces after cutting the ``common`` ones into their windows."""
    times = np.where(common, counts - WINDOW + 1, 1)
    piece = np.repeat(np.arange(len(starts)), times)
    starts = starts[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(times) - times, times)
    alone = common[piece]
    anchors = anchors[piece]
    anchors[alone] = run_hashes(hashes, WINDOW)[starts[alone]]
    return starts, np.where(alone, WINDOW, counts[piece]), anchors


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, hashes, starts, common) to (anchor, doc, start, size, words) for the pieces at the given starts.

    Those whose start is in ``common`` too are cut into windows. ``words`` is null where the task has seen an equal
    piece with an earlier place: all of it is a repeat, and as it need not meet others, its anchor is its document.
    """

    def places(lists: pa.Array, row: int, offsets: np.ndarray) -> np.ndarray:
        ends, last = lists.offsets.to_numpy(), row + len(offsets)
        values = lists.values.to_numpy(zero_copy_only=False)[ends[row] : ends[last]]
        return np.repeat(offsets, np.diff(ends[row : last + 1])) + values

    seen: dict[bytes, tuple] = {}
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for row, hashes, document, offsets in _slices(ids, batch.column(1)):
            starts, counts, anchors, _ = cut_pieces(hashes, document)
            some = np.isin(starts, places(batch.column(2), row, offsets))
            starts, counts, anchors = starts[some], counts[some] + WINDOW - 1, anchors[some]
            common = np.isin(starts, places(batch.column(3), row, offsets))
            if common.any():
                starts, counts, anchors = _single_windows(hashes, starts, counts, anchors, common)
            place = document[starts]
            docs, inside = ids[row + place], starts - offsets[place]
            raw, texts = hashes.astype(np.uint32).tobytes(), []
            for at, size, doc, start in zip(starts.tolist(), counts.tolist(), docs.tolist(), inside.tolist()):
                piece = raw[4 * at : 4 * (at + size)]
                digest, own = xxhash.xxh3_128_digest(piece), (doc, start)
                if seen.get(digest, own) < own:
                    texts.append(None)
                else:
                    texts.append(piece)
                    seen[digest] = own
            if len(seen) > REMEMBERED:  # forgetting only sends more pieces to the shards
                seen.clear()
            anchors = np.where([t is None for t in texts], docs, anchors.view(np.int64))
            columns = [anchors, docs, inside.astype(np.int32), counts.astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(texts, pa.binary())], names=["anchor", "doc", "start", "size", "words"]
            )


def repeated_spans(pieces: list[tuple], window: int = WINDOW) -> Iterator[tuple]:
    """(doc, start, end) of repeated words in (doc, start, words) pieces, which are ordered by anchor and place.

    Equal pieces are one entry of the index. The others are streamed through it window by window.
    """
    known: set[bytes] = set()
    kept = []
    for doc, start, text in pieces:
        if text in known:
            yield doc, start, start + len(text) // 4
        else:
            known.add(text)
            kept.append((doc, start, text))
    if len(kept) < 2 and not any(len(x[2]) > 4 * window for x in kept):
        return
    sizes = np.array([len(x[2]) // 4 for x in kept])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    values = np.frombuffer(b"\0\0\0\0".join([*(x[2] for x in kept), b""]), np.uint32)
    symbols = np.unique(values, return_inverse=True)[1] + 1
    symbols[begins + sizes] = 0  # between the pieces
    counts = sizes - window + 1
    piece = np.repeat(np.arange(len(kept)), counts)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = begins[piece] + inside
    again = np.flatnonzero(FmIndex(symbols, window).first_places(places, window) < places)
    if not len(again):
        return
    cut = np.flatnonzero(np.diff(places[again]) != 1) + 1
    for first, last in zip(again[np.append(0, cut)], again[np.append(cut, len(again)) - 1]):
        doc, start, _ = kept[piece[first]]
        yield doc, start + int(inside[first]), start + int(inside[last]) + window


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces sorted by anchor and place to spans (doc, start, end) of repeated words."""

    def batch_of(spans: list[tuple]) -> pa.RecordBatch:
        docs, starts, ends = zip(*spans) if spans else ((), (), ())
        arrays = [pa.array(docs, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
        return pa.RecordBatch.from_arrays(arrays, names=["doc", "start", "end"])

    held, size, previous = [], 0, (None, None, None)
    for batch in batches:
        spans = []
        for anchor, doc, start, count, text in zip(*(c.to_pylist() for c in batch.columns)):
            if text is None:
                spans.append((doc, start, start + count))
                continue
            if (anchor, doc, start) == previous:  # the same place of a row that is there twice
                continue
            if anchor != previous[0] and size > INDEX:
                spans += repeated_spans(held)
                held, size = [], 0
            held.append((doc, start, text))
            size, previous = size + count, (anchor, doc, start)
        yield batch_of(spans)
    yield batch_of(list(repeated_spans(held)))


def shard_pieces(docs: DataFrame) -> DataFrame:
    """(anchor, doc, start, size, words): the pieces of (doc, text) that may repeat; equal windows share an anchor."""
    hashes = F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes")
    known = F.col("doc") != F.lit(NO_ID)
    anchors = docs.select("doc", hashes).where(known).mapInArrow(_anchors, "doc bigint, start int, anchor bigint, times bigint")
    several = anchors.groupBy("anchor").agg(F.sum("times").alias("_times")).where("_times > 1")
    common = F.when(F.col("_times") > F.lit(COMMON), F.col("start"))
    starts = anchors.join(several.hint("shuffle_hash"), "anchor").groupBy(F.col("doc").alias("_doc"))
    starts = starts.agg(F.collect_list("start").alias("starts"), F.collect_list(common).alias("common"))
    return (
        docs.join(starts, F.col("doc") == F.col("_doc"))
        .select("doc", hashes, "starts", "common")
        .mapInArrow(_pieces, "anchor bigint, doc bigint, start int, size int, words binary")
    )


def find_repeats(docs: DataFrame) -> DataFrame:
    """(doc, start, end): spans of words of (doc, text) that repeat earlier text; spans may overlap."""
    return (
        shard_pieces(docs)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc", "start")
        .mapInArrow(_search, "doc bigint, start int, end int")
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """struct(n_words, n_removed, kept) of a text and an array of (start, end) word spans, null for none."""

    @F.arrow_udf("n_words bigint, n_removed bigint, kept_sha256 string")
    def cleaned(texts: pa.Array, removed: pa.Array) -> pa.Array:
        rows = []
        for value, parts in zip(texts, removed):
            found = (value.as_py() or "").encode("utf-8", "surrogatepass").split()
            kept, at = [], 0
            for part in sorted((p["start"], p["end"]) for p in parts.as_py() or ()):
                kept += found[at : part[0]]
                at = max(at, part[1])
            kept += found[at:]
            digest = hashlib.sha256(b" ".join(kept)).hexdigest()
            rows.append({"n_words": len(found), "n_removed": len(found) - len(kept), "kept_sha256": digest})
        return pa.array(rows, pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "kept_sha256": pa.string()}))

    return cleaned(text, spans)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_removed, kept_sha256) for every row of ``docs`` after removing repeated passages.

    Every occurrence of a passage but the first goes, wherever it stands. Null texts have no words, texts shorter
    than a window stay whole, and rows with a null key are left as they are. Equal rows are one document and stay
    equal. Of several texts with one key, one is searched and the others stay whole. Other columns are ignored; an empty
    table gives an empty result.
    """
    own = docs.select(F.coalesce(F.col(key), F.lit(NO_ID)).alias("doc"), text_of(text).alias("text"))
    body = F.xxhash64("text")
    clashing = own.where(F.col("doc") != F.lit(NO_ID)).groupBy(F.col("doc").alias("_id"))
    clashing = clashing.agg(F.min(body).alias("_body"), F.max(body).alias("_last")).where("_body <> _last").drop("_last")
    clashing, same = bounded_broadcast(clashing, 1_000_000), F.col("doc") == F.col("_id")
    whole = own.join(clashing, same).where(F.col("_body") != body).select("doc", "text")
    searched = own.join(clashing, same & (F.col("_body") != body), "left_anti")
    spans = find_repeats(searched).groupBy(F.col("doc").alias("_doc"))
    spans = spans.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = searched.join(spans, F.col("doc") == F.col("_doc"), "left").unionByName(whole, allowMissingColumns=True)
    doc = F.when(F.col("doc") != F.lit(NO_ID), F.col("doc")).alias(key)
    return joined.select(doc, remove_spans(F.col("text"), F.col("spans")).alias("_done")).select(key, "_done.*")


def run_repeat_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage of 20 words or more from the ``documents`` that an earlier place already has."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
