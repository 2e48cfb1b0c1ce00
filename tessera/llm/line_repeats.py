"""Removal of lines that many documents share.

A line's key is the line without white space at both ends and with ASCII letters in lower case. Keys of at least
``MIN_CHARS`` characters that stand in at least ``MIN_DOCS`` documents lose all their lines, except in the document with
the largest id.

Only hashes move: lines are dealt by ranges of their key's hash and sorted by hash, document and position, so that one
pass over each partition meets the document that keeps a key first and the others after it. The few keys that fill a
large share of all lines would not fit such a pass. They are found with a frequency sketch and counted by partial sums
instead. Which way a key takes does not change its result.

The outcome per document is a keep bitmap in run-length form. Keys are compared by 64 bits of hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text import text_of
from tessera.session import read_table, shared_root

MIN_CHARS = 40
MIN_DOCS = 5
COMMON = 10_000  # keys counted by partial sums; any other has less than 1/COMMON of the lines
TRACKED = 100_000  # keys that the sketch follows
NO_ID = -(1 << 63)

_BLANK = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(hash, doc, body, position, n_lines) of the lines of (doc, text) whose keys are long enough."""
    body = F.xxhash64("text").alias("body")
    lines = docs.select("doc", body, F.split("text", "\n").alias("lines"))
    lines = lines.select("doc", "body", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("position", "line"))
    trimmed = F.btrim("line", F.lit(_BLANK))
    key = F.translate(trimmed, _UPPER, _UPPER.lower())
    lines = lines.where((F.char_length("line") >= F.lit(min_chars)) & (F.char_length(trimmed) >= F.lit(min_chars)))
    return lines.select(F.xxhash64(key).alias("hash"), "doc", "body", "position", "n_lines")


def _most_common(lines: DataFrame) -> DataFrame:
    """(hash): at most ``COMMON`` keys, among them all that hold a large share of the lines."""
    top = lines.agg(F.expr(f"approx_top_k(hash, {COMMON}, {TRACKED})").alias("top"))
    return top.select(F.explode("top.item").alias("hash"))


def _in_order(lines: DataFrame, min_docs: int) -> DataFrame:
    """Lines to drop, found in one pass over lines sorted by key, document (largest first) and position."""
    key = Window.partitionBy("hash")
    order = key.orderBy(F.col("doc").desc(), "position")
    seen = lines.repartitionByRange("hash").withColumns(
        {"keeper": F.first("doc").over(order), "next": ~F.lag("doc").over(order).eqNullSafe(F.col("doc"))}
    )
    counted = seen.withColumn("docs", F.count_if("next").over(key))
    return counted.where((F.col("docs") >= F.lit(min_docs)) & (F.col("doc") != F.col("keeper")))


def _by_partial_sums(lines: DataFrame, min_docs: int) -> DataFrame:
    """Lines to drop among those of at most ``COMMON`` keys."""
    keys = lines.select("hash", "doc").distinct().groupBy("hash")
    keys = keys.agg(F.count("doc").alias("docs"), F.max("doc").alias("keeper")).where(F.col("docs") >= F.lit(min_docs))
    return lines.join(F.broadcast(keys), "hash").where("doc <> keeper")


def kept_runs(dropped: Column, n_lines: Column) -> Column:
    """The lines that stay, as an array of (start, length), from the ascending positions of the others."""
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda at: at + 1))
    ends = F.concat(dropped, F.array(n_lines))
    runs = F.zip_with(starts, ends, lambda start, end: F.struct(start.alias("start"), (end - start).alias("length")))
    return F.filter(runs, lambda run: run["length"] > 0)


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc, body, n_lines, kept) for the documents of (doc, text) that lose lines.

    ``body`` is the hash of the text, which tells texts of the same id apart; ``kept`` lists the runs of lines that stay.
    """
    shared_root(docs.sparkSession)  # makes sure a checkpoint folder is set
    lines = _long_lines(docs, min_chars).checkpoint()
    common = F.broadcast(_most_common(lines))
    rare = _in_order(lines.join(common, "hash", "left_anti"), min_docs)
    often = _by_partial_sums(lines.join(common, "hash", "left_semi"), min_docs)
    columns = ["doc", "body", "n_lines", "position"]
    dropped = rare.select(columns).unionByName(often.select(columns)).groupBy("doc", "body", "n_lines")
    dropped = dropped.agg(F.array_sort(F.collect_set("position")).alias("dropped"))
    return dropped.select("doc", "body", "n_lines", kept_runs(F.col("dropped"), F.col("n_lines")).alias("kept"))


def kept_text(text: Column, kept: Column) -> Column:
    """The kept lines of a text, joined by line feeds; the whole text where ``kept`` is null."""

    def lines_in(lines: Column) -> Column:
        return F.array_join(F.flatten(F.transform(kept, lambda r: F.slice(lines, r["start"] + 1, r["length"]))), "\n")

    split_once = F.transform(F.array(F.split(text, "\n")), lines_in)
    return F.when(kept.isNull(), text).otherwise(F.get(split_once, F.lit(0)))


def drop_shared_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """(key, n_lines, n_dropped, text) for every row of ``docs`` after removing the lines that many documents share.

    A document is an id: rows of one id count once and keep a key together. Rows without an id are one document, smaller
    than any other. Null texts are one empty line, as empty ones are. Other columns are ignored.
    """
    own = docs.select(F.coalesce(F.col(key), F.lit(NO_ID)).alias("doc"), text_of(text).alias("text"))
    maps = keep_bitmaps(own, min_chars, min_docs).select(F.col("doc").alias("_doc"), "body", "kept")
    joined = own.join(maps, (F.col("doc") == F.col("_doc")) & (F.xxhash64("text") == F.col("body")), "left")
    n_lines = (F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("bigint")
    n_kept = F.aggregate("kept", F.lit(0).cast("bigint"), lambda total, run: total + run["length"])
    return joined.select(
        F.when(F.col("doc") != F.lit(NO_ID), F.col("doc")).alias(key),
        n_lines.alias("n_lines"),
        F.coalesce(n_lines - n_kept, F.lit(0).cast("bigint")).alias("n_dropped"),
        kept_text(F.col("text"), F.col("kept")).alias(text),
    )


def run_shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256) of the ``documents`` without the lines that many of them share."""
    cleaned = drop_shared_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
