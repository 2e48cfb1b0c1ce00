"""Prepare a training corpus: drop poor documents and near copies, mask personal data, mix sources, encode.

``STAGES`` lists the steps. Each takes (spark, docs, tables_dir) and returns the documents for the next one, with the
columns they came with; the last returns the encoded mix. Between steps the documents are written as Parquet, so a
step that fails is repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import mixing, pieces, private_data, quality_model, simhash
from tessera.operators.joins import bounded_broadcast
from tessera.session import new_folder, read_table


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the classifier, trained on the table ``labels``, expects to be good."""
    model = quality_model.train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_model.score_column(F.col("text"), model) >= F.lit(quality_model.THRESHOLD))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once if its row is repeated.

    Documents without an id stay, and so does every text of an id that several texts share.
    """
    repeated = docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).count().where("count > 1")
    repeated, own = bounded_broadcast(repeated, 1_000_000), F.col("doc_id") == F.col("_id")
    docs = docs.join(repeated, own, "left_anti").unionByName(
        docs.join(repeated, own, "left_semi").dropDuplicates(["doc_id", "text"])  # only these texts are moved
    )
    kept = simhash.near_duplicates(docs).where("doc_id = component_id").select(F.col("doc_id").alias("_kept"))
    named = docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi")
    return named.unionByName(docs.where("doc_id IS NULL"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", private_data.mask_text(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source has its share of the mix; those without an id stay as they are."""
    return mixing.take_copies(docs, mixing.mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality classifier", drop_poor),
    ("SimHash near-dedup", drop_near_copies),
    ("PII", mask_personal_data),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        folder = new_folder(spark, "corpus")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
