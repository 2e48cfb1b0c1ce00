"""The corpus pipeline and its steps on small tables made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import mixing, pieces

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string"
PROSE = (
    "The harbour town woke slowly that morning. Fishermen mended their nets while gulls argued over scraps, and the "
    "baker carried warm loaves to the inn. Nobody expected the old lighthouse keeper to visit, yet he came, smiling. "
)


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x") for i, t, s in rows], DOCS)


@pytest.fixture
def odd_docs(spark):
    long_text = " ".join(f"word{i}" for i in range(20_000))
    return _docs(spark, [
        (1, PROSE, "a"), (2, PROSE, "a"), (3, PROSE + "Write to ann@example.com soon.", None), (None, PROSE, "b"),
        (None, None, None), (5, None, "a"), (6, "", "b"), (7, long_text, "b"), (7, long_text, "b"),
    ])


def test_near_copies_leave_one_document(spark, odd_docs):
    left = corpus_pipeline.drop_near_copies(spark, odd_docs, "")
    assert left.columns == odd_docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert sorted(i for i in ids if i is not None) in ([1, 3, 5, 7], [1, 5, 7]) and ids.count(None) == 2


def test_masking_keeps_columns(spark, odd_docs):
    masked = corpus_pipeline.mask_personal_data(spark, odd_docs, "")
    texts = {r.doc_id: r for r in masked.collect()}
    assert masked.columns == odd_docs.columns
    assert texts[3].text == PROSE + "Write to [email] soon." and texts[3].n_chars == len(texts[3].text)
    assert texts[1].text == PROSE and texts[5].text is None


def test_copies_follow_the_mix(spark, odd_docs):
    mix = spark.createDataFrame([(1, 2), (2, 0), (7, 1), (7, 2), (None, 5)], "doc_id long, copies int")
    taken = [r.doc_id for r in mixing.take_copies(odd_docs, mix).collect()]
    assert sorted(taken, key=str) == [1, 1, 7, 7, 7, 7, None, None]


def test_all_stages(spark, odd_docs, tmp_path, monkeypatch):
    # A vocabulary of two pieces and the bytes stands in for a model file.
    codec = pieces.PieceCodec([None] * 256 + [(pieces.SPACE, -1.0), ("th", -2.0)], list(range(256)))
    monkeypatch.setattr(pieces, "load_codec", lambda path=None: codec)
    labels = spark.createDataFrame([(1, 1, 0), (99, None, None)], "doc_id long, quality int, toxic int")
    labels.write.parquet(os.path.join(tmp_path, "labels.parquet"))
    for name, rows in {"some": odd_docs, "none": odd_docs.limit(0)}.items():
        folder = os.path.join(tmp_path, name)
        rows.write.parquet(os.path.join(folder, "documents.parquet"))
        labels.write.parquet(os.path.join(folder, "labels.parquet"))
        encoded = corpus_pipeline.run(spark, folder)
        assert encoded.columns == ["doc_id", "ids", "n_pieces", "restored"]
        assert encoded.where(~F.col("restored")).count() == 0
        assert (encoded.count() > 0) == (name == "some")


def test_texts_that_share_an_id_both_stay(spark):
    other = "A quite different text, made up for the test, that has the same id as the one before it in the table."
    left = corpus_pipeline.drop_near_copies(spark, _docs(spark, [(1, PROSE, "a"), (1, other, "a"), (1, other, "a"), (2, PROSE, "b")]), "")
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, other), (1, PROSE)]
