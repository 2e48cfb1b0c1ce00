"""A quality classifier: kernel ridge regression over document statistics, calibrated to a probability.

Random Fourier features turn a Gaussian kernel into a dot product of ``FEATURES`` cosines. Ridge regression on them
needs only sums over the training rows, which each partition adds up by itself. Isotonic regression on rows that
the ridge has not seen then maps its raw scores to the share of good documents at that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table, shared_root

FEATURES = 256
WIDTH = 6.0  # of the kernel, about the distance between two documents in standardised statistics
RIDGE = 1.0
MAX_TRAINING_ROWS = 20_000
TRAINING_TASKS = 8
THRESHOLD = 0.3
FOLDS = 5
GROUPS = {  # bytes that are counted
    "capitals": bytes(range(65, 91)),
    "letters": bytes(range(97, 123)),
    "digits": b"0123456789",
    "stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "bars": b"|",
    "symbols": b"#*$%&<>@^~=_+\\/{}[]",
    "lines": b"\n",
}
CHUNK = 64  # words over which distinct words are counted
STATISTICS = len(GROUPS) + 6


def statistics(text: str | None) -> list[float]:
    """``STATISTICS`` numbers that describe the form of a text, not its subject; all 0 without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    count = len(words)
    if not count:
        return [0.0] * STATISTICS
    histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = [float(histogram[list(group)].sum()) / count for group in GROUPS.values()]
    distinct = sum(len(set(words[i : i + CHUNK])) for i in range(0, count, CHUNK))
    same = sum(a == b for a, b in zip(words, words[1:]))
    short = sum(len(w) == 1 for w in words)
    length = len(data) / count
    return [np.log1p(count), np.log1p(length), *np.log1p(shares), distinct / count, same / count, short / count, histogram[128:].sum() / len(data)]


def statistics_column(text: Column) -> Column:
    """array<double> of ``statistics``."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array((statistics(t.as_py()) for t in texts), pa.list_(pa.float64()))

    return measured(text)


@dataclass
class QualityModel:
    """Scale of the statistics, random directions, ridge weights, and the calibration's steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    share: np.ndarray

    def lift(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of statistics, and a constant."""
        waves = np.cos((rows - self.mean) / self.scale @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack((waves, np.ones(len(rows))))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability that the label is 1."""
        return np.interp(self.lift(rows) @ self.weights, self.raw, self.share)


def isotonic(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres and values of the steps of the rising function nearest to ``labels``; equal scores share a step.

    Each step counts half a good and half a bad row more than it has, so no score is quite certain.
    """
    values, which = np.unique(raw, return_inverse=True)
    steps: list[list[float]] = []  # good rows, rows, sum of scores
    good, rows = np.bincount(which, labels), np.bincount(which)
    for value, g, n in zip(values, good, rows):
        steps.append([g, n, value * n])
        while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    table = np.array(steps)
    return table[:, 2] / table[:, 1], np.maximum.accumulate((table[:, 0] + 0.5) / (table[:, 1] + 1))


def fit_quality_model(labelled: DataFrame, seed: int = 7) -> QualityModel | None:
    """Fit from (measures array<double>, label 0 or 1, fold 0 or 1); None without labelled rows in both folds.

    Fold 0 trains the ridge: each partition sums its products, at most ``TRAINING_TASKS`` matrices reach the driver.
    Fold 1 calibrates. ``labelled`` has a bounded number of rows.
    """
    columns = [F.col("measures")[i] for i in range(STATISTICS)]
    both = labelled.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns], F.countDistinct("fold")).first()
    if both[-1] < 2:
        return None
    mean, scale = np.array(both[:STATISTICS]), np.array(both[STATISTICS:-1])
    random = np.random.default_rng(seed)
    directions = random.normal(size=(STATISTICS, FEATURES)) / WIDTH
    phases = random.uniform(0, 2 * np.pi, FEATURES)
    empty = np.zeros(0)
    model = QualityModel(mean, np.maximum(scale, 1e-3), directions, phases, empty, empty, empty)

    def arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        measures = batch.column(0).flatten().to_numpy().reshape(-1, STATISTICS)
        return model.lift(measures), batch.column(1).to_numpy()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            lifted, labels = arrays(batch)
            total += lifted.T @ np.column_stack((lifted, labels))
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    rows = labelled.select("measures", F.col("label").cast("double"), "fold").coalesce(TRAINING_TASKS)
    parts = rows.where("fold = 0").drop("fold").mapInArrow(sums, "total binary").collect()
    total = sum(np.frombuffer(p[0]).reshape(FEATURES + 1, FEATURES + 2) for p in parts)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])

    held = rows.where("fold = 1").drop("fold").toArrow()
    lifted, labels = zip(*map(arrays, held.to_batches()))
    model.raw, model.share = isotonic(np.concatenate(lifted) @ model.weights, np.concatenate(labels))
    return model


def in_test_fold(key: Column) -> Column:
    """Whether a document is held out: one in ``FOLDS``, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % F.lit(FOLDS) == F.lit(0), F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> QualityModel | None:
    """The model for (key, text) documents and (key, quality) labels.

    Held-out documents and null labels are left out. Of the others, at most ``MAX_TRAINING_ROWS`` are used: those
    with the smallest hash of the key, whatever the order of the table. They are broadcast to find their texts.
    """
    shared_root(docs.sparkSession)  # makes sure a checkpoint folder is set
    usable = labels.where(F.col("quality").isin(0, 1) & F.col(key).isNotNull() & ~in_test_fold(F.col(key)))
    chosen = usable.select(F.col(key).alias("_key"), F.col("quality").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("_key"), "_key", "label").limit(MAX_TRAINING_ROWS)
    fold = F.pmod(F.xxhash64("_key", F.lit("fold")), F.lit(3)) == F.lit(0)
    texts = docs.select(F.col(key), F.col(text).alias("_text")).join(F.broadcast(chosen), F.col(key) == F.col("_key"))
    measured = texts.select(statistics_column(F.col("_text")).alias("measures"), "label", fold.cast("int").alias("fold"))
    return fit_quality_model(measured.checkpoint())


def score_column(text: Column, model: QualityModel | None) -> Column:
    """Probability (double) that a text is good; null counts as empty. Without a model every text gets 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(t.as_py()) for t in texts]).reshape(-1, STATISTICS)
        return pa.array(model.score(rows))

    return scored(text)


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, held_out, score, predicted) for every row of ``docs``; ``predicted`` is 1 from a score of ``THRESHOLD``.

    Scores depend on the text alone. Null and empty texts are scored like any other. Repeated keys stay separate
    rows; other columns are ignored; an empty table gives an empty result.
    """
    model = train_on_labels(docs, labels, key, text)
    scored = docs.select(key, in_test_fold(F.col(key)).alias("held_out"), score_column(F.col(text), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= F.lit(THRESHOLD)).cast("int"))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents`` with a model trained on ``labels``."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
