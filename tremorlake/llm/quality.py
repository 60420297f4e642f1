"""Quality scores from supervised subword embeddings.

Every word, every pair of neighbouring words and every run of three or four
characters is hashed to a row of a table of vectors.  A document is the average of its vectors, and a softmax
layer over that average gives the probability that it is good.  Vectors and
layer are learned together by stochastic gradient descent.

Training reads a bounded sample of labelled documents on the driver.
Scoring reads every whole text where it lies: with the layer fixed, each
table row adds one number to a document's score, and only those numbers,
half a megabyte, travel to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlake.sources.tables import read_table

TABLE_BITS = 17
#: Scores from here on count as good.
GOOD_FROM = 0.3
_ODD = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def features(text: str | None) -> np.ndarray:
    """Table rows of a whole text's words, neighbouring words and runs of 3 and 4 characters."""
    chars = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), "<u4")
    if len(chars) < 3:
        return np.zeros(0, np.uint32)
    mixed = [chars * k for k in _ODD]
    three = mixed[0][:-2] + mixed[1][1:-1] + mixed[2][2:]
    four = three[:-1] + mixed[3][3:]
    letters = chars > 32
    begins = np.flatnonzero(letters[1:] & ~letters[:-1]) + 1
    found = [three, four ^ _ODD[1]]
    if len(begins):
        place = np.arange(len(chars), dtype=np.uint32)
        place -= np.repeat(np.r_[0, begins], np.diff(np.r_[0, begins, len(chars)])).astype(np.uint32)
        spread = np.where(letters, (chars + place * _ODD[2]) * _ODD[0], 0).astype(np.uint32)
        spread ^= spread >> np.uint32(15)
        words = np.add.reduceat(spread, begins, dtype=np.uint32)
        # A word after itself always gives the same difference, so repetition has a vector of its own.
        found += [words ^ _ODD[3], words[1:] - words[:-1]]
    rows = np.concatenate(found)
    rows ^= rows >> np.uint32(16)
    return (rows * _ODD[1]) >> np.uint32(32 - TABLE_BITS)


@dataclass(frozen=True)
class QualityModel:
    """What each table row adds to the log-odds of a good document, and their start."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        rows = features(text)
        odds = self.bias + (float(self.weights[rows].mean()) if len(rows) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def train(texts: list[str | None], good: list[int], dims: int = 16, epochs: int = 6, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit vectors and softmax layer; without examples every score is one half."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dims, 1 / dims, (1 << TABLE_BITS, dims)).astype(np.float32)
    layer, bias = np.zeros((2, dims), np.float32), np.zeros(2, np.float32)
    bags = []
    for text in texts:
        rows, counts = np.unique(features(text), return_counts=True)
        bags.append((rows, (counts / max(1, counts.sum())).astype(np.float32)))
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            rows, share = bags[i]
            mean = np.einsum("i,ij->j", share, vectors[rows])
            out = np.exp(layer @ mean + bias)
            slope = (out / out.sum()).astype(np.float32)
            slope[good[i]] -= 1
            slope *= rate * (1 - step / steps)
            back = slope @ layer
            layer -= np.outer(slope, mean)
            bias -= slope
            # Rows that a text uses often move most; the factor undoes the averaging.
            vectors[rows] -= np.minimum(share * len(rows), 1)[:, None] * back
            step += 1
    return QualityModel(np.einsum("ij,j->i", vectors, layer[1] - layer[0]), float(bias[1] - bias[0]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 3000, max_chars: int = 100_000) -> QualityModel:
    """Learn ``labels.quality`` from at most ``max_rows`` labelled documents of
    at most ``max_chars`` characters, chosen by a hash of their ids.

    Held-out documents, null labels and null ids are never used; of labels
    that disagree about a document, the lower counts."""
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    marks = usable.groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    # Some labelled documents are too long or no longer there.
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.coalesce(F.length("text"), F.lit(0)) <= max_chars)
    sample = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "good").toPandas()
    sample = sample.sort_values(["doc_id", "text"]).drop_duplicates("doc_id")
    return train(sample["text"].tolist(), sample["good"].tolist())


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Score from 0 to 1 of each whole text; null and empty texts get the start value."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for t in texts:
            yield pd.Series([shared.value.score(x) for x in t], dtype="float64")

    return F.pandas_udf(score, T.DoubleType())(text.cast("string"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    A document is predicted good from a score of 0.3."""
    docs = read_table(spark, base, "documents")
    model = fit_quality(docs, read_table(spark, base, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
