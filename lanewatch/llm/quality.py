"""Text quality grades by ordinal regression with a cumulative logit link."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.linear import Examples, WordWeights, descend, labelled_sample, sigmoid
from lanewatch.llm.texts import map_texts

SIZE = 1 << 18
REPEAT = 0  # the feature of a word that follows itself
# Character classes of a word's shape: lower case, upper case, digits; other signs stand for themselves.
SHAPE = bytes(97 if 97 <= c < 123 or c >= 128 else 65 if 65 <= c < 91 else 48 if 48 <= c < 58 else c for c in range(256))
RUNS = re.compile(rb"(.)\1+", re.DOTALL)


class GradeModel:
    """Shared word weights and one threshold below each grade above the lowest."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def tails(self, texts: list[bytes]) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ...; a row per text."""
        own = self.weights
        known = WordWeights(lambda w: float(own[_features(w)].sum()))
        scores = []
        for t in texts:
            words = t.split()
            s = sum(map(known.__getitem__, words)) + own[REPEAT] * _repeats(words)
            scores.append(s / math.sqrt(max(len(words), 1)))
        return sigmoid(np.array(scores)[:, None] - self.thresholds[None, :])


def fit_grades(docs: DataFrame, grades: DataFrame, levels: int, per_grade: int = 2000, penalty: float = 1e-4,
               id_col: str = "doc_id", text: str = "text") -> GradeModel:
    """Learn from ``grades`` (``doc_id``, ``grade`` from 0 to ``levels`` - 1).

    The weights are shared by all grades; only the ordered thresholds differ. At most about
    ``per_grade`` texts of each grade are used, weighted to stand for all. Grades outside
    the range are ignored; without any, every tail probability is one half.
    """
    valid = grades.select(F.col(id_col).alias("_id"), F.col("grade").cast("int").alias("grade")).where(
        F.col("grade").between(0, levels - 1))
    chosen = labelled_sample(valid, "grade", "_id", per_grade)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    x = Examples(rows, "grade", "_text", _text_features, "_id", least=2)
    cuts = levels - 1
    if not x.n:
        return GradeModel(np.zeros(SIZE), np.zeros(cuts))
    y, share = np.array(x.target), x.weight / x.weight.sum()

    def thresholds(w: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([w[SIZE:SIZE + 1], np.exp(w[SIZE + 1:])]))

    def gradient(w: np.ndarray) -> np.ndarray:
        s, cut = x.scores(w), thresholds(w)
        below = np.hstack([np.zeros((x.n, 1)), sigmoid(cut[None, :] - s[:, None]), np.ones((x.n, 1))])
        lo, hi = below[np.arange(x.n), y], below[np.arange(x.n), y + 1]
        p = np.maximum(hi - lo, 1e-12)
        by_cut = np.zeros(levels + 1)
        np.add.at(by_cut, y + 1, -share * hi * (1 - hi) / p)
        np.add.at(by_cut, y, share * lo * (1 - lo) / p)
        tail_sums = np.cumsum(by_cut[1:-1][::-1])[::-1]  # a step moves every threshold from there on
        steps = np.concatenate([tail_sums[:1], tail_sums[1:] * np.exp(w[SIZE + 1:])])
        return np.concatenate([x.back(share * (1 - hi - lo), SIZE) + penalty * w[:SIZE], steps])

    w = descend(gradient, np.zeros(SIZE + cuts), steps=120)
    return GradeModel(w[:SIZE], thresholds(w))


def grade_texts(docs: DataFrame, model: GradeModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``tails`` (P(grade >= 1), P(grade >= 2), ...) of every whole text.

    NULL and empty texts get what the thresholds alone say; repeated rows are graded each
    time; other columns are ignored.
    """
    def run(texts: list[bytes]) -> dict[str, pa.Array]:
        p = model.tails(texts)
        return {"expected_grade": pa.array(p.sum(axis=1)), "tails": pa.array(p.tolist(), pa.list_(pa.float64()))}

    return map_texts(docs, {"doc_id": F.col(id_col)}, text, run,
                     f"doc_id {docs.schema[id_col].dataType.simpleString()}, expected_grade double, tails array<double>")


def label_grades(labels: DataFrame) -> DataFrame:
    """Three grades from quality and toxicity marks: 0 poor, 1 well written but toxic, 2 good.

    A row without a quality mark has no grade; one without a toxicity mark counts as not toxic.
    """
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(
        F.col("toxic") == 1, 1).otherwise(2)).alias("grade"))


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade, tail probabilities and selection of all documents."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    graded = grade_texts(docs, fit_grades(docs, label_grades(labels), 3))
    return graded.select("doc_id", "expected_grade", F.col("tails")[0].alias("p_usable"), F.col("tails")[1].alias("p_good"),
                         (F.col("tails")[0] >= 0.5).alias("selected"))


def _features(word: bytes) -> list[int]:
    """Hashed features of one word: itself, and its shape with runs of one class shortened."""
    shape = RUNS.sub(rb"\1", word.translate(SHAPE))
    return [1 + xxhash.xxh32_intdigest(word.lower()) % (SIZE - 1), 1 + xxhash.xxh32_intdigest(shape, 7) % (SIZE - 1)]


def _repeats(words: list[bytes]) -> int:
    return sum(map(bytes.__eq__, words, words[1:]))


def _text_features(text: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
    words = text.split()
    at, n = np.unique(np.array([REPEAT] * _repeats(words) + [f for w in words for f in _features(w)], np.int64), return_counts=True)
    return [(at, n / math.sqrt(max(len(words), 1)))]
