"""Small linear text models: a bounded labelled sample, sparse features, gradient descent."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.texts import utf8


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, chosen by the hash of ``key``, with their ``weight``.

    ``weight`` is how many rows of the label each chosen one stands for. Rows without a
    label or key are not chosen.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    sizes = rows.groupBy(label).agg(F.count("*").alias("_n"))
    share = F.least(F.lit(1.0), per_label / F.col("_n"))
    return (rows.join(F.broadcast(sizes), label)  # a row per label; the texts stay where they are
            .where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < share * (1 << 30))
            .withColumn("weight", 1 / share).drop("_n"))


class Examples:
    """Sparse feature rows of the labelled sample, gathered on the driver."""

    def __init__(self, rows: DataFrame, target: str, text: str,
                 features: Callable[[bytes], list[tuple[np.ndarray, np.ndarray]]], key: str, least: int = 1):
        """``features`` gives the examples of a text, each as indexes and values; ``rows`` must be a bounded sample.

        Features that fewer than ``least`` examples have are left out.
        """
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                made = [(i, *x) for i, t in enumerate(b.column(3).to_pylist()) for x in features(t)]
                yield pa.RecordBatch.from_arrays(
                    [*b.select([0, 1, 2]).take(pa.array([i for i, _, _ in made], pa.int64())).columns,
                     pa.array([at.astype(np.int32).tobytes() for _, at, _ in made], pa.binary()),
                     pa.array([v.astype(np.float32).tobytes() for _, _, v in made], pa.binary())],
                    ["key", "target", "weight", "at", "value"])

        kind = rows.schema[target].dataType.simpleString()
        got = (rows.select(F.col(key).cast("string").alias("key"), F.col(target).alias("target"),
                           F.col("weight").cast("double"), utf8(text).alias("text"))
               .mapInArrow(run, f"key string, target {kind}, weight double, at binary, value binary")).toArrow()
        got = got.sort_by("key")  # one order, whatever order the tasks ended in
        at = [np.frombuffer(x, np.int32) for x in got["at"].to_pylist()]
        self.n = len(at)
        self.target = got["target"].to_pylist()
        self.weight = got["weight"].to_numpy()
        self.row = np.repeat(np.arange(self.n), [len(x) for x in at])
        self.at = np.concatenate([np.empty(0, np.int32), *at])
        self.value = np.concatenate([np.empty(0, np.float32), *(np.frombuffer(x, np.float32) for x in got["value"].to_pylist())])

        keep = np.bincount(self.at)[self.at] >= least
        self.row, self.at, self.value = self.row[keep], self.at[keep], self.value[keep]

    def scores(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.at] * self.value, self.n)

    def back(self, g: np.ndarray, size: int) -> np.ndarray:
        """Gradient of the weights, given that of the scores."""
        return np.bincount(self.at, g[self.row] * self.value, size)


def descend(gradient: Callable[[np.ndarray], np.ndarray], w: np.ndarray, steps: int = 150, rate: float = 0.1) -> np.ndarray:
    """Full-batch Adam with a rate that falls to zero."""
    m, v = np.zeros_like(w), np.zeros_like(w)
    for k in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w = w - rate * (1 - k / (steps + 1)) * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-8)
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class WordWeights(dict):
    """Weight of every word met so far; computed once, forgotten when the table grows large."""

    def __init__(self, weight: Callable[[bytes], float], limit: int = 1 << 19):
        super().__init__()
        self.weight, self.limit = weight, limit

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self.limit:
            self.clear()
        self[word] = out = self.weight(word)
        return out
