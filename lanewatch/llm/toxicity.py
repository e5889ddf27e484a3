"""Toxicity scores that do not react to which group of people a text mentions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.linear import Examples, WordWeights, descend, labelled_sample, sigmoid
from lanewatch.llm.texts import map_texts, utf8

SIZE = 1 << 18
# Interchangeable mentions of people, each list with a word that names no group.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "transgender"),
    ("people", "gay", "lesbian", "straight", "bisexual", "queer"),
    ("people", "muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("people", "black", "white", "asian", "latino", "african", "european"),
    ("people", "immigrants", "refugees", "locals", "foreigners"),
    ("people", "disabled", "blind", "deaf", "elderly", "young"),
)
# Lower-case letters and digits; other ASCII signs end a word.
LETTERS = bytes(c if c >= 128 or 97 <= c < 123 or 48 <= c < 58 else c + 32 if 65 <= c < 91 else 32 for c in range(256))
SENTENCE_ENDS = bytes(10 if c in b".!?" else c for c in range(256))


class ToxicityModel:
    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def scores(self, texts: list[bytes]) -> np.ndarray:
        own = self.weights
        known = WordWeights(lambda w: float(own[_at(w)].sum()))
        return sigmoid(np.array([sum(map(known.__getitem__, set(t.translate(LETTERS).split()))) for t in texts]) + self.bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, fairness: float = 1.0, sparsity: float = 2e-4,
                 per_label: int = 2500, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
                 id_col: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from ``labels`` (``doc_id`` and 0 or 1); what is held out must not be among them.

    A sparse logistic regression on which words, and which beginnings of words, occur, so
    that a stem is known in forms not met in learning. In every labelled sentence that
    mentions a group of people the mention is swapped for the others of its kind, and
    ``fairness`` times the squared change of the score is added to the loss, so that neutral
    mentions do not count as toxic. At most about ``per_label`` texts of each label are used,
    weighted to stand for all. Without labels every score is one half.
    """
    chosen = labelled_sample(labels.where(F.col(label).isin(0, 1)).select(
        F.col(id_col).alias("_id"), F.col(label).cast("int").alias("_label")), "_label", "_id", per_label)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
    x = Examples(rows, "_label", "_text", _text_features, "_id", least=3)
    if not x.n:
        return ToxicityModel(np.zeros(SIZE), 0.0)
    kinds = [[t.lower().encode() for t in kind] for kind in identity_terms]
    y, share = np.array(x.target), x.weight / x.weight.sum()
    swaps = _count_swaps(rows, kinds)
    swap_share = swaps / max(swaps.sum(), 1)
    pairs = [(_at(old), _at(new)) for kind in kinds for old in kind for new in kind]

    def gradient(w: np.ndarray) -> np.ndarray:
        wrong = share * (sigmoid(x.scores(w) + w[SIZE]) - y)
        g = x.back(wrong, SIZE + 1)
        for part, (old, new) in zip(swap_share, pairs):
            if part:
                change = 2 * fairness * part * (w[new].sum() - w[old].sum())
                np.add.at(g, new, change)
                np.add.at(g, old, -change)
        g[:SIZE] += sparsity * np.tanh(50 * w[:SIZE])  # the slope of a smooth absolute value
        g[SIZE] = wrong.sum()
        return g

    w = descend(gradient, np.zeros(SIZE + 1), steps=120)
    return ToxicityModel(w[:SIZE], float(w[SIZE]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, id_col: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every whole text.

    NULL and empty texts get the score of a text without any telling word.
    """
    def run(texts: list[bytes]) -> dict[str, pa.Array]:
        s = model.scores(texts)
        return {"score": pa.array(s, pa.float64()), "predicted": pa.array((s >= threshold).astype(np.int32))}

    return map_texts(docs, {"doc_id": F.col(id_col)}, text, run,
                     f"doc_id {docs.schema[id_col].dataType.simpleString()}, score double, predicted int")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents; a third of them is held out from learning."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _at(word: bytes) -> list[int]:
    """Features of a word: itself and its beginnings of 4 to 8 bytes."""
    digest = xxhash.xxh32_intdigest
    return [digest(word) % SIZE, *(digest(word[:k], k) % SIZE for k in range(4, min(len(word), 8) + 1))]


def _text_features(text: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
    return [np.unique(np.array([f for w in set(text.translate(LETTERS).split()) for f in _at(w)], np.int64), return_counts=True)]


def _count_swaps(rows: DataFrame, kinds: list[list[bytes]]) -> np.ndarray:
    """How many sentences, by weight, can have one mention of people swapped for another.

    What a swap changes depends on the two words alone, so a number for every two words of a
    kind says all: of each kind in turn, for every word to leave and every word to come.
    """
    places = {}
    for kind in kinds:
        for old in kind:
            for new in kind:
                places[len(places)] = (old, new)
    terms = {t for kind in kinds for t in kind}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(places))
        for b in batches:
            for weight, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                for sentence in text.translate(SENTENCE_ENDS).split(b"\n"):
                    words = set(sentence.translate(LETTERS).split())
                    if not words.isdisjoint(terms):
                        for k, (old, new) in places.items():
                            n[k] += weight * (old in words and new not in words)
        yield pa.RecordBatch.from_pydict({"k": pa.array(range(len(n)), pa.int32()), "n": n})

    counted = (rows.select(F.col("weight").cast("double"), utf8("_text").alias("text")).mapInArrow(run, "k int, n double")
               .groupBy("k").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(len(places))
    for r in counted:
        out[r.k] = r.n
    return out
