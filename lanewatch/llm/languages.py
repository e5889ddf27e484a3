"""Language identification with error-correcting output codes over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.linear import Examples, descend, labelled_sample, sigmoid
from lanewatch.llm.texts import map_texts

SIZE = 1 << 12
TOGETHER = 2048  # sampled texts whose features are laid out at a time
UNKNOWN = "und"
# Letters in lower case; everything else that is ASCII becomes a gap. UTF-8 bytes above 127 stay.
LETTERS = np.array([c if c >= 128 or 97 <= c < 123 else c + 32 if 65 <= c < 91 else 0 for c in range(256)], np.uint32)


def codewords(classes: int, bits: int = 31, seed: int = 7) -> np.ndarray:
    """A row of +1/-1 bits per class, far apart from each other.

    With few classes these are all ways to split them in two; otherwise the best of many
    random codes, by its smallest distance between two rows.
    """
    if classes < 2:
        return np.ones((classes, 0))
    if 2 ** (classes - 1) - 1 <= bits:
        splits = [(1, *rest) for rest in product((1, -1), repeat=classes - 1)][1:]
        return np.array(splits, float).T
    rng = np.random.default_rng(seed)
    draws = (rng.choice((-1.0, 1.0), (classes, bits)) for _ in range(200))
    agree = lambda c: (c @ c.T - 2 * bits * np.eye(classes)).max()
    return min(draws, key=lambda c: agree(c) + bits * (np.abs(c.sum(axis=0)) == classes).sum())


class LanguageModel:
    """One weight row per codeword bit, and the reliability of each bit."""

    def __init__(self, names: list[str], weights: np.ndarray, trust: np.ndarray):
        self.names, self.weights, self.trust = names, weights, trust
        self.codes = codewords(len(names))

    def predict(self, text: bytes) -> tuple[str, float, float]:
        """Language, its probability, and its lead over the next one."""
        if not self.names or not _has_letter(text):
            return UNKNOWN, 0.0, 0.0
        margins = trigrams(text) @ self.weights
        loss = (np.logaddexp(0, -self.codes * margins) * self.trust).sum(axis=1)
        p = np.exp(loss.min() - loss)
        p /= p.sum()
        order = np.argsort(-p, kind="stable")
        return self.names[order[0]], float(p[order[0]]), float(p[order[0]] - (p[order[1]] if len(p) > 1 else 0))


def fit_languages(docs: DataFrame, learn: Column, per_language: int = 1000, penalty: float = 1e-5,
                  id_col: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn every language that occurs in ``lang`` among the rows where ``learn`` holds.

    Each bit of the codewords has a binary classifier of its own. At most about
    ``per_language`` whole texts of each language are used. Rows without language or text
    teach nothing.
    """
    rows = docs.where(learn & F.col(text).isNotNull()).select(F.col(id_col).alias("_id"), F.col(text).alias("_text"),
                                                             F.col(lang).alias("_lang"))
    x = Examples(labelled_sample(rows, "_lang", "_id", per_language), "_lang", "_text", _sparse_trigrams, "_id")
    names = sorted(set(x.target))
    codes = codewords(len(names))
    if not codes.shape[1]:
        return LanguageModel(names, np.zeros((SIZE, 0)), np.zeros(0))
    sign = codes[np.searchsorted(names, x.target)].astype(np.float32)
    edges = np.searchsorted(x.row, np.arange(0, x.n + TOGETHER, TOGETHER))

    def blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """A few rows of features at a time, with their codewords."""
        for k, (lo, hi) in enumerate(zip(edges, edges[1:])):
            own = sign[k * TOGETHER:(k + 1) * TOGETHER]
            dense = np.zeros((len(own), SIZE), np.float32)
            dense[x.row[lo:hi] - k * TOGETHER, x.at[lo:hi]] = x.value[lo:hi]
            yield dense, own

    def gradient(w: np.ndarray) -> np.ndarray:
        w = w.reshape(SIZE, -1)
        return (sum(f.T @ (-own * sigmoid(-own * (f @ w))) for f, own in blocks()) / x.n + penalty * w).ravel()

    w = descend(gradient, np.zeros(SIZE * codes.shape[1], np.float32), steps=60, rate=0.5).reshape(SIZE, -1)
    right = sum(((f @ w) * own > 0).sum(axis=0) for f, own in blocks()) / x.n
    trust = np.log((right + 0.01) / (1.01 - right)).clip(0.01)
    return LanguageModel(names, w, trust / trust.mean())


def identify(docs: DataFrame, model: LanguageModel, ambiguous: float = 0.2, id_col: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` of every whole text.

    The language is the one whose codeword is nearest by summed classifier losses, each bit
    weighted by its reliability; it is ``ambiguous`` if it leads the next one by less than
    that share. NULL texts and texts without a letter are ``und`` with score 0.
    """
    def run(texts: list[bytes]) -> dict[str, pa.Array]:
        found = [model.predict(t) for t in texts]
        return {"lang_pred": pa.array([f[0] for f in found], pa.string()), "score": pa.array([f[1] for f in found], pa.float64()),
                "ambiguous": pa.array([f[2] < ambiguous for f in found], pa.bool_())}

    return map_texts(docs, {"doc_id": F.col(id_col)}, text, run,
                     f"doc_id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of all documents; a fifth of them is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify(docs, fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def trigrams(text: bytes) -> np.ndarray:
    """Hashed shares of three-byte sequences, as square roots; runs of gaps count for little."""
    c = LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)]
    h = (c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA77) + c[2:] * np.uint32(0xC2B2AE3D))
    n = np.bincount((h ^ h >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(20), minlength=SIZE)
    n[0] = 0  # three gaps
    return np.sqrt(n / max(n.sum(), 1))


def _sparse_trigrams(text: bytes) -> list[tuple[np.ndarray, np.ndarray]]:
    x = trigrams(text)
    at = np.flatnonzero(x)
    return [(at, x[at])]


def _has_letter(text: bytes) -> bool:
    ascii_letters = LETTERS[np.frombuffer(text, np.uint8)]
    if ((ascii_letters > 0) & (ascii_letters < 128)).any():
        return True
    return any(map(str.isalpha, text.decode("utf-8", "ignore")))
