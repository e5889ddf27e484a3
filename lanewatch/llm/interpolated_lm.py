"""Text scores from an interpolated bigram language model learned from the corpus itself.

The model is deleted interpolation: the maximum-likelihood bigram, unigram and uniform
estimates are mixed with weights that depend on how often the preceding word was seen, and
the weights are learned by expectation-maximisation on held-out counts (every learning
document in turn is deleted from the counts and predicted by the rest).

Distinct bigrams grow with the corpus, so no count table is ever broadcast. Texts are cut
into blocks of whole documents; a block asks, for each range of n-gram hashes, how often its
n-grams occur in all learning documents; one task per range adds up what the blocks counted
and answers each of them. What moves is one sorted hash and count per distinct n-gram of a
block, instead of a row per word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.texts import utf8
from lanewatch.session import materialize_at, release

END = b" end"  # a word never holds a space
START_KEY = np.uint64(0x9E3779B97F4A7C15)
BLOCK_TOKENS = 1 << 19
RANGE_TOKENS = 1 << 21
STEPS = 4  # probabilities are binned by quarter octaves while the weights are learned
BINS = 128


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by a bigram model learned from the rows where ``learn`` holds.

    Returns one row per input row: ``doc_id``, ``held_out`` (not learned from), ``n_tokens``
    (words and one end), ``n_known`` (tokens seen in learning), ``train_tokens``,
    ``base_score`` (add-one unigram log10 probability) and ``score`` (the interpolated
    model's log10 probability of the text). A NULL or empty text is just its end. A NULL
    ``learn`` counts as held out. Repeated rows are scored, and learned from, each time. With
    nothing to learn from, only the uniform part is left. N-grams are told apart by 64-bit
    hashes.
    """
    spark = docs.sparkSession
    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         F.coalesce(learn, F.lit(False)).alias("learn"), utf8(text).alias("text"))
    blocks, blocks_at = materialize_at(picked.mapInArrow(
        _blocks, "block string, ids array<long>, learn array<boolean>, lengths binary, words binary, tokens binary, n long"))
    ranges = max(1, -(-(blocks.agg(F.sum("n")).first()[0] or 0) // RANGE_TOKENS))
    asked = blocks.mapInArrow(_ask(ranges), "gram int, part int, block string, keys binary, counts binary")
    answers, answers_at = materialize_at(asked.groupBy("gram", "part").applyInArrow(
        _answer, "gram int, part int, block string, totals binary, tokens long, distinct long"))
    size = answers.where("block IS NULL").agg(F.sum("tokens"), F.sum("distinct")).first()
    total, distinct = size[0] or 0, size[1] or 0
    starts = blocks.agg(F.sum(F.size(F.filter("learn", lambda x: x)))).first()[0] or 0
    counted, _ = materialize_at(
        blocks.groupBy("block").cogroup(answers.where("block IS NOT NULL").groupBy("block"))
        .applyInArrow(_count(total, starts), "ids array<long>, learn array<boolean>, lengths binary, "
                                                "own binary, pairs binary, cells array<long>, events array<long>"))
    release(spark, blocks_at)
    release(spark, answers_at)
    cells = (counted.select(F.explode(F.arrays_zip("cells", "events")).alias("e"))
             .groupBy("e.cells").agg(F.sum("e.events").alias("n")).collect())  # at most 40 * 128 * 128
    weights = learn_weights(np.array([r.cells for r in cells], np.int64), np.array([r.n for r in cells], float), distinct)
    return counted.select("ids", "learn", "lengths", "own", "pairs").mapInArrow(
        _score(total, distinct, starts, weights),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def learn_weights(cells: np.ndarray, n: np.ndarray, distinct: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights (bigram, unigram, uniform) per context-frequency bucket, by EM.

    ``cells`` code a bucket and two binned held-out probabilities, ``n`` how many held-out
    tokens fell there. One pseudo-token per part keeps every weight above zero.
    """
    bucket, rest = np.divmod(cells, BINS * BINS)
    p = np.stack([_unbin(rest // BINS), _unbin(rest % BINS), np.full(len(rest), 1 / (distinct + 1))])
    w = np.full((3, 40), 1 / 3)
    w[0, 0], w[1:, 0] = 0, 0.5  # nothing follows a word that was never seen
    for _ in range(rounds):
        share = w[:, bucket] * p
        share *= n / np.maximum(share.sum(axis=0), 1e-300)
        new = np.stack([np.bincount(bucket, s, 40) for s in share]) + 1
        new[0, 0] = 0
        w = new / new.sum(axis=0)
    return w


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenise whole documents into blocks of about BLOCK_TOKENS tokens."""
    task, k = TaskContext.get().partitionId(), 0
    ids: list = []
    learn: list = []
    lengths: list[int] = []
    tokens: list[int] = []
    words: dict[bytes, int] = defaultdict(count().__next__)

    def block() -> pa.RecordBatch:
        keys = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
        return pa.RecordBatch.from_pydict({
            "block": [f"{task}-{k}"], "ids": pa.array([ids], pa.list_(pa.int64())), "learn": [learn],
            "lengths": [pack(np.array(lengths, np.int32))], "words": [pack(keys)],
            "tokens": [pack(np.array(tokens, np.int32))], "n": [len(tokens)]})

    for b in batches:
        for i, use, text in zip(*(c.to_pylist() for c in b.columns)):
            own = text.lower().split()
            own.append(END)
            ids.append(i)
            learn.append(use)
            lengths.append(len(own))
            tokens.extend(map(words.__getitem__, own))
            if len(tokens) >= BLOCK_TOKENS:
                yield block()
                k += 1
                ids, learn, lengths, tokens, words = [], [], [], [], defaultdict(count().__next__)
    if ids:
        yield block()


class _Grams:
    """Sorted distinct word and word-pair keys of a block, and where each token has its own."""

    def __init__(self, row: dict):
        self.lengths = unpack(row["lengths"], np.int32).astype(np.int64)
        self.learn = np.array(row["learn"], bool)
        self.first = np.cumsum(self.lengths) - self.lengths
        words, tokens = unpack(row["words"], np.uint64), unpack(row["tokens"], np.int32)
        order = np.argsort(words)
        self.word_keys = words[order]
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        self.word = rank[tokens]
        key = words[tokens]
        before = np.roll(key, 1)
        before[self.first] = START_KEY
        mixed = (before ^ before >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + key
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
        self.pair_keys, self.pair = np.unique(mixed ^ mixed >> np.uint64(31), return_inverse=True)
        self.doc = np.repeat(np.arange(len(self.lengths)), self.lengths)


def _ask(ranges: int):
    """Per block and range of keys: the sorted keys, and how often learning documents hold them."""
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                row = b.slice(i, 1).to_pylist()[0]
                g = _Grams(row)
                use = g.learn[g.doc]
                out = []
                for gram, keys, at in ((1, g.word_keys, g.word), (2, g.pair_keys, g.pair)):
                    n = np.bincount(at[use], minlength=len(keys))
                    cuts = [0, *np.searchsorted(keys, edges), len(keys)]
                    out += [(gram, part, row["block"], pack(np.diff(keys[lo:hi], prepend=np.uint64(0))), pack(n[lo:hi].astype(np.int32)))
                            for part, (lo, hi) in enumerate(zip(cuts, cuts[1:])) if hi > lo]
                cols = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cols[0], pa.int32()), pa.array(cols[1], pa.int32()), *(pa.array(c) for c in cols[2:])],
                    ["gram", "part", "block", "keys", "counts"])
    return run


def _answer(table: pa.Table) -> pa.Table:
    """Add up the counts of one range of keys, and tell every block those it asked for."""
    gram, part = table["gram"][0].as_py(), table["part"][0].as_py()
    keys = [np.cumsum(unpack(k.as_buffer(), np.uint64), dtype=np.uint64) for k in table["keys"]]
    counts = np.concatenate([unpack(c.as_buffer(), np.int32) for c in table["counts"]])
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, counts, len(known)).astype(np.int64)
    parts = np.split(total[at], np.cumsum([len(k) for k in keys])[:-1])
    n = len(keys) + 1
    return pa.table({
        "gram": pa.array([gram] * n, pa.int32()), "part": pa.array([part] * n, pa.int32()),
        "block": pa.array([*table["block"].to_pylist(), None], pa.string()),
        "totals": pa.array([*map(pack, parts), None], pa.binary()),
        "tokens": [0] * (n - 1) + [int(total.sum()) if gram == 1 else 0],
        "distinct": [0] * (n - 1) + [int(np.count_nonzero(total)) if gram == 1 else 0]})


def _count(total: int, starts: int):
    """Corpus counts of every token of a block, and its binned held-out probabilities."""
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        g = _Grams(row)
        found = {1: [], 2: []}
        for a in sorted(answers.select(["gram", "part", "totals"]).to_pylist(), key=lambda a: (a["gram"], a["part"])):
            found[a["gram"]].append(unpack(a["totals"], np.int64))
        word, pair = np.concatenate(found[1])[g.word], np.concatenate(found[2])[g.pair]
        use = g.learn[g.doc]
        left = word - _own_counts(g.doc, g.word, len(g.word_keys))
        pair_left = pair - _own_counts(g.doc, g.pair, len(g.pair_keys))
        context = _contexts(left, g.first, starts - 1)
        rest = np.maximum(total - g.lengths[g.doc], 1)
        cell = (_bucket(context) * BINS + _bin(pair_left / np.maximum(context, 1))) * BINS + _bin(left / rest)
        cells, events = np.unique(cell[use], return_counts=True)
        return pa.table({"ids": pa.array([row["ids"]], pa.list_(pa.int64())), "learn": [row["learn"]],
                         "lengths": [row["lengths"]], "own": [pack(word)], "pairs": [pack(pair)],
                         "cells": pa.array([cells.tolist()], pa.list_(pa.int64())),
                         "events": pa.array([events.tolist()], pa.list_(pa.int64()))})
    return run


def _score(total: int, distinct: int, starts: int, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                row = b.slice(i, 1).to_pylist()[0]
                lengths = unpack(row["lengths"], np.int32).astype(np.int64)
                word, pair = unpack(row["own"], np.int64), unpack(row["pairs"], np.int64)
                first = np.cumsum(lengths) - lengths
                context = _contexts(word, first, starts)
                w = weights[:, _bucket(context)]
                p = w[0] * pair / np.maximum(context, 1) + w[1] * word / max(total, 1) + w[2] / (distinct + 1)
                base = np.log10((word + 1) / (total + distinct + 1))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["ids"], pa.int64()), "held_out": ~np.array(row["learn"], bool),
                    "n_tokens": lengths, "n_known": np.add.reduceat((word > 0).astype(np.int64), first),
                    "train_tokens": np.full(len(lengths), total), "base_score": np.add.reduceat(base, first),
                    "score": np.add.reduceat(np.log10(p), first)})
    return run


def _contexts(word: np.ndarray, first: np.ndarray, starts: int) -> np.ndarray:
    """How often what precedes each token was seen: the word before, or the start of a text."""
    context = np.roll(word, 1)
    context[first] = starts
    return context


def _own_counts(doc: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """How often each token's n-gram occurs in the token's own document."""
    _, inverse, counts = np.unique(doc * n + at, return_inverse=True, return_counts=True)
    return counts[inverse]


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for a context never seen, then one bucket per doubling of its count."""
    return np.minimum(np.ceil(np.log2(np.maximum(context, 0) + 1)), 39).astype(np.int64)


def _bin(p: np.ndarray) -> np.ndarray:
    return np.where(p > 0, np.clip(np.rint(-STEPS * np.log2(np.maximum(p, 1e-300))) + 1, 1, BINS - 1), 0).astype(np.int64)


def _unbin(b: np.ndarray) -> np.ndarray:
    return np.where(b > 0, 2.0 ** (-(b - 1) / STEPS), 0)


def pack(x: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first and without the highest ones if all are zero."""
    planes = np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T
    used = max([1, *(np.flatnonzero(planes.any(axis=1)) + 1)])
    return bytes([used]) + planes[:used].tobytes()


def unpack(b: bytes | pa.Buffer, kind: type) -> np.ndarray:
    raw = np.frombuffer(b, np.uint8)
    planes = raw[1:].reshape(raw[0], -1)
    out = np.zeros((planes.shape[1], np.dtype(kind).itemsize), np.uint8)
    out[:, :raw[0]] = planes.T
    return out.view(kind).ravel()
