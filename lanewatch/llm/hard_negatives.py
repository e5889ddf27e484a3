"""Hard negatives for training embeddings: vectors of other labels that score close to a positive.

Every anchor asks, for each of its positives, for the best negatives within a window of scores
below that positive's. The windows overlap. Their upper limits cut the scores into slots that do
not, so one pass over all vectors keeps the best few per slot, and merging the slots from the
lowest up answers every window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.session import materialize, materialize_at, release

TOGETHER = 1024  # anchors compared with a batch of rows at a time
EXACT = 2.0 ** 53  # whole numbers up to here are exact as doubles


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: float = 256.0, anchor_bytes: int = 1 << 26,
                        id_col: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Negatives for the rows where ``anchors`` holds, found among all rows.

    Components are taken as the whole part of ``scale`` times their value, so that a score, the
    inner product with the anchor, is an exact whole number. Higher scores come first, then
    smaller ids. The positives of an anchor are the first ``positives`` rows of its label with
    another id; for each of them the first ``negatives`` rows of other labels are returned whose
    score lies within ``window``, in percent of the positive's score. Columns: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a NULL id, label or vector, or with a NULL or non-finite component, take no part;
    vectors are compared with those of their own length; repeated rows count each time. A window
    without any negative gives no row, and neither does an empty table. Other columns are
    ignored. A score beyond 64 bits raises ``OverflowError``.

    Anchors are broadcast in rounds of about ``anchor_bytes``; each round passes over all rows
    twice, for the positives and for the negatives. Tasks cut what they find to the best few per
    slot before it is shuffled.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))  # NaN is above infinity
    rows = vectors.where(finite & F.col(id_col).isNotNull() & F.col(label).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label).alias("label"),
        F.transform(x, lambda v: v * scale).alias("x"), F.coalesce(anchors, F.lit(False)).alias("asks"))
    tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    rows, folder = materialize_at(rows.repartition(tasks, "id").withColumn("row", F.monotonically_increasing_id()))
    asking = rows.where("asks")
    rounds = -(-(asking.agg(F.sum(8 * F.size("x"))).first()[0] or 1) // anchor_bytes)
    found = [materialize(_round(rows, asking.where(F.pmod(F.xxhash64("row"), F.lit(rounds)) == k), positives, negatives, window))
             for k in range(rounds)]
    release(vectors.sparkSession, folder)
    return reduce(DataFrame.unionByName, found)


def _round(rows: DataFrame, asking: DataFrame, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """Hard negatives of a bounded number of anchors."""
    context = rows.sparkSession.sparkContext
    block = asking.select("row", "id", "label", "x").toArrow()
    anchors = _Anchors(block)
    shared = context.broadcast(anchors)
    first = _best_of_all(rows, positives, lambda batches: shared.value.search(batches, positives)).toArrow()

    # The scores of each anchor's positives, highest first, and the limits of their windows.
    place = dict(zip(block["row"].to_pylist(), range(block.num_rows)))
    scores: list[list[int]] = [[] for _ in place]
    for anchor, score in sorted(zip(first["anchor"].to_pylist(), first["score"].to_pylist()), key=lambda r: -r[1]):
        scores[place[anchor]].append(score)
    limits = context.broadcast(_windows(scores, positives, window))
    slots = _best_of_all(rows, negatives, lambda batches: shared.value.search(batches, negatives, limits.value))
    return _merge_slots(asking, rows.sparkSession.createDataFrame(first), slots, negatives, window)


def _windows(scores: list[list[int]], most: int, window: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Upper limits per anchor, falling, and the lowest score that any of its windows takes."""
    top = np.full((len(scores), most), np.iinfo(np.int64).min)
    low = np.full(len(scores), np.iinfo(np.int64).max)
    for k, own in enumerate(scores):
        for i, s in enumerate(own):
            top[k, i] = s * window[1] // 100
            least = -(-s * window[0] // 100)
            if least <= top[k, i]:
                low[k] = min(low[k], least)
    top[:, 1:] = np.minimum.accumulate(top, axis=1)[:, 1:]
    return top, low


class _Anchors:
    """Anchors by the length of their vectors, in blocks that are compared at once."""

    def __init__(self, table: pa.Table):
        self.row, self.id = table["row"].to_numpy(), table["id"].to_numpy()
        self.label = np.array(table["label"].to_pylist())
        self.blocks: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for width, at, x in _by_width(table["x"].combine_chunks()):
            self.blocks[width] = [(at[lo:lo + TOGETHER], x[lo:lo + TOGETHER]) for lo in range(0, len(at), TOGETHER)]

    def search(self, batches: Iterator[pa.RecordBatch], keep: int,
               limits: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[pa.RecordBatch]:
        """This task's best rows per anchor: of the same label, or of other labels per slot of ``limits``."""
        best: dict[tuple[int, int], _Best] = {}
        for b in batches:
            ids, labels = b.column("id").to_numpy(), np.array(b.column("label").to_pylist())
            for width, at, x in _by_width(b.column("x")):
                for k, (own, a) in enumerate(self.blocks.get(width, ())):
                    found = best.setdefault((width, k), _Best(len(own) * (limits[0].shape[1] if limits else 1), keep))
                    score, alike = _products(a, x), self.label[own][:, None] == labels[at]
                    if limits is None:
                        near = alike & (self.id[own][:, None] != ids[at]) & (score >= found.floor[:, None])
                        i, j = np.nonzero(near)
                        found.add(i, score[i, j], ids[at[j]])
                    else:
                        top, low = limits[0][own], limits[1][own]
                        i, j = np.nonzero(~alike & (score >= low[:, None]) & (score <= top[:, :1]))
                        s = score[i, j]
                        slot = (top[i] >= s[:, None]).sum(axis=1) - 1
                        found.add(i * top.shape[1] + slot, s, ids[at[j]])
        for (width, k), found in best.items():
            own, slots = self.blocks[width][k][0], limits[0].shape[1] if limits else 1
            yield pa.RecordBatch.from_pydict({
                "anchor": self.row[own[found.slot // slots]], "slot": pa.array(found.slot % slots, pa.int32()),
                "score": pa.array(found.score, pa.int64()), "id": pa.array(found.id, pa.int64())})


class _Best:
    """The first ``keep`` rows of every slot: the highest scores, then the smallest ids."""

    def __init__(self, slots: int, keep: int):
        self.keep = keep
        self.slot, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        self.floor = np.full(slots, np.iinfo(np.int64).min)  # nothing below it can still get in

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        near = score >= self.floor[slot]
        if not near.any():
            return
        slot, score, ids = (np.concatenate(p) for p in (
            (self.slot, slot[near]), (self.score, score[near]), (self.id, ids[near])))
        order = np.lexsort((ids, -score, slot))
        slot = slot[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        first = order[place < self.keep]
        self.slot, self.score, self.id = slot[place < self.keep], score[first], ids[first]
        last = place == self.keep - 1
        self.floor[slot[last]] = score[order[last]]


def _by_width(x: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Vectors of each length: the length, their places, and their whole parts as rows."""
    ends = x.offsets.to_numpy()
    sizes, flat = np.diff(ends), x.values.to_numpy()
    for width in np.unique(sizes):
        at = np.flatnonzero(sizes == width)
        yield int(width), at, np.floor(flat[ends[at][:, None] + np.arange(width)])


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= EXACT:
        whole = lambda m: np.array([[int(v) for v in row] for row in m], object)
        return (whole(a) @ whole(b).T).astype(np.int64)
    return (a @ b.T).astype(np.int64)


def _best_of_all(rows: DataFrame, keep: int, search: Callable) -> DataFrame:
    """The first ``keep`` rows per anchor and slot, of those that the tasks kept."""
    first = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return (rows.select("id", "label", "x").mapInArrow(search, "anchor long, slot int, score long, id long")
            .withColumn("place", F.row_number().over(first)).where(F.col("place") <= keep))


def _merge_slots(asking: DataFrame, first: DataFrame, slots: DataFrame, keep: int, window: tuple[int, int]) -> DataFrame:
    """Answer every window from the slots below its upper limit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for anchor, wanted, found in zip(*(c.to_pylist() for c in b.columns)):
                below: list[tuple[int, int]] = []  # the best of this slot and all lower ones
                for k in range(len(wanted) - 1, -1, -1):
                    below = sorted(below + [(-f["score"], f["id"]) for f in found if f["slot"] == k])[:keep]
                    score, positive = wanted[k]["score"], wanted[k]["id"]
                    taken = [(-s, i) for s, i in below if -100 * s >= window[0] * score and -100 * s <= window[1] * score]
                    out += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(taken, 1)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if k == 2 else pa.int64()) for k, c in enumerate(zip(*out))],
                                                 ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    # In the order of their places, so that the k-th positive has the k-th upper limit.
    wanted = first.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("place", "score", "id"))).alias("wanted"))
    found = slots.groupBy("anchor").agg(F.collect_list(F.struct("slot", "score", "id")).alias("found"))
    named = asking.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return named.join(wanted, "anchor").join(found, "anchor").select("anchor_id", "wanted", "found").mapInArrow(
        run, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
