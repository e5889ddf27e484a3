"""Near-duplicate texts by SimHash fingerprints within a small Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.components import connected_components
from lanewatch.llm.texts import map_texts
from lanewatch.session import materialize

BITS = 64
MANY = 1000  # a fingerprint is common if more than one in so many texts has it


def fingerprint(text: bytes, words: int, seed: int = 42) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number; 0 without words."""
    w = text.lower().split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    digest = xxhash.xxh64_intdigest
    h = np.array([digest(s, seed) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for lo in range(0, len(h), 1 << 16):  # a very long text is summed in pieces
        part = h[lo:lo + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(h), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the SimHash ``fp`` (long) of every whole text."""
    return map_texts(docs, {"doc_id": F.col(id_col).cast("long")}, text,
                     lambda texts: {"fp": pa.array([fingerprint(t, words) for t in texts], pa.int64())},
                     "doc_id long, fp long")


def bit_partitions(fps: DataFrame, parts: int) -> list[list[int]]:
    """Split the 64 bits into equally wide partitions of bits that vary together.

    The correlations are taken over all fingerprints: every task adds up its own 64 x 64
    table of joint ones, and Spark sums those tables.
    """
    def joint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for b in batches:
            x = _bits(b.column(0).to_numpy(zero_copy_only=False)).astype(np.float32)
            total += x.T @ x
            n += len(x)
        yield pa.RecordBatch.from_pydict({"i": np.arange(BITS * BITS + 1), "v": np.append(total.ravel(), n)})

    sums = {r.i: r.v for r in fps.select("fp").mapInArrow(joint, "i long, v double")
            .groupBy("i").agg(F.sum("v").alias("v")).collect()}  # 4,097 rows at any size
    n = max(sums.get(BITS * BITS, 0.0), 1.0)
    both = np.array([sums.get(i, 0.0) for i in range(BITS * BITS)]).reshape(BITS, BITS) / n
    p = np.diag(both)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    corr = np.abs((both - np.outer(p, p)) / np.outer(spread, spread))
    free, out = set(range(BITS)), []
    for k in range(parts):
        group = [max(sorted(free), key=lambda b: corr[b, sorted(free - {b})].sum())]
        free.discard(group[0])
        while len(group) < (BITS * (k + 1)) // parts - (BITS * k) // parts:
            best = max(sorted(free), key=lambda b: corr[b, group].mean())
            group.append(best)
            free.discard(best)
        out.append(sorted(group))
    return out


def allocate(cost: list[list[float]], distance: int) -> list[int]:
    """Cheapest thresholds per partition that still find every pair within ``distance``.

    ``cost[i][t + 1]`` is the estimated work of partition ``i`` at threshold ``t``, from -1
    (not probed). If two fingerprints differ in at most ``distance`` bits, and the thresholds
    add up to ``distance - partitions + 1``, then in some partition they differ in no more
    bits than its threshold. Dynamic programming over partitions and the sum spent so far.
    """
    best = {0: (0.0, [])}
    for c in cost:
        nxt: dict[int, tuple[float, list[int]]] = {}
        for spent, (work, chosen) in best.items():
            for t, more in enumerate(c, start=-1):
                key = spent + t + 1
                if key <= distance + 1 and (key not in nxt or work + more < nxt[key][0]):
                    nxt[key] = (work + more, [*chosen, t])
        best = nxt
    return best[distance + 1][1]


def estimated_work(fps: DataFrame, parts: list[list[int]], distance: int, sample: int = 4096) -> list[list[float]]:
    """Probes plus expected candidates per partition and threshold.

    The chance that two fingerprints agree up to ``t`` bits is measured on the pairs of a
    bounded sample (the ``sample`` fingerprints with the smallest hashes), and is at least
    what equally likely bits would give. It only steers the cost, never the result.
    """
    n = fps.count()
    rows = fps.select("fp").orderBy(F.xxhash64("fp"), "fp").limit(sample).collect()
    x = np.array([r.fp for r in rows], dtype=np.int64)
    out = []
    for p in parts:
        s = x & _signed(sum(1 << b for b in p))
        pairs = np.zeros(BITS + 1, np.int64)  # by the number of bits in which they differ
        for lo in range(0, len(s), 64):  # all pairs at once would take hundreds of megabytes
            pairs += np.bincount(np.bitwise_count(s[lo:lo + 64, None] ^ s).ravel(), minlength=BITS + 1)
        near = (np.cumsum(pairs) - len(s)) / max(len(s) * (len(s) - 1), 1)
        row = [0.0]
        for t in range(distance + 1):
            variants = sum(comb(len(p), j) for j in range(t + 1))
            row.append(n * variants + n * n / 2 * max(near[t], variants / 2 ** len(p)))
        out.append(row)
    return out


def near_links(fps: DataFrame, distance: int = 3, partitions: int = 2) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``distance`` bits.

    Generalised pigeonhole search: bits that vary together share a partition, each partition
    has a threshold of its own, every fingerprint is stored under its exact partition value
    and looked up under all values within the threshold, and what meets is verified on all
    64 bits.
    """
    groups = bit_partitions(fps, partitions)
    thresholds = allocate(estimated_work(fps, groups, distance), distance)
    stored, probes = [], []
    for k, (bits, t) in enumerate(zip(groups, thresholds)):
        if t < 0:
            continue
        mask = _signed(sum(1 << b for b in bits))
        own = F.col("fp").bitwiseAND(F.lit(mask))
        flips = F.array(*[F.lit(_signed(f)) for f in _flips(bits, t)])
        key = F.struct(F.lit(k).alias("k"), own.alias("v"))
        stored.append(fps.select(F.col("fp").alias("b"), key.k.alias("k"), key.v.alias("v")))
        probes.append(fps.select(F.col("fp").alias("a"), F.lit(k).alias("k"), own.alias("own"),
                                 F.explode(flips).alias("flip"))
                      .select("a", "k", F.col("own").bitwiseXOR(F.col("flip")).alias("v")))
    union = lambda frames: reduce(DataFrame.unionByName, frames)
    return (union(probes).join(union(stored).hint("merge"), ["k", "v"])
            .where((F.col("a") < F.col("b"))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Groups of near-duplicate texts: ``doc_id``, ``fingerprint``, ``component_id``.

    ``component_id`` is the smallest id that can be reached over links between fingerprints
    of at most ``distance`` differing bits. NULL and empty texts have the fingerprint zero and
    are linked like any other; repeated rows stay repeated; rows with a NULL id take part and
    keep a NULL id. An empty table gives an empty result. Other columns are ignored.
    """
    marks = materialize(fingerprints(docs, words, id_col, text))
    fps = materialize(marks.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")))
    found = connected_components(near_links(fps, distance)).withColumnRenamed("node", "fp")
    # Merged, not broadcast: these tables grow with the texts and would pass through the driver.
    linked = fps.join(found.hint("merge"), "fp")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = (fps.join(linked.join(smallest.hint("merge"), "component").select("fp", "component_id").hint("merge"), "fp", "left")
              .select("fp", "n", F.coalesce("component_id", "first_id").alias("component_id")))
    # Fingerprints that many texts share are few, fewer than MANY, and come to the texts instead.
    common = F.broadcast(materialize(groups.where(F.col("n") > marks.count() / MANY)))
    found = marks.join(common, "fp").unionByName(marks.join(common, "fp", "left_anti").join(groups.hint("merge"), "fp"))
    return found.select("doc_id", fingerprint_text("fp").alias("fingerprint"), "component_id")


def fingerprint_text(fp: str) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents (3-word shingles, at most 3 differing bits)."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def _flips(bits: list[int], most: int) -> list[int]:
    """Every pattern that sets at most ``most`` of ``bits``."""
    out = [0]
    layer = [(0, 0)]
    for _ in range(most):
        layer = [(m | 1 << b, i + 1) for m, start in layer for i, b in enumerate(bits) if i >= start]
        out += [m for m, _ in layer]
    return out


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _bits(fp: np.ndarray) -> np.ndarray:
    return np.unpackbits(fp.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
