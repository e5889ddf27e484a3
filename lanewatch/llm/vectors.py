"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.llm.components import connected_components
from lanewatch.session import materialize

CHUNKS = 6  # of the code; a table for every two of them
ROTATIONS = 2  # codes per vector; near the threshold, one alone misses every sixth pair
BLOCK = 1500  # vectors of one code that are compared at a time
LOT = 50_000  # vectors that one call gets, in about as many units of work as that takes


def near_vectors(vectors: DataFrame, cosine: float = 0.95, bits: int = 60, sample: int = 16_384, id_col: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """Links between vectors with a cosine of at least ``cosine``, summed up per vector.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links, its own included) and ``kept``
    (whether that is its own). Vectors that are NULL, empty, zero, or hold a NULL or non-finite
    number link with nothing; vectors are compared with those of their own length, one length after
    the other. Equal vectors are linked, and are compared with others once for all of them. A NULL id
    stays NULL and is never kept. Other columns are ignored; an empty table gives an empty result.

    Every vector has two codes, from separate rotations learned on at most about ``sample``
    vectors. Two codes meet if they agree in two of six chunks, so that four chunks may differ, and
    if they are no further apart than codes of vectors with that ``cosine`` ever are. The original
    vectors of codes that meet are compared in double precision; nothing below ``cosine`` is linked,
    and a pair is missed only if its codes do not meet under either rotation.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))  # NaN is above infinity
    rows = materialize(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(finite, x).alias("x"))
                       .withColumn("largest", F.array_max(F.transform("x", F.abs))).withColumn("row", F.monotonically_increasing_id()))
    # Brought to one scale, so that no square of a tiny or huge number is lost.
    good = rows.where("largest > 0").select("row", "vec_id", F.transform("x", lambda v: F.try_divide(v, "largest")).alias("x"))
    alone = rows.where("largest IS NULL OR largest = 0").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    widths = [r.width for r in good.select(F.size("x").alias("width")).distinct().orderBy("width").collect()]
    linked = [_linked(good.where(F.size("x") == w), w, cosine, min(bits, w), sample) for w in widths]
    out = reduce(DataFrame.unionByName, linked, alone)
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def _linked(good: DataFrame, width: int, cosine: float, bits: int, sample: int) -> DataFrame:
    """Links and components of vectors that all have the same length."""
    equal = materialize(good.groupBy("x").agg(F.min("row").alias("node"), F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    n = equal.count()
    fit = equal.where(F.pmod(F.xxhash64("x"), F.lit(1 << 30)) < sample / max(n, 1) * (1 << 30)).select("x").toArrow()
    known = fit["x"].combine_chunks().flatten().to_numpy().reshape(fit.num_rows, width)
    coded = materialize(equal.select("node", "copies", "x").mapInArrow(
        _encode([quantiser(known, bits, seed=3 + k) for k in range(ROTATIONS)]),
        "node long, copies long, x array<double>, codes array<long>"))

    reach = _reach(cosine, bits)
    compared = materialize(reduce(DataFrame.unionByName, [
        _units(coded.withColumn("code", F.col("codes")[k]), bits, reach).groupBy("lot")
        .applyInArrow(_compare(cosine, k, _masks(bits), reach), "node long, links long, other long") for k in range(ROTATIONS)]))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    found = connected_components(compared.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    # Merged, not broadcast: these tables grow with the vectors and would pass through the driver.
    linked = equal.select("node", "first_id").join(found.hint("merge"), "node")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = linked.join(smallest.hint("merge"), "component").select("node", "component_id")
    groups = (equal.join(links.hint("merge"), "node", "left").join(ids.hint("merge"), "node", "left")
              .select("x", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "first_id").alias("component_id")))
    return good.join(groups.hint("merge"), "x").select("vec_id", "n_links", "component_id")


def _reach(cosine: float, bits: int) -> int:
    """Bits in which codes of vectors with that cosine differ at most, four deviations above the mean."""
    apart = np.arccos(min(max(cosine, -1.0), 1.0)) / np.pi
    return int(np.ceil(bits * apart + 4 * np.sqrt(bits * apart * (1 - apart)))) + 1


def quantiser(x: np.ndarray, bits: int, rounds: int = 30, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Mean, and the projection whose signs are the code: principal directions, rotated so
    that the values lie close to the corners of a cube."""
    if not len(x):
        return np.zeros(x.shape[1]), np.zeros((x.shape[1], bits))
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    mean = x.mean(axis=0)
    _, main = np.linalg.eigh((x - mean).T @ (x - mean))
    main = main[:, ::-1][:, :bits]
    low = (x - mean) @ main
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(low @ turn > 0, 1.0, -1.0).T @ low)
        turn = (u @ v).T
    return mean, main @ turn


def _encode(quantisers: list[tuple[np.ndarray, np.ndarray]]):
    powers = np.left_shift(np.int64(1), np.arange(quantisers[0][1].shape[1], dtype=np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                x = np.array(b.column("x").to_pylist(), float)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                unit = pa.array(list(x), pa.list_(pa.float64()))
                codes = np.stack([((x - mean) @ turn > 0) @ powers for mean, turn in quantisers], axis=1)
                yield pa.RecordBatch.from_arrays([b.column("node"), b.column("copies"), unit, pa.array(list(codes), pa.list_(pa.int64()))],
                                                 ["node", "copies", "x", "codes"])
    return run


def _masks(bits: int) -> list[int]:
    """The bits of every two chunks of a code."""
    edges = [bits * k // CHUNKS for k in range(CHUNKS + 1)]
    return [sum(1 << b for c in pair for b in range(edges[c], edges[c + 1])) for pair in combinations(range(CHUNKS), 2)]


def _units(coded: DataFrame, bits: int, reach: int) -> DataFrame:
    """Vectors dealt out to units of work: two blocks of vectors whose codes meet.

    A code that many vectors share is cut into blocks of bounded size, and every two of its
    blocks are a unit. Units come in lots of bounded size.
    """
    codes = materialize(coded.groupBy("code").agg(F.count("*").alias("n"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")))
    masks = _masks(bits)
    tables = codes.select("code", "n", "blocks", F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(m)) for m in masks])).alias("k", "v"))
    apart = F.col("code").bitwiseXOR(F.col("code2"))
    first = F.coalesce(*[F.when(apart.bitwiseAND(F.lit(m)) == 0, k) for k, m in enumerate(masks)])
    other = tables.select(F.col("code").alias("code2"), F.col("n").alias("n2"), F.col("blocks").alias("blocks2"), "k", "v")
    pairs = (tables.join(other.hint("merge"), ["k", "v"]).where((F.col("code") < F.col("code2")) & (F.bit_count(apart) <= reach) & (first == F.col("k")))
             .select("code", "n", "blocks", "code2", "n2", "blocks2"))  # once per pair
    pairs = materialize(pairs.unionByName(codes.where("n > 1").select("code", "n", "blocks", F.col("code").alias("code2"), F.col("n").alias("n2"),
                                                                      F.col("blocks").alias("blocks2"))))
    lots = 1 + int(pairs.agg(F.sum(F.col("n") * F.col("blocks2") + F.col("n2") * F.col("blocks"))).first()[0] or 0) // LOT
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    units = (pairs.withColumn("i", upto("blocks")).withColumn("j", upto("blocks2"))
             .where("code < code2 OR i <= j").select(F.struct("code", "i", "code2", "j").alias("unit")))
    slots = reduce(DataFrame.unionByName, [
        units.select("unit", F.lit(0).alias("side"), F.col("unit.code").alias("code"), F.col("unit.i").alias("block")),
        units.where("unit.code < unit.code2 OR unit.i < unit.j")
        .select("unit", F.lit(1).alias("side"), F.col("unit.code2").alias("code"), F.col("unit.j").alias("block"))])
    blocked = coded.join(codes.select("code", "blocks").hint("merge"), "code").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    return (slots.withColumn("lot", F.pmod(F.xxhash64("unit"), F.lit(lots))).withColumn("unit", F.xxhash64("unit", F.lit(1)))
            .join(blocked.hint("merge"), ["code", "block"]).select("lot", "unit", "side", "node", "copies", "x", "codes"))


def _compare(cosine: float, rotation: int, masks: list[int], reach: int):
    """Per vector of each unit: how many it is linked with there, and one link towards its group.

    Pairs whose codes meet under an earlier rotation were counted there and are left out.
    """
    def drop_known(near: np.ndarray, codes_a: np.ndarray, codes_b: np.ndarray) -> None:
        i, j = np.nonzero(near) if rotation else ((), ())
        for k in range(rotation):
            apart = codes_a[i, k] ^ codes_b[j, k]
            met = np.zeros(len(apart), bool)
            for m in masks:
                met |= apart & m == 0
            met &= np.bitwise_count(apart) <= reach
            near[i[met], j[met]] = False
            i, j = i[~met], j[~met]

    def run(lot: pa.Table) -> pa.Table:
        units = lot["unit"].to_numpy()
        order = np.argsort(units, kind="stable")
        columns = [lot[c].to_numpy()[order] for c in ("side", "node", "copies")]
        columns += [np.array(lot[c].combine_chunks().flatten()).reshape(len(units), -1)[order] for c in ("x", "codes")]
        edges = np.flatnonzero(np.diff(units[order], prepend=units[order[0]] - 1, append=units[order[-1]] + 1))
        found = [one_unit(*(c[lo:hi] for c in columns)) for lo, hi in zip(edges, edges[1:])]
        node, links, other = (np.concatenate(c) for c in zip(*found))
        return pa.table({"node": node, "links": links, "other": pa.array(other, pa.int64(), mask=other == node)})

    def one_unit(side: np.ndarray, node: np.ndarray, copies: np.ndarray, x: np.ndarray, codes: np.ndarray) -> tuple:
        a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if len(b):
            near = x[a] @ x[b].T >= cosine
            drop_known(near, codes[a], codes[b])
            links = np.zeros(len(node), np.int64)
            links[a], links[b] = near @ copies[b], near.T @ copies[a]
        else:
            near = x @ x.T >= cosine
            np.fill_diagonal(near, False)
            drop_known(near, codes, codes)
            a = b = np.arange(len(node))
            links = near @ copies
        group = node.copy()
        while True:  # the smallest node of each group, passed on from link to link
            far = np.iinfo(np.int64).max
            new = group.copy()
            new[a] = np.minimum(new[a], np.where(near, group[b], far).min(axis=1, initial=far))
            new[b] = np.minimum(new[b], np.where(near.T, new[a], far).min(axis=1, initial=far))
            if (new == group).all():
                break
            group = new
        keep = links > 0
        return node[keep], links[keep], group[keep]
    return run


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
