"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.session import materialize_at, release


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has the columns ``a`` and ``b`` (long); direction, repeats and links of a node
    with itself do not matter, and links with a NULL end are ignored. Returns one row per
    linked node: ``node``, ``component``. An empty link table gives an empty result.

    Each pass hangs every neighbour of a node on the smallest node around it, first for the
    larger neighbours and then for the smaller ones, until only stars are left. A pass is a
    few joins over the remaining links, and its result is written to the shared folder, so
    neither links nor components ever meet in one task or on the driver: however small Spark
    takes a side of a join to be, it is merged and not broadcast.
    """
    spark = links.sparkSession
    up = (links.where(F.col("a") != F.col("b"))
          .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    up, path = materialize_at(up)
    state = _state(up)
    while True:
        around = up.unionByName(up.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = around.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (around.where("v > u").join(smallest.hint("merge"), "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(smallest.hint("merge"), "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(smallest.select("u", F.col("m").alias("v"))).distinct())
        nxt, nxt_path = materialize_at(small)
        release(spark, path)
        up, path, before, state = nxt, nxt_path, state, _state(nxt)
        if state == before:
            break
    return (up.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(up.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def _state(up: DataFrame) -> tuple:
    """Size and order-free checksum of a link table."""
    return tuple(up.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
