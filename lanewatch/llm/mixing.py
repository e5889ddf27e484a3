"""Mix text sources to target shares by repeating or thinning out their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewatch.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)


def words(text: str = "text") -> Column:
    """Number of words of a whole text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, size: Column, weights: Sequence[float] = WEIGHTS, most: float = 3.0,
                   source: str = "source") -> DataFrame:
    """``_source``, ``source_size`` and ``target`` of every source, in units of ``size``.

    Sources in code-point order, NULL last, take the weights in turn. Together the targets
    are as large as all documents; a target stops at ``most`` times its source, and what it
    cannot take is shared among the others by weight until none is above.
    """
    per = docs.groupBy(F.col(source).alias("_source")).agg(F.sum(size).alias("source_size"))
    # A number for every source: its place within a range of sources, after the ranges before.
    ranged = materialize(per.repartitionByRange(F.col("_source").isNull(), F.col("_source"))
                         .withColumn("_part", F.spark_partition_id()))
    before = ranged.groupBy("_part").agg(F.count("*").alias("_n")).withColumn(
        "_before", F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(F.col("_source").asc_nulls_last())) - 1 + F.col("_before")
    per = materialize(ranged.join(before, "_part").select(
        "_source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("_weight")))
    top = most * F.col("source_size")
    level, capped = 0.0, -1
    while True:
        full = F.col("_weight") * level >= top
        now = per.agg(F.sum("source_size").alias("all"), F.count_if(full).alias("n"), F.sum(F.when(full, top)).alias("taken"),
                      F.sum(F.when(~full, F.col("_weight"))).alias("open")).first()
        if now.n == capped or not now.open:
            break
        level, capped = (now["all"] - (now.taken or 0.0)) / now.open, now.n
    return per.select("_source", "source_size", F.least(F.col("_weight") * level, top).alias("target"))


def mix(docs: DataFrame, size: Column, weights: Sequence[float] = WEIGHTS, most: float = 3.0, seed: int = 17,
        id_col: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the number of times to take each.

    A source is taken at the rate target / size: every document as often as the whole part
    of the rate, and once more with the chance of its fraction. The fractions are added up
    along the source's documents in order of size, from a start hashed from the source's name,
    and whoever completes a whole number gets the copy. So documents of every size are taken in
    proportion, and the source comes close to its target, by less than its largest document or so.

    Reruns agree. NULL and empty texts are copied at the rate of their source; a source without
    any word is taken once. Repeated rows count each time. Columns of ``docs`` that are named
    like a new one are replaced. An empty table gives an empty result.
    """
    new = ("source_size", "target", "copies")
    row = F.struct(*[c for c in docs.columns if c.lower() not in new]).alias("row")
    # Equal rows share a key; texts stay behind while their places are worked out.
    key = F.xxhash64(*[f.name for f in docs.schema.fields if "map<" not in f.dataType.simpleString()]).alias("_key")
    order = ["_source", "_size", "_hash"]
    ranged = materialize(
        docs.select(key, F.col(source).alias("_source"), size.alias("_size"), F.xxhash64(F.lit(seed), id_col).alias("_hash"))
        .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    targets = source_targets(ranged, F.col("_size"), weights, most, "_source").withColumnRenamed("_source", "_name")
    # Ids run on within a range of the order; a document's place also counts the ranges before.
    part = F.shiftright("_at", 33)
    before = F.sum("_n").over(Window.partitionBy("_name").orderBy("_range")) - F.col("_n")
    ranges = (ranged.groupBy(F.col("_source").alias("_own"), part.alias("_range")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
              .join(targets, F.col("_own").eqNullSafe(F.col("_name")))
              .select("_name", "_range", (F.col("_first") - before).alias("_zero"), "source_size", "target"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    start = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 30)) / float(1 << 30)
    upto = lambda n: F.floor(n * (rate - F.floor(rate)) + start)
    at = F.col("_at") - F.col("_zero")
    copies = (F.floor(rate) + upto(at + 1) - upto(at)).cast("int").alias("copies")
    placed = ranged.join(ranges, (part == F.col("_range")) & F.col("_source").eqNullSafe(F.col("_name")))
    found = placed.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("source_size", "target", copies))).alias("_found"))
    twin = F.row_number().over(Window.partitionBy("_key").orderBy("_key")) - 1
    return (docs.select(row, key).withColumn("_twin", twin).join(found, "_key")
            .select("row.*", F.get("_found", "_twin").alias("_own")).select("*", "_own.*").drop("_own"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sized = materialize(docs.select("doc_id", "source", words().alias("size")))
    return mix(sized, F.col("size")).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
