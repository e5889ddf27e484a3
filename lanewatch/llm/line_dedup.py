"""Drop lines that many documents repeat, such as menus, disclaimers and boilerplate.

What is known of every line lies in sorted runs of line hashes, arranged in levels. Documents come
in batches, those with the largest ids first. A batch leaves out the lines that a run has settled,
by a merge anti-join, and adds the others as a run of its own; whenever a level is full, its runs
are compacted into one of the next level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewatch.session import materialize, materialize_at, materialize_sorted, release

SPACE = " \t\n\x0b\f\r"
HASH = ("h1", "h2")  # 128 bits: no two lines of any corpus share them by chance
PER_LEVEL = 3


def drop_repeated_lines(docs: DataFrame, least_docs: int = 3, least_length: int = 20, batches: int = 6,
                        id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of every document.

    Lines are alike if they are equal without white space at both ends and with A-Z in lower
    case. A line of at least ``least_length`` characters that ``least_docs`` documents or more
    hold stays only in the one with the largest id, there as often as it occurs. All other
    lines stay as they are.

    NULL and empty texts are one empty line. Rows that share an id are one document, and each of
    them is returned; rows with a NULL id stay whole and count for nothing. An empty table gives an
    empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    whole = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    mark = F.xxhash64("text").alias("mark")  # rows of one id are told apart by their text
    lines = F.posexplode(_hashes(F.split("text", "\n"), least_length)).alias("at", "h")
    held, folder = materialize_at(whole.where("doc_id IS NOT NULL").select("doc_id", mark, lines)
                                  .where("h IS NOT NULL").select("doc_id", "mark", "at", "h.*"))
    runs = LineRuns(spark, least_docs)
    edges = held.select(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)])).first()[0] or []
    bounds = [None, *sorted(set(edges)), None]
    for low, high in reversed(list(zip(bounds, bounds[1:]))):
        runs.add(held.where((F.lit(True) if low is None else F.col("doc_id") > low)
                            & (F.lit(True) if high is None else F.col("doc_id") <= high)))
    keeps = runs.merged().select(*HASH, F.explode(F.when(F.size("docs") < least_docs, F.col("docs"))
                                                  .otherwise(F.slice("docs", 1, 1))).alias("doc_id"))
    dropped = materialize(held.join(keeps, [*HASH, "doc_id"], "left_anti").groupBy("doc_id", "mark")
                          .agg(F.collect_set("at").alias("dropped")))
    runs.release()
    release(spark, folder)

    split = whole.select("doc_id", mark, F.split("text", "\n").alias("lines"))
    n = F.size("lines")
    stay = F.array_except(F.sequence(F.lit(0), n - 1), F.coalesce("dropped", F.array().cast("array<int>")))
    return (split.join(dropped, ["doc_id", "mark"], "left").select("doc_id", "lines", stay.alias("stay"))
            .select("doc_id", n.cast("long").alias("n_lines"), (n - F.size("stay")).cast("long").alias("n_dropped"),
                    F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n").alias("text")))


class LineRuns:
    """Levels of sorted runs: per line hash, the ``least_docs`` largest ids of documents that hold it.

    Batches must come by falling ids. A line is settled once a run has that many ids for it.
    """

    def __init__(self, spark: SparkSession, least_docs: int):
        self.spark, self.least_docs = spark, least_docs
        self.levels: list[list[tuple[DataFrame, str]]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add the lines of a batch (``h1``, ``h2``, ``doc_id``) that are not settled yet."""
        # A line that many documents share is cut to its largest ids before it is shuffled.
        largest = F.dense_rank().over(Window.partitionBy(*HASH).orderBy(F.desc("doc_id")))
        own = (lines.select(*HASH, "doc_id").withColumn("place", largest).where(F.col("place") <= self.least_docs)
               .groupBy(*HASH).agg(F.sort_array(F.collect_set("doc_id"), asc=False).alias("docs")))
        for run, _ in sum(self.levels, []):
            own = own.join(run.where(F.size("docs") >= self.least_docs).hint("merge"), list(HASH), "left_anti")
        self.levels[0].append(materialize_sorted(own, *HASH))
        for k, level in enumerate(self.levels):
            if len(level) >= PER_LEVEL:
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(materialize_sorted(self._merge(level), *HASH))
                self.levels[k] = []
                for _, folder in level:
                    release(self.spark, folder)

    def merged(self) -> DataFrame:
        """One row per line hash of all runs."""
        return self._merge(sum(self.levels, []))

    def release(self) -> None:
        for _, folder in sum(self.levels, []):
            release(self.spark, folder)
        self.levels = [[]]

    def _merge(self, runs: list[tuple[DataFrame, str]]) -> DataFrame:
        # Read as one table: Spark 4.1 takes a union of bucketed tables for grouped when it is not.
        together = self.spark.read.schema(runs[0][0].schema).parquet(*[folder for _, folder in runs])
        docs = F.sort_array(F.array_distinct(F.flatten(F.collect_list("docs"))), asc=False)
        return together.groupBy(*HASH).agg(F.slice(docs, 1, self.least_docs).alias("docs"))


def _hashes(lines: Column, least_length: int) -> Column:
    """Two hashes per line of what makes lines alike; NULL for a short one."""
    plain = lambda x: F.octet_length(x) == F.length(x)  # ASCII has no other letters than A-Z to change
    lower = lambda x: F.when(plain(x), F.lower(x)).otherwise(
        F.translate(x, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    # One step after the other: within one, Spark would compute the line anew for every use.
    bare = F.transform(lines, lambda x: F.btrim(x, F.lit(SPACE)))
    keys = F.transform(bare, lambda x: F.when(F.length(x) >= least_length, lower(x)))
    return F.transform(keys, lambda x: F.when(x.isNotNull(), F.struct(
        *[F.xxhash64(F.lit(seed), x).alias(h) for seed, h in enumerate(HASH)])))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines counted and dropped per document, and a digest of the text that remains."""
    found = drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
