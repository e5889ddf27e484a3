"""Session settings the pipeline relies on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs expect: runtime re-planning (broadcast of small dimensions found at
# run time, skew splitting, partition coalescing), UTC time, Arrow for pandas batches.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "lanewatch", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for command-line runs and tests)."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster's checkpoint setting, the same in every session.

    Jobs write their intermediate and output tables below it, never to a machine-local
    temporary folder. Spark itself gives each session a folder of its own below the one that
    was set; what lasts longer than a session must not lie there.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d and spark.sparkContext.getCheckpointDir():
        d = os.path.dirname(spark.sparkContext.getCheckpointDir())
    if not d and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own disk is the shared folder.
        d = tempfile.mkdtemp(prefix="lanewatch-")
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the context's checkpoint folder the one the cluster names, and return it."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return checkpoint_root(spark)


_written: set[str] = set()


def materialize(df):
    """Write a DataFrame as a Parquet table in the shared checkpoint folder and continue
    from the written copy.

    Used where a stage feeds several branches of one plan: the branches then read the
    written rows (with column pruning and filter pushdown) instead of recomputing the
    stage, and a lost executor costs a re-read, not a recomputation from the raw tables.
    The stage is computed once (an RDD checkpoint would compute it a second time). Its folder is
    removed when the process ends.
    """
    return materialize_at(df)[0]


def materialize_at(df):
    """As ``materialize``, also returning the folder, for ``release`` once it is not needed."""
    spark = df.sparkSession
    path = work_folder(spark, "stage")
    df.write.mode("error").parquet(path)
    _note(spark, path)
    return spark.read.schema(df.schema).parquet(path), path


def materialize_sorted(df, *keys: str):
    """As ``materialize_at``, in sorted buckets by ``keys``: joins on them read the buckets as they
    are, without a shuffle. ``df`` should be grouped by ``keys``, so that each bucket is one file."""
    spark = df.sparkSession
    path, name = work_folder(spark, "stage"), f"lanewatch_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    _note(spark, path)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the name only: the files stay, and the frame knows its buckets
    return table, path


def _note(spark: SparkSession, path: str) -> None:
    """Remember a stage folder just written; it is removed with the process, unless released before."""
    target, files = _hadoop(spark, path)
    files.deleteOnExit(target)
    _written.add(path)


def _hadoop(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def release(spark: SparkSession, path: str) -> None:
    """Remove a stage folder that was written in this process."""
    if path in _written:
        target, files = _hadoop(spark, path)
        files.delete(target, True)
        _written.discard(path)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return os.path.join(ensure_checkpoint_dir(spark), "lanewatch", name, uuid.uuid4().hex)


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables unless told otherwise.

    ``spark.lanewatch.outputDir`` wins when set; otherwise a folder below the
    checkpoint root.
    """
    d = spark.conf.get("spark.lanewatch.outputDir", None)
    return d or os.path.join(checkpoint_root(spark), "lanewatch", "output")
