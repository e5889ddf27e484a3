"""Keeping lane-window results current as data arrives.

Every lane-window result depends on whole recordings (smoothing, leader lookups, lane
direction) and on the road anchors of its location (medians over the location's
recordings). So new data changes the windows of its own recordings and, if it moves the
anchors, those of the others at its locations. Both jobs below recompute recordings with the
ordinary batch plan, and replace those recordings' result partitions (dynamic partition
overwrite), which makes every step idempotent:

* ``stream_lane_ttc_risk``: track rows arrive as a Structured Streaming file source.
  Each micro-batch is written to a staging folder named by its batch id, then the
  touched locations are recomputed. A restarted query replays an uncommitted batch
  under the same id, so it overwrites rather than duplicates. Exact repeats and late
  rows are handled by the batch plan's de-duplication over all staged rows.
* ``incremental_risk_dataset``: whole recordings arrive. A log records the recordings
  each run processed and how far each reaches along the road, so that the next run can tell
  which locations' anchors it moves without reading old tracks. The log entry is written only
  after the results, so a stopped run is simply redone.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.operators import geometry as geo
from lanewatch.params import DEFAULT_PARAMS, RiskParams
from lanewatch.plans.trajectory import TrajectoryPlan
from lanewatch.session import materialize, output_root
from lanewatch.sources.tables import TRACKS_SCHEMA, TrajectoryTables, read_table, scan_recordings, scan_tracks, table_path

TTC_RISK_COLUMNS = ("recordingId", "laneId", "t0", "drivingDirection", "TTC_weight_avg", "TTC_cls4")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def locations_to_recompute(recordings: DataFrame, touched: DataFrame, available: DataFrame) -> DataFrame:
    """Recording ids (among ``available``) at the locations of the ``touched`` recordings."""
    locs = recordings.join(touched, "recordingId", "left_semi").select("locationId").distinct()
    return (recordings.join(locs, "locationId", "left_semi")
            .join(available, "recordingId", "left_semi").select("recordingId").distinct())


def replace_partitions(df: DataFrame, redone: DataFrame, path: str, key: str) -> None:
    """Replace the stored windows of all ``redone`` recordings by ``df``.

    A row without a window is stored for each of them, so that recordings left without
    windows lose their old ones too; ``stored_windows`` leaves these rows out.
    """
    marks = redone.select(F.col(redone.columns[0]).alias(key)).distinct()
    (df.unionByName(marks, allowMissingColumns=True).hint("rebalance", key)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(path))


def stored_windows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The windows below ``path``; none if nothing was stored yet."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where("t0 IS NOT NULL")


def state_folder(spark: SparkSession, job: str, folder: str) -> str:
    """Where ``job`` keeps its state for the tables in ``folder``, the same in every session."""
    return os.path.join(output_root(spark), job, hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:16])


# ---- streaming --------------------------------------------------------------------------------
class TtcRiskStream:
    """Lane-window TTC risk classes maintained from a stream of track rows."""

    def __init__(self, spark: SparkSession, folder: str, state_dir: str,
                 params: RiskParams = DEFAULT_PARAMS):
        self.spark = spark
        self.folder = folder
        self.params = params
        self.staged = os.path.join(state_dir, "staged_tracks")
        self.result = os.path.join(state_dir, "result")
        self.checkpoint = os.path.join(state_dir, "checkpoint")

    def source(self, tracks_path: str | None = None) -> DataFrame:
        """Track files as they arrive; all that a micro-batch finds are taken together, since each
        micro-batch recomputes whole locations. A table stored as one file is read through its
        folder with a file-name filter."""
        path = tracks_path or table_path(self.folder, "tracks")
        reader = self.spark.readStream.schema(TRACKS_SCHEMA)
        if _is_dir(self.spark, path):
            return reader.parquet(path)
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = os.path.join(self.staged, f"batch={batch_id}")
        batch.write.mode("overwrite").parquet(arrived)
        staged = spark.read.schema(TRACKS_SCHEMA).parquet(self.staged).select(*TRACKS_SCHEMA.fieldNames())
        recordings = read_table(spark, self.folder, "recordings")
        meta = read_table(spark, self.folder, "tracks_meta")
        touched = spark.read.schema(TRACKS_SCHEMA).parquet(arrived).select("recordingId").distinct()
        redo = materialize(locations_to_recompute(recordings, touched, staged.select("recordingId").distinct()))
        tables = TrajectoryTables(recordings.join(redo, "recordingId", "left_semi"),
                                  meta.join(redo, "recordingId", "left_semi"),
                                  staged.join(redo, "recordingId", "left_semi"))
        risk = TrajectoryPlan(tables, self.params).window_features.select(*TTC_RISK_COLUMNS)
        replace_partitions(risk, redo, self.result, "recordingId")

    def run(self, tracks_path: str | None = None, available_now: bool = True):
        writer = (self.source(tracks_path).writeStream.foreachBatch(self._apply)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def table(self) -> DataFrame:
        schema = ("laneId int, t0 double, drivingDirection int, TTC_weight_avg double, "
                  "TTC_cls4 int, recordingId bigint")
        return stored_windows(self.spark, self.result, schema).select(*TTC_RISK_COLUMNS)


def stream_lane_ttc_risk(spark, folder, state_dir: str | None = None) -> DataFrame:
    """Runs the stream over all track rows available now and returns the result table."""
    s = TtcRiskStream(spark, folder, state_dir or state_folder(spark, "stream_lane_ttc_risk", folder))
    s.run().awaitTermination()
    return s.table()


# ---- whole recordings arriving ---------------------------------------------------------------------
INCREMENTAL_COLUMNS = ("recId", "laneId", "t0", "TTC_cls4", "DRAC_cls4", "PSD_cls4", "params_json")


class IncrementalWindows:
    """The stored lane-window table, brought up to date with the recordings available."""

    LOG = "recordingId bigint, locationId int, x_lo double, x_hi double, run string"

    def __init__(self, spark: SparkSession, store: str, params: RiskParams = DEFAULT_PARAMS):
        self.spark = spark
        self.params = params
        self.table_path = os.path.join(store, "windows")
        self.log_path = os.path.join(store, "processed")

    def processed(self) -> DataFrame:
        """Every recording processed so far: its extent along the road, and the run that processed it."""
        if not _exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], self.LOG)
        return self.spark.read.schema(self.LOG).parquet(self.log_path)

    def update(self, folder: str) -> list[int]:
        """Bring the table up to date; returns the ids of the recordings that were (re)computed."""
        tables = TrajectoryTables.load(self.spark, folder)
        available, before = scan_recordings(tables), self.processed()
        new = materialize(available.join(before, "recordingId", "left_anti"))
        if new.isEmpty():
            return []
        extents = geo.recording_extents(scan_tracks(tables, new), new, self.params.anchor_accuracy)
        entries = materialize(new.select("recordingId", "locationId").join(extents.drop("locationId"), "recordingId", "left")
                              .withColumn("run", F.lit(uuid.uuid4().hex)))
        anchors = materialize(geo.anchors_of(before.unionByName(entries)))
        same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ("locationId", "x_lo", "x_hi")]
        moved = anchors.alias("new").join(geo.anchors_of(before).alias("old"), same[0] & same[1] & same[2], "left_anti")
        redo = materialize(new.select("recordingId").unionByName(
            before.join(moved, "locationId", "left_semi").join(available, "recordingId", "left_semi").select("recordingId")))
        subset = TrajectoryTables(*(t.join(redo, "recordingId", "left_semi")
                                    for t in (tables.recordings, tables.tracks_meta, tables.tracks)))
        windows = TrajectoryPlan(subset, self.params, anchors=anchors).lane_windows
        replace_partitions(windows, redo, self.table_path, "recId")
        entries.write.mode("append").parquet(self.log_path)
        return sorted(r.recordingId for r in redo.collect())

    def table(self) -> DataFrame:
        schema = ("laneId int, t0 double, TTC_cls4 int, DRAC_cls4 int, PSD_cls4 int, params_json string, "
                  "recId bigint")
        return stored_windows(self.spark, self.table_path, schema).select(*INCREMENTAL_COLUMNS)


def incremental_risk_dataset(spark, folder, store: str | None = None) -> DataFrame:
    """One incremental run over the recordings in ``folder``; returns the stored table."""
    inc = IncrementalWindows(spark, store or state_folder(spark, "incremental_risk_dataset", folder))
    inc.update(folder)
    return inc.table()
