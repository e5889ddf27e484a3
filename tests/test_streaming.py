"""Results kept current from arriving data equal the batch results over all data."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from lanewatch.plans import frame_queries as fq
from lanewatch.sources.tables import read_table
from lanewatch.streaming import risk_updates as R


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_equals_batch(spark):
    d = data_dir("sf0.001")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = R.stream_lane_ttc_risk(spark, d, state)
    assert _same(got, fq.lane_ttc_risk(spark, d))
    # A second start finds nothing new and leaves the table as it was.
    again = R.stream_lane_ttc_risk(spark, d, state)
    assert _same(again, got)


def test_stream_over_files_arriving_in_parts(spark):
    d = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tracks = read_table(spark, d, "tracks")
    incoming = os.path.join(work, "incoming")
    stream = R.TtcRiskStream(spark, d, os.path.join(work, "state"))
    # The same rows arrive as three files; two of them wait when the stream starts again.
    tracks.where(F.pmod(F.col("frame"), 3) == 0).coalesce(1).write.mode("append").parquet(incoming)
    stream.run(incoming).awaitTermination()
    for i in (1, 2):
        tracks.where(F.pmod(F.col("frame"), 3) == i).coalesce(1).write.mode("append").parquet(incoming)
    query = stream.run(incoming)
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1  # what waits is worked on once
    assert _same(stream.table(), fq.lane_ttc_risk(spark, d))


def test_incremental_runs_equal_batch(spark):
    d = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = os.path.join(work, "first")
    recs = read_table(spark, d, "recordings")
    keep = recs.select("recordingId").orderBy("recordingId").limit(2)
    for name in ("recordings", "tracks_meta", "tracks"):
        read_table(spark, d, name).join(keep, "recordingId", "left_semi").write.parquet(
            os.path.join(first, f"{name}.parquet"))
    store = os.path.join(work, "store")
    R.incremental_risk_dataset(spark, first, store)
    got = R.incremental_risk_dataset(spark, d, store)
    want = fq.lane_windows(spark, d).select(*R.INCREMENTAL_COLUMNS)
    assert _same(got, want)
    rerun = R.incremental_risk_dataset(spark, d, store)
    assert _same(rerun, want)


def test_a_recording_left_without_windows_loses_its_old_ones(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "windows")
    schema = "laneId int, t0 double, recId bigint"
    assert R.stored_windows(spark, path, schema).count() == 0
    ids = spark.createDataFrame([(1,), (2,), (3,)], "recordingId bigint")
    R.replace_partitions(spark.createDataFrame([(2, 0.0, 1), (2, 10.0, 2), (3, 0.0, 3)], schema), ids, path, "recId")
    R.replace_partitions(spark.createDataFrame([(2, 20.0, 2)], schema), ids.where("recordingId < 3"), path, "recId")
    assert sorted(map(tuple, R.stored_windows(spark, path, schema).collect())) == [(2, 20.0, 2), (3, 0.0, 3)]


def _copy_recordings(spark, source, folder, pick, new_id=None):
    """Adds the recordings where ``pick`` holds to the tables in ``folder``, under another id if given."""
    for name in ("recordings", "tracks_meta", "tracks"):
        rows = read_table(spark, source, name).where(pick)
        if new_id is not None:
            rows = rows.withColumn("recordingId", F.lit(new_id).cast("bigint"))
        rows.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_only_recordings_whose_anchors_moved_are_recomputed(spark):
    d, work = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder, one = os.path.join(work, "in"), F.col("recordingId") == 1
    updates = R.IncrementalWindows(spark, os.path.join(work, "store"))
    _copy_recordings(spark, d, folder, one)
    assert updates.update(folder) == [1]
    _copy_recordings(spark, d, folder, one, new_id=50)  # the same road, just as far: the anchors stay
    assert updates.update(folder) == [50]
    tracks = read_table(spark, d, "tracks").where(one)
    _copy_recordings(spark, d, folder, one & (F.col("recordingId") != 1))  # nothing new
    assert updates.update(folder) == []
    for name in ("recordings", "tracks_meta"):
        read_table(spark, d, name).where(one).withColumn("recordingId", F.lit(60).cast("bigint")).write.mode("append").parquet(
            os.path.join(folder, f"{name}.parquet"))
    (tracks.withColumn("recordingId", F.lit(60).cast("bigint")).withColumn("x", F.col("x") * 0.5)
     .write.mode("append").parquet(os.path.join(folder, "tracks.parquet")))
    got = updates.update(folder)
    assert got in ([60], [1, 50, 60])  # the median of three extents is one of the first two
    assert _same(updates.table(), fq.lane_windows(spark, folder).select(*R.INCREMENTAL_COLUMNS))


def test_state_is_found_again_by_the_next_session():
    """Two sessions with the same settings, one after the other, in a process of their own."""
    program = """
import sys
from lanewatch.session import build_session
from lanewatch.streaming import risk_updates as R
folders = []
for _ in range(2):
    spark = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": sys.argv[2]})
    first = R.IncrementalWindows(spark, R.state_folder(spark, "incremental_risk_dataset", sys.argv[1])).processed().count()
    rows = [R.incremental_risk_dataset(spark, sys.argv[1]).count(), R.stream_lane_ttc_risk(spark, sys.argv[1]).count()]
    folders.append((R.state_folder(spark, "x", sys.argv[1]), first > 0, rows))
    spark.stop()
assert folders[0][0] == folders[1][0] and folders[0][2] == folders[1][2], folders
assert [f[1] for f in folders] == [False, True], folders
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(R.__file__)))
    env = {**os.environ, "PYTHONPATH": os.path.dirname(root)}
    subprocess.run([sys.executable, "-c", program, data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")],
                   check=True, env=env, timeout=600)
