"""Data faults of recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.operators.kinematics import VEHICLE, dedupe_tracks
from lanewatch.session import materialize
from lanewatch.sources.tables import TrajectoryTables, scan_tracks, scan_vehicle_meta

COUNTS = ("n_rows", "n_vehicles", "n_repeats", "n_conflicts", "n_missing_frames", "n_no_direction", "n_lost_leaders")


def audit_recordings(t: TrajectoryTables) -> DataFrame:
    """One row per recording: whether it is ``usable`` (has tracks and vehicle metadata), counts
    of its faults, and ``max_step``, the longest way in x between two rows of a vehicle.

    Repeats and conflicts are counted over all rows, the other faults over one row per vehicle
    and frame. Recordings without tracks have zeros.
    """
    frames = materialize(dedupe_tracks(scan_tracks(t, t.recordings)).select(
        *VEHICLE, "frame", "x", "precedingId", "n_rows", "conflict"))
    before = Window.partitionBy(*VEHICLE).orderBy("frame").rowsBetween(Window.unboundedPreceding, -1)
    vehicles = (frames.withColumn("step", F.abs(F.col("x") - F.last("x", ignorenulls=True).over(before)))
                .groupBy(*VEHICLE)
                .agg(F.sum("n_rows").alias("rows"), F.count("*").alias("keys"), F.count_if("conflict").alias("conflicts"),
                     (F.max("frame") - F.min("frame") + 1 - F.count("*")).alias("missing"), F.max("step").alias("step")))
    faults = (vehicles.join(scan_vehicle_meta(t), list(VEHICLE), "left").groupBy("recordingId")
              .agg(F.sum("rows").alias("n_rows"), F.count("*").alias("n_vehicles"),
                   F.sum(F.col("rows") - F.col("keys")).alias("n_repeats"), F.sum("conflicts").alias("n_conflicts"),
                   F.sum("missing").alias("n_missing_frames"), F.count_if(F.col("drivingDirection").isNull()).alias("n_no_direction"),
                   F.max("step").alias("max_step")))
    present = frames.select("recordingId", "frame", F.col("id").alias("precedingId"))
    lost = (frames.where("precedingId <> 0").join(present, ["recordingId", "frame", "precedingId"], "left_anti")
            .groupBy("recordingId").agg(F.count("*").alias("n_lost_leaders")))
    described = t.tracks_meta.select("recordingId").distinct().withColumn("_described", F.lit(True))
    return (t.recordings.select("recordingId").join(faults, "recordingId", "left").join(lost, "recordingId", "left")
            .join(described, "recordingId", "left")
            .select("recordingId", (F.col("n_rows").isNotNull() & F.col("_described").isNotNull()).alias("usable"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS], "max_step"))
