"""The trajectory plan: raw tracks to per-frame risk metrics and lane windows.

``TrajectoryPlan`` builds one lazy DataFrame per stage and shares them, so any query
over the stages is one Spark plan. Shuffles of frame-level data:

1. by vehicle ``(recordingId, id)``: dedupe, smoothing, jerk, in-lane lag, lane stats;
2. by recording and stretch of frames: the three leader lookups, in one per-frame list;
3. window aggregates on ``(recordingId, laneId, t0)``, each pre-aggregated map-side.

Stages that feed several branches are written once to the shared checkpoint folder
(``materialize``): the kept recordings, what the lane table needs of each vehicle, the lane
table itself (a few rows per recording), and the per-frame risk table that every window
aggregate reads. Without that, each branch would re-derive the stage from the raw tracks.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.timeparse import start_epoch_seconds
from lanewatch.operators import geometry as geo
from lanewatch.operators import kinematics as kin
from lanewatch.operators import safety
from lanewatch.operators import windows as win
from lanewatch.params import ABS_TIME_COLUMNS, DEFAULT_PARAMS, WINDOW_COLUMNS, RiskParams
from lanewatch.session import materialize
from lanewatch.sources.tables import (TrajectoryTables, scan_recordings, scan_tracks,
                                      scan_vehicle_meta, skipped_recordings)

KEY = win.KEY


class TrajectoryPlan:
    """Lazily built stages of the risk pipeline over one set of input tables."""

    def __init__(self, tables: TrajectoryTables, params: RiskParams = DEFAULT_PARAMS, align_locations: bool = True,
                 anchors: DataFrame | None = None):
        """Without ``align_locations`` each recording's own extent places its detector lines.

        ``anchors`` gives the extents of locations whose recordings are not all in ``tables``.
        """
        self.tables = tables
        self.p = params
        self.align_locations = align_locations
        self.anchors = anchors

    # ---- sources -------------------------------------------------------------------
    @cached_property
    def recordings(self) -> DataFrame:
        return materialize(scan_recordings(self.tables))

    @cached_property
    def skipped(self) -> DataFrame:
        return skipped_recordings(self.tables)

    @cached_property
    def raw_tracks(self) -> DataFrame:
        return scan_tracks(self.tables, self.recordings)

    @cached_property
    def vehicles(self) -> DataFrame:
        return scan_vehicle_meta(self.tables)

    @cached_property
    def deduped(self) -> DataFrame:
        return kin.dedupe_tracks(self.raw_tracks)

    @cached_property
    def frame_rates(self) -> list[float]:
        """Distinct frame rates of the kept recordings (a handful of values)."""
        rows = self.recordings.select("frameRate").distinct().collect()
        return sorted(r[0] for r in rows if r[0] is not None)

    @cached_property
    def start_times(self) -> DataFrame:
        return self.tables.recordings.select(
            "recordingId", start_epoch_seconds("startTime").alias("start_epoch_s"))

    # ---- vehicle stage ---------------------------------------------------------------
    @cached_property
    def timed(self) -> DataFrame:
        rec = self.recordings.select("recordingId", "frameRate", "duration")
        return kin.frame_time(self.deduped, rec)

    @cached_property
    def directed(self) -> DataFrame:
        return kin.attach_direction(self.timed, self.vehicles)

    @cached_property
    def smoothed(self) -> DataFrame:
        return kin.smooth_kinematics(self.directed, self.frame_rates, self.p.accel_clip)

    @cached_property
    def kinematic(self) -> DataFrame:
        return kin.previous_position(kin.vehicle_jerk(self.smoothed))

    # ---- lanes and locations ------------------------------------------------------------
    @cached_property
    def vehicle_lanes(self) -> DataFrame:
        """What the lane table needs of the tracks: a row per vehicle and lane. Written once."""
        return materialize(geo.vehicle_lanes(self.deduped))

    @cached_property
    def lane_direction(self) -> DataFrame:
        return geo.lane_direction(kin.attach_direction(self.vehicle_lanes, self.vehicles))

    @cached_property
    def lane_orientation(self) -> DataFrame:
        return geo.lane_orientation(self.vehicle_lanes)

    @cached_property
    def location_anchors(self) -> DataFrame:
        if self.anchors is not None:
            return self.anchors
        return geo.location_anchors(self.raw_tracks, self.recordings, self.p.anchor_accuracy)

    @cached_property
    def section_lines(self) -> DataFrame:
        return self.lane_table.where(F.col("X_up").isNotNull()).select(
            "recordingId", "laneId", "locationId", "inc", "X_up", "X_down", "loc_x_up", "loc_x_down")

    @cached_property
    def lane_table(self) -> DataFrame:
        """Every lane seen in the tracks: orientation, direction, detector lines (if any),
        and its recording's duration and frame rate. Small; written once."""
        anchors = self.location_anchors if self.align_locations else geo.recording_extents(
            self.raw_tracks, self.recordings, self.p.anchor_accuracy)
        lines = geo.section_lines(self.lane_direction, self.lane_orientation, self.recordings, anchors, self.p.alpha)
        t = (self.lane_orientation.select("recordingId", "laneId", "inc")
             .join(self.lane_direction.select("recordingId", "laneId", "drivingDirection"),
                   ["recordingId", "laneId"], "left")
             .join(lines.drop("inc"), ["recordingId", "laneId"], "left")
             .join(self.recordings.select("recordingId", "duration", "frameRate"), "recordingId"))
        return materialize(t)

    @cached_property
    def lanes(self) -> DataFrame:
        """Lanes with detector lines and a direction, with the recording duration."""
        return self.lane_table.where(F.col("X_up").isNotNull() & F.col("drivingDirection").isNotNull())

    # ---- frames with geometry --------------------------------------------------------------
    @cached_property
    def aligned(self) -> DataFrame:
        """Vehicle frames with lane sign, aligned speed, detector lines and crossing flags."""
        counted = F.col("X_up").isNotNull() & F.col("drivingDirection").isNotNull()  # as in ``lanes``
        lanes = self.lane_table.select("recordingId", "laneId", "inc", "X_up", "X_down", counted.alias("in_lanes"))
        f = self.kinematic.join(lanes, ["recordingId", "laneId"], "inner")
        return geo.crossing_flags(geo.align_direction(f))

    @cached_property
    def crossing_events(self) -> DataFrame:
        return geo.crossing_events(self.aligned)

    # ---- per-frame risk -----------------------------------------------------------------
    @cached_property
    def with_leaders(self) -> DataFrame:
        return safety.attach_leaders(self.aligned, self.p.leader_scope)

    @cached_property
    def frame_ssm(self) -> DataFrame:
        return safety.worst_leader(safety.frame_ssm(safety.effective_gap(self.with_leaders, self.p), self.p))

    # ---- windows of traffic alone -----------------------------------------------------------
    @cached_property
    def traffic_frames(self) -> DataFrame:
        """Frames of lanes with detector lines, one row per window; no leaders, no risk."""
        lanes = self.lanes.select("recordingId", "laneId")
        return win.assign_windows(self.aligned.join(lanes, ["recordingId", "laneId"], "left_semi"), self.p.window_sec, self.p.stride_sec)

    @cached_property
    def traffic_windows(self) -> DataFrame:
        return win.traffic_windows(self.traffic_frames, self.lanes, self.p)

    # ---- windows -----------------------------------------------------------------------------
    @cached_property
    def window_frames(self) -> DataFrame:
        """Per-frame risk rows of lanes with detector lines, written once for the window stage."""
        return materialize(self.frame_ssm.where("in_lanes").select(*win.FRAME_COLUMNS))

    @cached_property
    def windowed(self) -> DataFrame:
        """Frames of lanes with detector lines, one row per window containing them."""
        return win.assign_windows(self.window_frames, self.p.window_sec, self.p.stride_sec)

    @cached_property
    def active_windows(self) -> DataFrame:
        return win.active_windows(self.windowed, self.lanes, self.p.window_sec,
                                  self.p.stride_sec, self.p.keep_empty)

    @cached_property
    def buckets(self) -> DataFrame:
        return win.risk_buckets(self.windowed, self.p)

    @cached_property
    def window_features(self) -> DataFrame:
        return win.window_features(
            self.active_windows,
            win.frame_aggregates(self.windowed, self.p),
            win.vehicle_aggregates(self.windowed),
            win.bucket_aggregates(self.buckets),
            self.p)

    @cached_property
    def lane_windows(self) -> DataFrame:
        """The lane-window table: 60 columns in stored order (63 with absolute time)."""
        return self.described_windows.select(*WINDOW_COLUMNS, *(ABS_TIME_COLUMNS if self.p.abs_time else ()))

    @cached_property
    def described_windows(self) -> DataFrame:
        """Window features with the keys and parameters of the run."""
        p = self.p
        wf = self.window_features.join(
            self.lanes.select("recordingId", "laneId", "loc_x_up", "loc_x_down", "frameRate"),
            ["recordingId", "laneId"], "left")
        wf = (wf.withColumn("recId", F.col("recordingId"))
              .withColumn("alpha", F.lit(float(p.alpha)))
              .withColumn("window", F.lit(float(p.window_sec)))
              .withColumn("stride", F.lit(float(p.stride_sec)))
              .withColumn("fps", F.col("frameRate"))
              .withColumn("params_json", F.lit(p.to_json(location_anchors_used=self.align_locations))))
        if p.abs_time:
            wf = (wf.join(self.start_times, "recordingId", "left")
                  .withColumn("t_abs0", F.col("start_epoch_s") + F.col("t0"))
                  .withColumn("t_abs1", F.col("start_epoch_s") + F.col("t1")))
        return wf
