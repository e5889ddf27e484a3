"""Trajectory queries: each takes a session and the folder holding the input tables
(``recordings``, ``tracks_meta``, ``tracks``) and returns one lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.functions.timeparse import start_epoch_seconds
from lanewatch.operators import audit, episodes
from lanewatch.operators import kinematics as kin
from lanewatch.operators import safety
from lanewatch.operators import windows as win
from lanewatch.params import DEFAULT_PARAMS, RiskParams
from lanewatch.plans.trajectory import TrajectoryPlan
from lanewatch.session import materialize
from lanewatch.sources.tables import TRACK_COLUMNS, TrajectoryTables, read_table

VF = ("recordingId", "id", "frame")
KEY = ("recordingId", "laneId", "t0")
RISK = ("TTC", "DRAC", "DRAC_valid_mask", "PSD", "PSD_valid_mask", "TTC_L", "DRAC_L", "DRAC_L_valid_mask",
        "TTC_R", "DRAC_R", "DRAC_R_valid_mask")


def plan_for(spark: SparkSession, folder: str, params: RiskParams = DEFAULT_PARAMS) -> TrajectoryPlan:
    return TrajectoryPlan(TrajectoryTables.load(spark, folder), params)


# ---- sources -------------------------------------------------------------------------------
def scan_recordings(spark, folder) -> DataFrame:
    """Recordings that have both tracks and vehicle metadata."""
    return plan_for(spark, folder).recordings


def skipped_recordings(spark, folder) -> DataFrame:
    """Recordings that were skipped, with the missing input named."""
    return plan_for(spark, folder).skipped


def scan_tracks(spark, folder) -> DataFrame:
    """Typed raw track rows of kept recordings, supplied headway and TTC renamed."""
    return plan_for(spark, folder).raw_tracks.select(*TRACK_COLUMNS)


def scan_vehicle_meta(spark, folder) -> DataFrame:
    """One driving direction per vehicle."""
    return plan_for(spark, folder).vehicles


def dedupe_tracks(spark, folder) -> DataFrame:
    """One row per vehicle frame with its repeat count and a conflict flag."""
    return plan_for(spark, folder).deduped


def track_conflicts(spark, folder) -> DataFrame:
    """Raw rows of vehicle frames whose repeated rows disagree (quarantine table)."""
    plan = plan_for(spark, folder)
    return kin.conflicting_rows(plan.raw_tracks, plan.deduped)


def absolute_time(spark, folder) -> DataFrame:
    """Epoch seconds of each recording's start time text."""
    rec = read_table(spark, folder, "recordings")
    return rec.select("recordingId", start_epoch_seconds("startTime").alias("start_epoch_s"))


# ---- vehicle stage ---------------------------------------------------------------------------
def frame_time(spark, folder) -> DataFrame:
    """Time since recording start and frame duration of every vehicle frame."""
    return plan_for(spark, folder).timed.select(*VF, "time", "dt")


def attach_direction(spark, folder) -> DataFrame:
    """Each vehicle frame with its vehicle's driving direction (NULL when unknown)."""
    return plan_for(spark, folder).directed.select(*VF, "laneId", "drivingDirection")


def smooth_kinematics(spark, folder) -> DataFrame:
    """Centred moving means of speed and acceleration per vehicle, raw copies kept."""
    return plan_for(spark, folder).smoothed.select(
        *VF, "xVelocity_raw", "xAcceleration_raw", "xVelocity_s", "xAcceleration_s")


def vehicle_jerk(spark, folder) -> DataFrame:
    """Frame-to-frame change of smoothed acceleration times the frame rate."""
    return plan_for(spark, folder).kinematic.select(*VF, "jerk")


def previous_position(spark, folder) -> DataFrame:
    """Previous x of the same vehicle within the same lane."""
    return plan_for(spark, folder).kinematic.select(*VF, "laneId", "x", "x_prev")


# ---- lanes and geometry ------------------------------------------------------------------------
def lane_direction(spark, folder) -> DataFrame:
    """Dominant driving direction of each lane."""
    return plan_for(spark, folder).lane_direction


def lane_orientation(spark, folder) -> DataFrame:
    """Whether each lane's traffic moves towards larger x."""
    return plan_for(spark, folder).lane_orientation


def location_anchors(spark, folder) -> DataFrame:
    """Road extent per location from exact per-recording x percentiles."""
    return plan_for(spark, folder).location_anchors


def approx_location_anchors(spark, folder) -> DataFrame:
    """Road extent per location from approximate per-recording x percentiles."""
    return plan_for(spark, folder, DEFAULT_PARAMS.with_(anchor_accuracy=10000)).location_anchors


def section_lines(spark, folder) -> DataFrame:
    """Upstream and downstream detector lines per lane."""
    return plan_for(spark, folder).section_lines


def align_direction(spark, folder) -> DataFrame:
    """Frame position and smoothed speed along the lane's direction of travel."""
    return plan_for(spark, folder).aligned.select(*VF, "laneId", "v_dir", "v_abs", "x_dir")


def crossing_events(spark, folder) -> DataFrame:
    """Passages of the detector lines per vehicle and lane."""
    return plan_for(spark, folder).crossing_events


# ---- per-frame risk ---------------------------------------------------------------------------------
def attach_leaders(spark, folder, scope: str = "lane") -> DataFrame:
    """Position, raw speed and length of each frame's leader and side leaders."""
    plan = plan_for(spark, folder, DEFAULT_PARAMS.with_(leader_scope=scope))
    return plan.with_leaders.select(
        *VF, *[f"{p}_lead_{a}" for p in ("B", "L", "R") for a in ("x", "v", "len")])


def preceding_velocity(spark, folder) -> DataFrame:
    """The leader's smoothed and raw speed in the same frame, in any lane."""
    plan = plan_for(spark, folder)
    f = safety.preceding_velocity(plan.smoothed)
    return f.select(*VF, "precedingId", "lead_v_s", "lead_v_raw")


def effective_gap(spark, folder) -> DataFrame:
    """Bumper gap to the leader, shrunk by the safety margins."""
    plan = plan_for(spark, folder)
    return safety.effective_gap(plan.with_leaders, plan.p).select(*VF, "D_net", "D_eff", "D")


def frame_ttc(spark, folder) -> DataFrame:
    """Time to collision with the leader per frame."""
    return plan_for(spark, folder).frame_ssm.select(*VF, "dv", "TTC")


def frame_drac(spark, folder) -> DataFrame:
    """Deceleration rate needed to avoid a crash per frame."""
    return plan_for(spark, folder).frame_ssm.select(*VF, "DRAC", "DRAC_valid_mask")


def frame_psd(spark, folder) -> DataFrame:
    """Proportion of stopping distance per frame."""
    return plan_for(spark, folder).frame_ssm.select(*VF, "PSD", "PSD_valid_mask")


def frame_ssm(spark, folder) -> DataFrame:
    """All per-frame risk metrics for the leader and both side leaders."""
    return plan_for(spark, folder).frame_ssm.select(*VF, "laneId", *RISK)


def leader_scope_recording(spark, folder) -> DataFrame:
    """All per-frame risk metrics with leaders looked up in any lane, so that side leaders count."""
    return plan_for(spark, folder, DEFAULT_PARAMS.with_(leader_scope="recording")).frame_ssm.select(*VF, "laneId", *RISK)


def conflict_episodes(spark, folder) -> DataFrame:
    """Who followed whom dangerously, when, for how long and how severely."""
    plan = plan_for(spark, folder)
    return episodes.conflict_episodes(plan.frame_ssm, plan.p)


def audit_recordings(spark, folder) -> DataFrame:
    """Data faults of every recording, to repair it or leave it out before a run."""
    return audit.audit_recordings(TrajectoryTables.load(spark, folder))


def worst_leader(spark, folder) -> DataFrame:
    """Lowest TTC, highest valid DRAC and valid PSD per frame."""
    return plan_for(spark, folder).frame_ssm.select(*VF, "laneId", "time", "ttc_min", "drac_max", "psd")


def frame_ssm_basic(spark, folder) -> DataFrame:
    """Simple metrics from supplied headway and TTC and the leader's raw speed."""
    plan = plan_for(spark, folder)
    f = safety.preceding_velocity(plan.smoothed)
    return safety.frame_ssm_basic(f, plan.p)


def weighted_percentile(spark, folder) -> DataFrame:
    """Time-weighted 5th and 50th percentiles of the supplied TTC per lane."""
    from lanewatch.operators.quantiles import lane_weighted_percentiles
    plan = plan_for(spark, folder)
    f = plan.timed.where(F.col("ttc_src") > 0)
    return lane_weighted_percentiles(f, "ttc_src", "dt", {"ttc_wp05": 0.05, "ttc_wp50": 0.5})


# ---- windows ---------------------------------------------------------------------------------------------
def assign_windows(spark, folder, W: float = 10.0, stride: float = 10.0) -> DataFrame:
    """Every (vehicle frame, window) pair with the frame inside the window."""
    plan = plan_for(spark, folder)
    return win.assign_windows(plan.timed, W, stride).select(*VF, "laneId", "t0", "t1")


def active_windows(spark, folder, keep_empty: bool = False) -> DataFrame:
    """Lane windows with at least one detector crossing (or all with keep_empty)."""
    plan = plan_for(spark, folder, DEFAULT_PARAMS.with_(keep_empty=keep_empty))
    return win.active_windows(plan.traffic_frames, plan.lanes, plan.p.window_sec, plan.p.stride_sec, keep_empty)


def _features(spark, folder, cols) -> DataFrame:
    return plan_for(spark, folder).window_features.select(*KEY, *cols)


def _traffic(spark, folder, cols) -> DataFrame:
    return plan_for(spark, folder).traffic_windows.select(*KEY, *cols)


def section_flow(spark, folder) -> DataFrame:
    """Flow at the two detector lines per lane window, veh/s."""
    return _traffic(spark, folder, ["UF", "DF"])


def section_speed_length(spark, folder) -> DataFrame:
    """Mean speed and length of the crossings at each line per lane window."""
    return _traffic(spark, folder, ["UAS", "UAL", "DAS", "DAL", "UAS_mask", "UAL_mask", "DAS_mask", "DAL_mask"])


def section_density(spark, folder) -> DataFrame:
    """Density at each detector line per lane window, veh/m."""
    return _traffic(spark, folder, ["UD", "DD", "UD_mask", "DD_mask"])


def flow_density_gradients(spark, folder) -> DataFrame:
    """Relative change of flow and density between the lines per lane window."""
    return _traffic(spark, folder, ["rq_rel", "rk_rel", "rq_rel_mask", "rk_rel_mask"])


def edie_density(spark, folder) -> DataFrame:
    """Space-time density over the detector segment per lane window, veh/km."""
    return _traffic(spark, folder, ["K_EDIE", "K_EDIE_mask"])


def density_consistency(spark, folder) -> DataFrame:
    """Line density against space-time density per lane window."""
    return _traffic(spark, folder, ["K_QV", "QKV_relerr_q", "QKV_relerr_q_mask"])


def speed_variation(spark, folder) -> DataFrame:
    """Coefficient of variation of speed in the segment per lane window."""
    return _traffic(spark, folder, ["CV_v", "CV_v_mask"])


def braking_exposure(spark, folder) -> DataFrame:
    """Braking exposure per vehicle and distinct vehicles per lane window."""
    return _traffic(spark, folder, ["E_BRK", "E_BRK_mask", "Nveh_win_q"])


def jerk_ratio(spark, folder) -> DataFrame:
    """Share of hard negative jerks per lane window."""
    return _traffic(spark, folder, ["JBR", "JBR_mask"])


def ttc_quantile(spark, folder) -> DataFrame:
    """5th percentile of per-vehicle minimum TTC per lane window (frame fallback)."""
    return _features(spark, folder, ["TTC_p05"])


def drac_quantile(spark, folder) -> DataFrame:
    """95th percentile of per-vehicle maximum DRAC per lane window (frame fallback)."""
    return _features(spark, folder, ["DRAC_p95"])


def psd_quantile(spark, folder) -> DataFrame:
    """95th percentile of valid frame PSD per lane window."""
    return _features(spark, folder, ["PSD_p95"])


def risk_buckets(spark, folder) -> DataFrame:
    """Worst risk value, exposure time and weight per second of each active window."""
    plan = plan_for(spark, folder)
    long = win.long_risk_buckets(plan.buckets)
    return long.join(plan.active_windows.select(*KEY), list(KEY), "left_semi")


def risk_labels(spark, folder) -> DataFrame:
    """Graded four-class TTC, DRAC and PSD labels per lane window."""
    return _features(spark, folder, [
        "TTC_weight_avg", "DRAC_weight_avg", "PSD_weight_avg", "PSD_weight_avg_time",
        "TTC_cls4", "DRAC_cls4", "PSD_cls4", "TTC_cls_mask", "DRAC_cls_mask", "PSD_cls_mask"])


def risk_exposure(spark, folder) -> DataFrame:
    """Time at each risk weight per lane window and metric."""
    return _features(spark, folder, [f"{m}_exp_s{k}" for m in ("TTC", "DRAC", "PSD") for k in (1, 2, 3)])


def risk_extremes(spark, folder) -> DataFrame:
    """Extreme and time-weighted tail bucket values per lane window."""
    return _features(spark, folder, ["TTC_time_min", "TTC_time_p05", "DRAC_time_max",
                                     "DRAC_time_p95", "PSD_time_min", "PSD_time_p05"])


def threshold_sensitivity(spark, folder, factors=(0.8, 0.9, 1.0, 1.1, 1.2)) -> DataFrame:
    """Windows per risk class under tighter and looser thresholds."""
    plan = plan_for(spark, folder)
    return win.threshold_sensitivity(materialize(plan.buckets), materialize(plan.active_windows.select(*KEY)), factors, plan.p)


def lane_ttc_risk(spark, folder) -> DataFrame:
    """Which lanes had dangerous following, and when: TTC risk class per active window."""
    return plan_for(spark, folder).window_features.select(
        *KEY, "drivingDirection", "TTC_weight_avg", "TTC_cls4")


def run_provenance(spark, folder) -> DataFrame:
    """Run keys and parameters attached to every lane window."""
    return plan_for(spark, folder).lane_windows.select(
        "recId", "locationId", "drivingDirection", "laneId", "t0", "alpha", "window", "stride",
        "fps", "loc_x_up", "loc_x_down", "params_json")


def lane_windows(spark, folder) -> DataFrame:
    """The full 60-column lane-window dataset."""
    return plan_for(spark, folder).lane_windows


# ---- the same results in SQL ----------------------------------------------------------------
LOCATION_ANCHORS_SQL = """
WITH kept AS (
  SELECT DISTINCT recordingId, locationId FROM recordings
  WHERE recordingId IN (SELECT recordingId FROM tracks)
    AND recordingId IN (SELECT recordingId FROM tracks_meta)),
ext AS (
  SELECT t.recordingId, k.locationId,
         quantile_cont(t.x, 0.01) AS x_lo, quantile_cont(t.x, 0.99) AS x_hi
  FROM tracks t JOIN kept k USING (recordingId)
  WHERE t.x IS NOT NULL AND isfinite(t.x)
  GROUP BY t.recordingId, k.locationId)
SELECT locationId, median(x_lo) AS x_lo, median(x_hi) AS x_hi, count(*)::BIGINT AS n_recordings
FROM ext GROUP BY locationId
"""
