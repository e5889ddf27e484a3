"""One small made-up recording, with the results worked out by hand.

Two vehicles drive in lane 5 for ten seconds, seen twice a second. The one behind (1, 4 m long) drives
20 m/s, the one ahead (2, 6 m long) 15 m/s and 60 m further on, so the gap between them closes by 5 m a
second. Vehicles 3 and 4 do the same in lane 2, mirrored at x = 100.
"""

import numpy as np
import pytest

from lanewatch.functions.timeparse import start_epoch_seconds
from lanewatch.operators import safety
from lanewatch.operators import windows as windows_of
from lanewatch.plans.trajectory import TrajectoryPlan
from lanewatch.sources import tables
from lanewatch.sources.tables import RECORDINGS_SCHEMA, TRACKS_META_SCHEMA, TRACKS_SCHEMA, TrajectoryTables

TIMES = [i / 2 for i in range(20)]


def position(vehicle, t):
    x = 20 * t if vehicle in (1, 3) else 60 + 15 * t
    return x if vehicle < 3 else 200 - x


@pytest.fixture(scope="module")
def plan(spark):
    rows = []
    for vehicle in (1, 2, 3, 4):
        way = 1 if vehicle < 3 else -1
        speed, length, slope = (20.0, 4.0, -0.75) if vehicle in (1, 3) else (15.0, 6.0, -1.0)
        for i, t in enumerate(TIMES):
            leader = {1: 2, 3: 4}.get(vehicle, 0)
            rows.append((1, i + 1, vehicle, position(vehicle, t), 0.0, length, 2.0, way * speed, 0.0, slope * i, 0.0, 0.0, 0.0, 0.0, 0.0,
                         leader, 0, None, None, 5 if way > 0 else 2))
    recordings = [(1, 2.0, 7, -1.0, "09.2017", "Tue", "2017-09-05 08:38:00", 10.0, "", ""), (2, 2.0, 7, -1.0, "09.2017", "Tue", "08:38", 10.0, "", "")]
    meta = [(1, v, 4.0, 2.0, 1, 20, "Car", 2 if v < 3 else 1) for v in (1, 2, 3, 4)] + [(1, 1, 4.0, 2.0, 1, 20, "Car", 2), (2, 9, 4.0, 2.0, 1, 20, "Car", 2)]
    frame = lambda values, schema: spark.createDataFrame(values, schema)
    return TrajectoryPlan(TrajectoryTables(frame(recordings, RECORDINGS_SCHEMA), frame(meta, TRACKS_META_SCHEMA), frame(rows, TRACKS_SCHEMA)))


@pytest.fixture(scope="module")
def frames(plan):
    """Per vehicle, its frames with all metrics, in order."""
    out = {v: [] for v in (1, 2, 3, 4)}
    for r in sorted(plan.frame_ssm.collect(), key=lambda r: r.frame):
        out[r.id].append(r)
    return out


@pytest.fixture(scope="module")
def windows(plan):
    return {r.laneId: r for r in plan.described_windows.collect()}


def test_sources(plan):
    assert [r.recordingId for r in plan.recordings.collect()] == [1]
    assert [tuple(r) for r in plan.skipped.collect()] == [(2, "tracks")]
    assert sorted(tuple(r) for r in plan.vehicles.where("recordingId = 1").collect()) == [(1, 1, 2), (1, 2, 2), (1, 3, 1), (1, 4, 1)]
    assert plan.raw_tracks.count() == 80 and tables.scan_tracks(plan.tables).first().veh_wid == 2.0
    assert {r.recordingId: r.start_epoch_s for r in plan.start_times.collect()} == {1: 1504600680.0, 2: None}


def test_start_times(spark):
    # Made-up spellings of the same moment, and texts that name none.
    moment = ["1504600680", "1504600680000", "2017-09-05 08:38:00", "2017-09-05T08:38", "2017-09-05T10:38:00+02:00", " 2017-09-05T08:38:00Z "]
    nothing = ["08:38", "n/a", "", None, "12", "2017-13-05 08:38:00", "nan"]
    got = spark.createDataFrame([(v,) for v in moment + nothing], "raw string").select(start_epoch_seconds("raw").alias("s")).collect()
    assert [r.s for r in got] == [1504600680.0] * 6 + [None] * 7


def test_overlapping_windows(spark):
    frames = spark.createDataFrame([(t, 20.0) for t in (0.0, 4.9, 5.0, 12.0, 19.5)], "time double, duration double")
    got = sorted((r.time, r.t0) for r in windows_of.assign_windows(frames, 10, 5).collect())
    assert got == [(0.0, 0.0), (4.9, 0.0), (5.0, 0.0), (5.0, 5.0), (12.0, 5.0), (12.0, 10.0), (19.5, 10.0)]
    gapped = sorted((r.time, r.t0) for r in windows_of.assign_windows(frames, 4, 8).collect())
    assert gapped == [(0.0, 0.0), (19.5, 16.0)]


def test_time_direction_and_smoothing(frames):
    for v, rows in frames.items():
        assert [r.time for r in rows] == TIMES and {r.dt for r in rows} == {0.5}
        assert {r.drivingDirection for r in rows} == {2 if v < 3 else 1}
        # Means over three frames change nothing on a straight line, except at its two ends.
        slope = -0.75 if v in (1, 3) else -1.0
        want = [slope / 2, *[slope * i for i in range(1, 19)], slope * 18.5]
        assert [r.xAcceleration_s for r in rows] == pytest.approx(want)
        assert [r.jerk for r in rows[1:]] == pytest.approx([slope, *[2 * slope] * 17, slope]) and rows[0].jerk is None
        assert [r.x_prev for r in rows] == [None, *[r.x for r in rows[:-1]]]
        assert {r.v_abs for r in rows} == {r.v_dir for r in rows} == {20.0 if v in (1, 3) else 15.0}
        assert [r.x_dir for r in rows] == [r.x if v < 3 else -r.x for r in rows]


def test_lanes_and_detector_lines(plan):
    assert sorted(tuple(r) for r in plan.lane_direction.collect()) == [(1, 2, 1, 40), (1, 5, 2, 40)]
    assert sorted(tuple(r) for r in plan.lane_orientation.collect()) == [(1, 2, False, 2), (1, 5, True, 2)]
    low, high = np.percentile([position(v, t) for v in (1, 2, 3, 4) for t in TIMES], [1, 99])
    up, down = low + 0.1 * (high - low), high - 0.1 * (high - low)
    lines = {r.laneId: (r.X_up, r.X_down, r.loc_x_up, r.loc_x_down) for r in plan.section_lines.collect()}
    assert lines[5] == pytest.approx((up, down, up, down)) and lines[2] == pytest.approx((down, up, up, down))
    # Vehicle 1 is past 19.6 m at 1.0 s and past 180.4 m at 9.5 s; vehicle 2 starts beyond the first line.
    assert (round(up, 1), round(down, 1)) == (19.6, 180.4)
    events = sorted((r.laneId, r.line, r.id, r.time) for r in plan.crossing_events.collect())
    assert events == [(2, "D", 3, 9.5), (2, "D", 4, 8.5), (2, "U", 3, 1.0), (5, "D", 1, 9.5), (5, "D", 2, 8.5), (5, "U", 1, 1.0)]


def test_risk_per_frame(plan, frames):
    for behind, ahead in ((1, 2), (3, 4)):
        for r, leader in zip(frames[behind], frames[ahead]):
            gap = 55 - 5 * r.time  # 60 m apart, less half of both lengths
            room = gap - 1 - 0.4  # less a metre and a tenth of the own length
            assert (r.B_lead_x, r.B_lead_v, r.B_lead_len) == (leader.x, leader.xVelocity, 6.0)
            assert (r.D_net, r.D_eff, r.D, r.dv) == pytest.approx((gap, gap, room, 5.0))
            assert r.TTC == pytest.approx(max(room - 0.4 * 20, 0.001) / 5)
            assert r.DRAC == pytest.approx(25 / (2 * max(room - 0.5 * 20, 0.001))) and r.DRAC_valid_mask == 1
            assert r.psd == pytest.approx(room / (175 / (2 * 0.4 * 9.81))) and r.PSD_valid_mask == 1
            assert (r.ttc_min, r.drac_max) == (r.TTC, r.DRAC) and r.TTC_L is r.TTC_R is r.DRAC_L is None
            assert (leader.TTC, leader.DRAC, leader.psd, leader.DRAC_valid_mask) == (None, None, None, 0)
    simple = safety.preceding_velocity(plan.smoothed.where("id = 1 OR id = 2"))
    assert {(r.id, r.lead_v_s, r.lead_v_raw) for r in simple.collect()} == {(1, 15.0, 15.0), (2, None, None)}


def test_simple_risk_from_supplied_values(spark):
    rows = [(1, 1, 1, 20.0, 15.0, 50.0, 0.0), (1, 1, 2, 20.0, 15.0, 50.0, 4.0), (1, 1, 3, 20.0, 25.0, 50.0, 0.0), (1, 1, 4, 20.0, None, 0.0, 3.0)]
    df = spark.createDataFrame(rows, "recordingId long, id long, frame int, xVelocity double, lead_v_raw double, dhw_src double, ttc_src double")
    got = {r.frame: r for r in safety.frame_ssm_basic(df).collect()}
    assert [got[k].TTC for k in (1, 2, 3, 4)] == [pytest.approx(10.0), 4.0, None, 3.0]
    assert got[1].DRAC == pytest.approx(0.25) and [got[k].DRAC_valid_mask for k in (1, 2, 3, 4)] == [1, 1, 0, 0]
    assert got[1].PSD_allen == pytest.approx(50 / (400 / (2 * 0.4 * 9.81))) and got[4].PSD_allen is None


def test_worst_of_three_leaders(spark):
    df = spark.createDataFrame([(5.0, 4.0, None, 1.0, 1, 9.0, 0, 2.0, 1, 1.1, 0)],
                               "TTC double, TTC_L double, TTC_R double, DRAC double, DRAC_valid_mask int, DRAC_L double, DRAC_L_valid_mask int, "
                               "DRAC_R double, DRAC_R_valid_mask int, PSD double, PSD_valid_mask int")
    r = safety.worst_leader(df).first()
    assert (r.ttc_min, r.drac_max, r.psd) == (4.0, 2.0, None)


def test_traffic_of_the_window(plan, windows):
    assert plan.windowed.count() == 80 and set(windows) == {2, 5}
    for r in windows.values():
        assert (r.t0, r.t1, r.UF, r.DF, r.Nveh_win_q) == (0.0, 10.0, 0.1, 0.2, 2)
        assert (r.UAS, r.UAL, r.DAS, r.DAL) == (20.0, 4.0, 17.5, 5.0)
        assert (r.UD, r.DD) == pytest.approx((0.1 / 20, 0.2 / 17.5))
        assert r.rq_rel == pytest.approx(0.1 / 0.15) and r.rk_rel == pytest.approx((r.DD - r.UD) / ((r.DD + r.UD) / 2))
        assert r.K_QV == pytest.approx(500 * (r.UD + r.DD))
        # Between 34.6 and 165.4 m: vehicle 1 from 2.0 to 8.0 s, vehicle 2 up to 7.0 s; 28 frames of half a second.
        length = abs(r.loc_x_down - r.loc_x_up) - 30
        assert r.K_EDIE == pytest.approx(1000 * 14 / (10 * length))
        assert r.QKV_relerr_q == pytest.approx(abs(r.K_QV - r.K_EDIE) / r.K_EDIE)
        assert r.CV_v == pytest.approx(np.std([20.0] * 13 + [15.0] * 15, ddof=1) / np.mean([20.0] * 13 + [15.0] * 15))
        braking = [s * i for s in (0.75, 1.0) for i in (0.5, *range(1, 19), 18.5)]
        assert r.E_BRK == pytest.approx(sum(a * a for a in braking) * 0.5 / 2)
        assert r.JBR == 17 / 38  # vehicle 2 at -2 m/s³; the others' -1.5 is not beyond the limit


def test_risk_of_the_window(plan, windows):
    for r in windows.values():
        # The lowest time to collision of each second: 8.62, 7.62, ... 0.62 and, within the margin, 0.0002.
        assert (r.TTC_weight_avg, r.TTC_cls4, r.TTC_exp_s1, r.TTC_exp_s2, r.TTC_exp_s3) == (1.2, 2, 1.0, 1.0, 3.0)
        # The hardest braking needed stays below 3.4 m/s² but for the last two seconds.
        assert (r.DRAC_weight_avg, r.DRAC_cls4, r.DRAC_exp_s1, r.DRAC_exp_s2, r.DRAC_exp_s3) == (0.6, 1, 0.0, 0.0, 2.0)
        # Stopping room: 2.29, 2.07, 1.84, 1.62, then 1.39, 1.17 and four seconds below 1.
        assert (r.PSD_weight_avg, r.PSD_weight_avg_time, r.PSD_cls4) == (1.5, 1.5, 2)
        assert (r.PSD_exp_s1, r.PSD_exp_s2, r.PSD_exp_s3) == (1.0, 1.0, 4.0)
        assert r.TTC_time_min == r.TTC_time_p05 == pytest.approx(0.0002) and r.DRAC_time_max == r.DRAC_time_p95 == pytest.approx(12500)
        assert r.PSD_time_min == r.PSD_time_p05 == pytest.approx(6.1 / (175 / 7.848))
        # Only one vehicle follows another, so the tails are taken over its twenty frames.
        ttc = [max(45.6 - 5 * t, 0.001) / 5 for t in TIMES]
        assert r.TTC_p05 == pytest.approx(np.percentile(ttc, 5))
        assert r.DRAC_p95 == pytest.approx(np.percentile([25 / (2 * max(43.6 - 5 * t, 0.001)) for t in TIMES], 95))
        assert r.PSD_p95 == pytest.approx(np.percentile([(53.6 - 5 * t) / (175 / 7.848) for t in TIMES], 95))
        assert (r.recId, r.locationId, r.alpha, r.window, r.stride, r.fps) == (1, 7, 0.1, 10.0, 10.0, 2.0)
        assert '"leader_scope": "lane"' in r.params_json
    buckets = {r.bucket: (r.ttc_value, r.ttc_n, r.ttc_w) for r in plan.buckets.where("laneId = 5").collect()}
    assert buckets[5] == (pytest.approx(3.62), 2, 1) and buckets[7] == (pytest.approx(1.62), 2, 3) and len(buckets) == 10
