"""Trajectory operators on rows the tests build and on the odd tables (nulls, repeats,
repeated keys)."""

from __future__ import annotations

import re
import struct

from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck
from lanewatch.operators import kinematics as kin
from lanewatch.operators import safety
from lanewatch.operators.windows import FRAME_COLUMNS
from lanewatch.plans import frame_queries as fq
from lanewatch.plans.trajectory import TrajectoryPlan
from lanewatch.sources.tables import TRACK_COLUMNS, TrajectoryTables

ROW = ("recordingId bigint, id bigint, frame int, laneId int, x double, xVelocity double, "
       "xAcceleration double, precedingId bigint, leftPrecedingId bigint, rightPrecedingId bigint, "
       "veh_len double, veh_wid double, dhw_src double, ttc_src double")


def test_dedupe_keeps_one_row_per_vehicle_frame(spark):
    rows = [
        (1, 7, 1, 2, 10.0, 20.0, None, 0, None, None, 4.5, 1.8, 0.0, 0.0),
        (1, 7, 1, 2, 10.0, 20.0, None, 0, None, None, 4.5, 1.8, 0.0, 0.0),  # exact repeat
        (1, 7, 2, 2, 10.8, 20.1, 0.1, 0, None, None, 4.5, 1.8, 0.0, 0.0),
        (1, 7, 2, 2, 10.9, 20.2, 0.1, 0, None, None, 4.5, 1.8, 0.0, 0.0),  # same key, other values
    ]
    out = {r["frame"]: r for r in kin.dedupe_tracks(spark.createDataFrame(rows, ROW)).collect()}
    assert set(out) == {1, 2}
    assert out[1]["n_rows"] == 2 and not out[1]["conflict"]
    assert out[2]["n_rows"] == 2 and out[2]["conflict"] and out[2]["x"] == 10.8


def test_partitions_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(kin, "ROWS_TOGETHER", 100)
    rows = spark.range(3000).selectExpr("1L AS recordingId", "id % 50 AS id", "id AS frame")
    parts = kin.by_vehicle(rows).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.count_distinct("id").alias("vehicles")).collect()
    assert len(parts) > 8 and sum(r.n for r in parts) == 3000 and sum(r.vehicles for r in parts) == 50


def test_smoothing_width_follows_frame_rate():
    assert kin.smoothing_width(25.0) == 11
    assert kin.smoothing_width(30.0) == 13
    assert kin.smoothing_width(2.0) == 3


def test_leader_lookup_equals_join(spark):
    plan = TrajectoryPlan(TrajectoryTables.load(spark, data_dir("odd")))
    frames = plan.deduped
    got = safety.attach_leaders(frames, "lane").select(
        "recordingId", "id", "frame", "B_lead_x", "L_lead_x", "R_lead_x")
    lead = frames.select(F.col("recordingId").alias("r"), F.col("frame").alias("f"),
                         F.col("id").alias("i"), F.col("laneId").alias("l"), F.col("x").alias("lx"))
    want = frames
    for p, c in (("B", "precedingId"), ("L", "leftPrecedingId"), ("R", "rightPrecedingId")):
        j = lead.withColumnRenamed("lx", f"{p}_lead_x")
        cond = ((want["recordingId"] == j["r"]) & (want["frame"] == j["f"]) & (want[c] == j["i"])
                & (want["laneId"] == j["l"]))
        want = want.join(j, cond, "left").drop("r", "f", "i", "l")
    want = want.select("recordingId", "id", "frame", "B_lead_x", "L_lead_x", "R_lead_x")
    assert got.count() == frames.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_lane_tables_do_not_go_back_to_the_tracks(spark):
    plan = TrajectoryPlan(TrajectoryTables.load(spark, data_dir("sf0.001")))
    read = [f for lanes in (plan.lane_direction, plan.lane_orientation) for f in lanes.inputFiles()]
    assert read and not any("/tracks.parquet" in f for f in read)


def test_successive_frames_stay_together(spark):
    """Else each task would hold a few frames of every lane window, and sums over them would not combine."""
    frames = spark.range(2000).selectExpr("1L AS recordingId", "id % 2 AS id", "int(id / 2) AS frame", "2 AS laneId", "double(id) AS x", "1.0D AS xVelocity",
                                          "4.0D AS veh_len", "1L AS precedingId", "0L AS leftPrecedingId", "0L AS rightPrecedingId")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = safety.attach_leaders(frames).select("frame", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(rows) == 2000 and len({(r.frame // safety.FRAMES_TOGETHER, r.part) for r in rows}) == 4


def test_risk_formulas_are_compiled(spark, capsys):
    """The JVM interprets methods of more than 8,000 bytes, row by row."""
    frames = TrajectoryPlan(TrajectoryTables.load(spark, data_dir("odd"))).frame_ssm.where("in_lanes").select(*FRAME_COLUMNS)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        frames.select("*").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_odd_tables_give_unique_window_keys(spark):
    risk = fq.lane_ttc_risk(spark, data_dir("odd"))
    n = risk.count()
    assert n == risk.select("recordingId", "laneId", "t0").distinct().count()
    assert risk.where(~F.col("TTC_cls4").isin(-1, 0, 1, 2, 3)).count() == 0


def test_scan_tracks_renames_supplied_columns(spark):
    cols = fq.scan_tracks(spark, data_dir("sf0.001")).columns
    assert tuple(cols) == TRACK_COLUMNS
    assert "dhw_src" in cols and "ttc_src" in cols


def test_location_anchors_match_sql(spark):
    for folder in ("sf0.01", "odd"):
        d = data_dir(folder)
        assert_same(fq.location_anchors(spark, d), duck(d).execute(fq.LOCATION_ANCHORS_SQL))


def test_weighted_percentile_equals_sorted_running_sum(spark):
    import numpy as np
    d = data_dir("sf0.01")
    got = {(r[0], r[1]): r for r in fq.weighted_percentile(spark, d).collect()}
    frames = fq.plan_for(spark, d).timed.where("ttc_src > 0").select(
        "recordingId", "laneId", "ttc_src", "dt").toPandas()
    assert len(got) == frames.groupby(["recordingId", "laneId"]).ngroups
    for (rec, lane), g in frames.groupby(["recordingId", "laneId"]):
        g = g.sort_values("ttc_src")
        run = g["dt"].cumsum().to_numpy()
        tot = g["dt"].sum()
        for name, q in (("ttc_wp05", 0.05), ("ttc_wp50", 0.5)):
            want = g["ttc_src"].to_numpy()[np.argmax(run >= q * tot - 1e-9 * tot)]
            assert got[(rec, lane)][name] == want
        assert got[(rec, lane)]["n_frames"] == len(g)


def test_exact_percentiles_of_unequal_groups(spark):
    import numpy as np
    from lanewatch.operators.quantiles import exact_percentiles
    rng = np.random.default_rng(1)
    # Made-up values: one large group with many repeats and one tiny group.
    vals = np.round(rng.normal(size=20000), 2)
    rows = [(1, float(v)) for v in vals] + [(2, 5.0), (2, None), (2, 7.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    out = {r["g"]: r for r in exact_percentiles(df, "v", {"lo": 0.01, "mid": 0.5, "hi": 0.99}, ["g"]).collect()}
    for name, q in (("lo", 0.01), ("mid", 0.5), ("hi", 0.99)):
        assert out[1][name] == np.percentile(vals, 100 * q)
    assert out[2]["mid"] == 6.0


def test_bits_sort_like_their_doubles(spark):
    from lanewatch.operators.quantiles import sort_key
    values = [-1.7e308, -3.0, -2.0, -1.9999999999999998, -1e-310, 0.0, 5e-324, 2.2250738585072014e-308, 1e-300, 0.1, 0.10000000000000002,
              0.5, 0.9999999999999999, 1.0, 1.0000000000000002, 8.0, 1e15, 1.7976931348623157e308]
    keys = {r.v: r.k for r in spark.createDataFrame([(v,) for v in values], "v double").select("v", sort_key("v").alias("k")).collect()}
    assert [keys[v] for v in values] == sorted(set(keys.values()))
    assert all(keys[v] == int.from_bytes(struct.pack(">d", v)) for v in values if v >= 0)


def test_weighted_values_are_found_as_by_a_running_sum(spark):
    import numpy as np
    from lanewatch.operators.quantiles import first_reaching
    rng = np.random.default_rng(2)
    # Made-up weighted values in two groups, some of them close together.
    values = np.concatenate([np.round(rng.normal(size=2000), 2), 7.0 + rng.integers(0, 50, 1000) * 1e-14])
    rows = [(int(i % 2), float(v), float(1 + i % 5)) for i, v in enumerate(values)]
    per_value = spark.createDataFrame(rows, "g int, v double, _w double").groupBy("g", "v").agg(F.sum("_w").alias("_w"))
    thresholds = [1.0, 500.0, 2000.0, 3500.0, 4400.0, 1e6]
    targets = spark.createDataFrame([(g, i, t) for g in (0, 1) for i, t in enumerate(thresholds)], "g int, _tid int, t double")
    want = set()
    for g in (0, 1):
        own = sorted((v, w) for k, v, w in rows if k == g)
        run = np.cumsum([w for _, w in own])
        want |= {(g, i, own[int(np.argmax(run >= t))][0]) for i, t in enumerate(thresholds) if run[-1] >= t}
    assert {tuple(r) for r in first_reaching(per_value, ["g"], "v", targets).collect()} == want and len(want) == 10


def test_traffic_windows_need_no_leaders(spark):
    d = data_dir("sf0.001")
    features = ["UF", "DF", "UAS", "DAL", "UD", "rq_rel", "rk_rel", "K_EDIE", "QKV_relerr_q", "CV_v", "E_BRK", "JBR", "Nveh_win_q", "UD_mask"]
    plan = fq.plan_for(spark, d)
    rounded = lambda df: df.select(*fq.KEY, *[F.round(c, 9).alias(c) for c in features])
    lean, full = rounded(plan.traffic_windows), rounded(plan.window_features)
    assert lean.count() == full.count() > 0 and lean.exceptAll(full).count() == 0
    assert "lead_x" not in fq.section_flow(spark, d)._jdf.queryExecution().optimizedPlan().toString()
