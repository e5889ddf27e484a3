"""Lane x time-window operators: window assignment, active windows, traffic features
and graded risk labels.

A window key is ``(recordingId, laneId, t0)``. Frames are mapped to the windows that
contain them with ``explode(sequence(...))`` (no range join), then three aggregates run
side by side, each pre-aggregated map-side before its shuffle:

* frame grain: crossings, section speeds, Edie time, speed spread, braking, jerk and
  the exact frame-level tail quantiles (a window holds W seconds of one lane, so the
  exact percentile state per key is bounded);
* vehicle grain ``(key, id)``: per-vehicle TTC minima and DRAC maxima;
* bucket grain ``(key, bucket)``: worst risk value and frame count per second.

The three are joined on the window key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.columns import (drac_weight, flag, psd_weight, ttc_weight,
                                         weight_class)
from lanewatch.params import (DEFAULT_PARAMS, EDIE_DENSITY_FLOOR, EDIE_TIME_GATE_S, EPS,
                              FLOW_GATE_VEH_H, MIN_VALID_FRAMES, NODE_HZ, Q_HIGH, Q_LOW,
                              SPEED_FLOOR, TASKS, RiskParams)

KEY = ("recordingId", "laneId", "t0")
# What the window aggregates read of a frame.
FRAME_COLUMNS = ("recordingId", "laneId", "id", "time", "duration", "frameRate", "x", "v_abs", "veh_len", "xAcceleration_s", "jerk",
                 "X_up", "X_down", "cross_U", "cross_D", "ttc_min", "drac_max", "psd")
WINDOW_EPS = 1e-9
JERK_ROUNDING = 1e-9  # m/s³; a jerk of exactly the limit is not hard, however it was summed up


def _window_bounds(W: float, stride: float):
    lo = F.greatest(F.lit(0), F.floor((F.col("time") - W) / stride)).cast("long")
    hi = F.floor(F.col("time") / stride).cast("long")
    return lo, hi


def assign_windows(frames: DataFrame, W: float = 10.0, stride: float = 10.0) -> DataFrame:
    """One row per frame and window ``[t0, t0 + W)`` containing it.

    Windows start at 0, stride, 2 * stride, ... and exist while ``t0 + W <= duration``;
    needs ``time`` and ``duration`` columns. The candidate range is one wider than
    needed and the exact bounds are re-checked, so float rounding never moves a frame.
    """
    W, stride = float(W), float(stride)
    lo, hi = _window_bounds(W, stride)
    ks = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<long>"))
    out = frames.withColumn("_k", F.explode(ks)).withColumn("t0", F.col("_k") * stride)
    t0 = F.col("t0")
    return (out.where((t0 <= F.col("time")) & (F.col("time") < t0 + W)
                      & (t0 + W <= F.col("duration") + WINDOW_EPS))
            .drop("_k").withColumn("t1", t0 + W))


def window_spine(lanes: DataFrame, W: float = 10.0, stride: float = 10.0) -> DataFrame:
    """Every window of every lane (lanes need ``duration``); used with ``keep_empty``."""
    W, stride = float(W), float(stride)
    n = F.floor((F.col("duration") + WINDOW_EPS - W) / stride).cast("long")
    ks = F.when(n >= 0, F.sequence(F.lit(0).cast("long"), n)).otherwise(F.array().cast("array<long>"))
    out = lanes.withColumn("_k", F.explode(ks)).withColumn("t0", F.col("_k") * stride)
    return out.where(F.col("t0") + W <= F.col("duration") + WINDOW_EPS).drop("_k")


def crossing_counts(windowed: DataFrame) -> DataFrame:
    """Crossings per window and line (frames need cross_U / cross_D flags)."""
    return (windowed.where(F.col("cross_U") | F.col("cross_D"))
            .groupBy(*KEY).agg(F.count_if("cross_U").alias("n_up"),
                               F.count_if("cross_D").alias("n_down")))


def active_windows(windowed: DataFrame, lanes: DataFrame, W: float = 10.0, stride: float = 10.0,
                   keep_empty: bool = False) -> DataFrame:
    """Lane windows covered by the dataset: those with a crossing, or all with keep_empty.

    ``lanes`` holds one row per lane with detector lines, its ``locationId``,
    ``drivingDirection`` and the recording ``duration``.
    """
    counts = crossing_counts(windowed)
    lane_cols = lanes.select("recordingId", "laneId", "locationId", "drivingDirection", "duration")
    if keep_empty:
        spine = window_spine(lane_cols, W, stride)
        out = (spine.join(counts, list(KEY), "left")
               .fillna(0, subset=["n_up", "n_down"]))
    else:
        out = counts.join(lane_cols, ["recordingId", "laneId"])
    return out.select("recordingId", "laneId", "t0", (F.col("t0") + float(W)).alias("t1"),
                      "locationId", "drivingDirection",
                      F.col("n_up").cast("bigint").alias("n_up"),
                      F.col("n_down").cast("bigint").alias("n_down"))


def frame_aggregates(windowed: DataFrame, p: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Frame-grain aggregates per window (see module docstring)."""
    return windowed.groupBy(*KEY).agg(
        *_traffic_sums(p),
        F.percentile("psd", Q_HIGH).alias("PSD_p95"),
        F.count("ttc_min").alias("ttc_frames"),
        F.percentile("ttc_min", Q_LOW).alias("ttc_frames_q"),
        F.count("drac_max").alias("drac_frames"),
        F.percentile("drac_max", Q_HIGH).alias("drac_frames_q"),
    )


def traffic_aggregates(windowed: DataFrame, p: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """What the traffic features need per window; the frames need no leaders."""
    return windowed.groupBy(*KEY).agg(*_traffic_sums(p), F.count_distinct("id").alias("nveh"))


def _traffic_sums(p: RiskParams) -> list[Column]:
    lo = F.least("X_up", "X_down") + p.boundary_m
    hi = F.greatest("X_up", "X_down") - p.boundary_m
    in_seg = (F.col("x") >= lo) & (F.col("x") <= hi)
    v_seg = F.when(in_seg, F.col("v_abs"))
    brake = F.greatest(-F.col("xAcceleration_s"), F.lit(0.0))
    return [
        F.max("frameRate").alias("fps"),
        F.max(hi - lo).alias("seg_len"),
        F.count_if("cross_U").alias("n_up"),
        F.count_if("cross_D").alias("n_down"),
        F.avg(F.when(F.col("cross_U"), F.col("v_abs"))).alias("UAS"),
        F.avg(F.when(F.col("cross_U"), F.col("veh_len"))).alias("UAL"),
        F.avg(F.when(F.col("cross_D"), F.col("v_abs"))).alias("DAS"),
        F.avg(F.when(F.col("cross_D"), F.col("veh_len"))).alias("DAL"),
        F.count_if(in_seg).alias("n_seg"),
        F.count(v_seg).alias("cv_n"),
        F.avg(v_seg).alias("cv_mean"),
        F.stddev_samp(v_seg).alias("cv_sd"),
        F.sum(brake * brake).alias("brk_sum"),
        F.count_if(F.col("xAcceleration_s").isNull()).alias("acc_nulls"),
        F.count("jerk").alias("jerk_n"),
        F.count_if(F.col("jerk") < -p.jerk_thr - JERK_ROUNDING).alias("jerk_hard"),
    ]


def vehicle_aggregates(windowed: DataFrame) -> DataFrame:
    """Vehicle-grain tail quantiles per window: per-vehicle TTC minima and DRAC maxima."""
    per_vehicle = windowed.groupBy(*KEY, "id").agg(
        F.min("ttc_min").alias("v_ttc"), F.max("drac_max").alias("v_drac"))
    return per_vehicle.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("nveh"),
        F.count("v_ttc").alias("ttc_vehicles"),
        F.percentile("v_ttc", Q_LOW).alias("ttc_vehicles_q"),
        F.count("v_drac").alias("drac_vehicles"),
        F.percentile("v_drac", Q_HIGH).alias("drac_vehicles_q"))


def bucket_index(p: RiskParams = DEFAULT_PARAMS) -> Column:
    """Risk bucket of a frame within its window: whole node steps since t0, grouped."""
    step = max(1, int(round(NODE_HZ / p.node_bucket_hz_target)))
    node = F.floor((F.col("time") - F.col("t0")) * NODE_HZ)
    return F.floor(node / step).cast("int")


def risk_buckets(windowed: DataFrame, p: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Worst value and frame count per window, metric and bucket, with ordinal weights.

    Wide form: one row per (window, bucket) with ``<m>_value``, ``<m>_n`` (frames with a
    value) and ``<m>_w`` for m in ttc, drac, psd. ``dt_sum = n / fps``.
    """
    g = windowed.withColumn("bucket", bucket_index(p)).groupBy(*KEY, "bucket").agg(
        F.max("frameRate").alias("fps"),
        F.min("ttc_min").alias("ttc_value"), F.count("ttc_min").alias("ttc_n"),
        F.max("drac_max").alias("drac_value"), F.count("drac_max").alias("drac_n"),
        F.min("psd").alias("psd_value"), F.count("psd").alias("psd_n"))
    return weigh_buckets(g, p)


def weigh_buckets(buckets: DataFrame, p: RiskParams) -> DataFrame:
    """Adds the ordinal weights ``ttc_w``, ``drac_w`` and ``psd_w`` of the buckets' worst values."""
    return (buckets.withColumn("ttc_w", ttc_weight("ttc_value", p.ttc_thresholds))
            .withColumn("drac_w", drac_weight("drac_value", p.drac_thresholds))
            .withColumn("psd_w", psd_weight("psd_value", p.psd_thresholds)))


def long_risk_buckets(buckets: DataFrame) -> DataFrame:
    """risk_buckets in long form: one row per window, metric and bucket with a value."""
    parts = []
    for name, m in (("TTC", "ttc"), ("DRAC", "drac"), ("PSD", "psd")):
        parts.append(buckets.where(F.col(f"{m}_n") > 0).select(
            *KEY, F.lit(name).alias("metric"), "bucket",
            F.col(f"{m}_value").alias("value"),
            (F.col(f"{m}_n") / F.col("fps")).alias("dt_sum"),
            F.col(f"{m}_w").alias("weight")))
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_)
    return out


def _weighted_quantile(pairs: Column, q: float) -> Column:
    """First value (ascending) whose running weight reaches q of the total; no interpolation.

    ``pairs`` is a small array of struct(value, n) (at most one per bucket of a window).
    """
    s = F.array_sort(pairs)
    total = F.aggregate(s, F.lit(0).cast("long"), lambda acc, e: acc + e["n"])
    running = F.transform(
        s, lambda e, i: F.struct(
            e["value"].alias("value"),
            F.aggregate(F.slice(s, 1, i + 1), F.lit(0).cast("long"), lambda acc, x: acc + x["n"]).alias("cum")))
    hit = F.filter(running, lambda e: e["cum"] >= F.lit(q) * total)
    return F.when(F.size(s) > 0, hit[0]["value"])


def bucket_aggregates(buckets: DataFrame) -> DataFrame:
    """Per window and metric: weighted averages, classes, exposure and extremes.

    Averages weight buckets by integer frame counts (fps is constant within a
    recording), so an average of exactly 1 or 2 never depends on summation order.
    """
    aggs = [F.max("fps").alias("b_fps")]
    for m in ("ttc", "drac", "psd"):
        has = F.col(f"{m}_n") > 0
        n = F.when(has, F.col(f"{m}_n"))
        w = F.when(has, F.col(f"{m}_w"))
        aggs += [
            F.count(n).alias(f"{m}_buckets"),
            F.sum(n).alias(f"{m}_nsum"),
            F.sum(w * n).alias(f"{m}_wnsum"),
            F.avg(w).alias(f"{m}_wmean"),
            F.sum(F.when(has & (F.col(f"{m}_w") == 1), F.col(f"{m}_n")).otherwise(0)).alias(f"{m}_n1"),
            F.sum(F.when(has & (F.col(f"{m}_w") == 2), F.col(f"{m}_n")).otherwise(0)).alias(f"{m}_n2"),
            F.sum(F.when(has & (F.col(f"{m}_w") == 3), F.col(f"{m}_n")).otherwise(0)).alias(f"{m}_n3"),
            F.min(F.when(has, F.col(f"{m}_value"))).alias(f"{m}_vmin"),
            F.max(F.when(has, F.col(f"{m}_value"))).alias(f"{m}_vmax"),
            F.collect_list(F.when(has, F.struct(F.col(f"{m}_value").alias("value"),
                                                F.col(f"{m}_n").alias("n")))).alias(f"{m}_pairs"),
        ]
    g = buckets.groupBy(*KEY).agg(*aggs)
    out = g
    for m, up in (("ttc", "TTC"), ("drac", "DRAC"), ("psd", "PSD")):
        any_b = F.col(f"{m}_buckets") > 0
        time_avg = F.when(any_b, F.col(f"{m}_wnsum") / F.col(f"{m}_nsum"))
        out = out.withColumn(f"{up}_weight_avg_time", time_avg)
        out = out.withColumn(f"{up}_weight_mean", F.when(any_b, F.col(f"{m}_wmean")))
        for k in (1, 2, 3):
            out = out.withColumn(f"{up}_exp_s{k}", F.when(any_b, F.col(f"{m}_n{k}") / F.col("b_fps")))
    out = (out.withColumn("TTC_weight_avg", F.col("TTC_weight_avg_time"))
           .withColumn("DRAC_weight_avg", F.col("DRAC_weight_avg_time"))
           .withColumn("PSD_weight_avg", F.col("PSD_weight_mean")))
    for up in ("TTC", "DRAC", "PSD"):
        avg = F.col(f"{up}_weight_avg")
        out = (out.withColumn(f"{up}_cls4", weight_class(avg))
               .withColumn(f"{up}_cls_mask", flag(avg.isNotNull())))
    out = (out.withColumn("TTC_time_min", F.col("ttc_vmin"))
           .withColumn("TTC_time_p05", _weighted_quantile(F.col("ttc_pairs"), Q_LOW))
           .withColumn("DRAC_time_max", F.col("drac_vmax"))
           .withColumn("DRAC_time_p95", _weighted_quantile(F.col("drac_pairs"), Q_HIGH))
           .withColumn("PSD_time_min", F.col("psd_vmin"))
           .withColumn("PSD_time_p05", _weighted_quantile(F.col("psd_pairs"), Q_LOW)))
    keep = [*KEY, "TTC_weight_avg", "DRAC_weight_avg", "PSD_weight_avg", "PSD_weight_avg_time",
            "TTC_cls4", "DRAC_cls4", "PSD_cls4", "TTC_cls_mask", "DRAC_cls_mask", "PSD_cls_mask",
            *[f"{u}_exp_s{k}" for u in ("TTC", "DRAC", "PSD") for k in (1, 2, 3)],
            "TTC_time_min", "TTC_time_p05", "DRAC_time_max", "DRAC_time_p95",
            "PSD_time_min", "PSD_time_p05"]
    return out.select(*keep)


def window_features(active: DataFrame, frame_agg: DataFrame, vehicle_agg: DataFrame,
                    bucket_agg: DataFrame, p: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """All traffic features, risk values and labels per active window."""
    j = (active.drop("n_up", "n_down")
         .join(frame_agg, list(KEY), "left")
         .join(vehicle_agg, list(KEY), "left")
         .join(bucket_agg, list(KEY), "left"))
    return _risk_features(_traffic_features(j, p))


def traffic_windows(windowed: DataFrame, lanes: DataFrame, p: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """The traffic features of ``window_features`` per active window, in one pass over frames
    whose leaders were never looked up."""
    per_window = traffic_aggregates(windowed, p)
    if p.keep_empty:
        per_window = window_spine(lanes.select("recordingId", "laneId", "duration"), p.window_sec, p.stride_sec).drop(
            "duration").join(per_window, list(KEY), "left")
    else:
        per_window = per_window.where("n_up + n_down > 0").join(lanes.select("recordingId", "laneId"), ["recordingId", "laneId"], "left_semi")
    return _traffic_features(per_window, p)


def _traffic_features(j: DataFrame, p: RiskParams) -> DataFrame:
    W = float(p.window_sec)
    c = F.col
    n_up = F.coalesce(c("n_up"), F.lit(0))
    n_down = F.coalesce(c("n_down"), F.lit(0))
    uf = n_up / W
    df_ = n_down / W
    ud = F.when(c("UAS").isNotNull() & (c("UAS") >= SPEED_FLOOR), F.greatest(uf / (c("UAS") + EPS), F.lit(0.0)))
    dd = F.when(c("DAS").isNotNull() & (c("DAS") >= SPEED_FLOOR), F.greatest(df_ / (c("DAS") + EPS), F.lit(0.0)))
    j = (j.withColumn("UF", uf).withColumn("DF", df_)
         .withColumn("UD", ud).withColumn("DD", dd)
         .withColumn("UAS_mask", flag(n_up > 0)).withColumn("UAL_mask", flag(n_up > 0))
         .withColumn("DAS_mask", flag(n_down > 0)).withColumn("DAL_mask", flag(n_down > 0)))
    uq, dq = 3600.0 * c("UF"), 3600.0 * c("DF")
    mean_q = (uq + dq) / 2.0
    uk, dk = 1000.0 * c("UD"), 1000.0 * c("DD")
    mean_k = (uk + dk) / 2.0
    j = (j.withColumn("rq_rel", F.when(mean_q >= FLOW_GATE_VEH_H, F.abs(dq - uq) / (mean_q + EPS)))
         .withColumn("rk_rel", F.when(uk.isNotNull() & dk.isNotNull() & (mean_k > 0),
                                      F.abs(dk - uk) / (mean_k + EPS))))
    vt = F.coalesce(c("n_seg"), F.lit(0)) / c("fps")
    j = j.withColumn("K_EDIE", F.when((c("seg_len") > 1e-6) & (vt >= EDIE_TIME_GATE_S),
                                      1000.0 * vt / (W * c("seg_len"))))
    kqv = F.when(uk.isNotNull() & dk.isNotNull(), (uk + dk) / 2.0).otherwise(F.coalesce(uk, dk))
    j = (j.withColumn("K_QV", kqv)
         .withColumn("QKV_relerr_q", F.when(c("K_QV").isNotNull() & (c("K_EDIE") >= EDIE_DENSITY_FLOOR),
                                            F.abs(c("K_QV") - c("K_EDIE")) / (F.abs(c("K_EDIE")) + EPS))))
    j = j.withColumn("CV_v", F.when((c("cv_n") >= 2) & (c("cv_mean") > EPS), c("cv_sd") / (c("cv_mean") + EPS)))
    nveh = F.coalesce(c("nveh"), F.lit(0))
    j = (j.withColumn("Nveh_win_q", nveh.cast("bigint"))
         .withColumn("E_BRK", F.when(F.coalesce(c("acc_nulls"), F.lit(0)) == 0,
                                     F.coalesce(c("brk_sum"), F.lit(0.0)) / F.coalesce(c("fps"), F.lit(1.0))
                                     / (nveh + EPS)))
         .withColumn("JBR", F.when(c("jerk_n") > 0, c("jerk_hard") / c("jerk_n"))))
    for m in ("rq_rel", "rk_rel", "UD", "DD", "K_EDIE", "QKV_relerr_q", "CV_v", "E_BRK", "JBR"):
        j = j.withColumn(f"{m}_mask", flag(c(m).isNotNull()))
    return j


def _risk_features(j: DataFrame) -> DataFrame:
    c = F.col
    nveh = c("Nveh_win_q")
    need = F.greatest(F.lit(2), F.least(F.lit(5), F.ceil(0.1 * F.greatest(F.lit(1), nveh))))
    j = (j.withColumn("TTC_p05", F.when(c("ttc_vehicles") >= need, c("ttc_vehicles_q"))
                      .when(c("ttc_frames") >= MIN_VALID_FRAMES, c("ttc_frames_q")))
         .withColumn("DRAC_p95", F.when(c("drac_vehicles") >= need, c("drac_vehicles_q"))
                     .when(c("drac_frames") >= MIN_VALID_FRAMES, c("drac_frames_q"))))
    for up in ("TTC", "DRAC", "PSD"):
        j = (j.withColumn(f"{up}_cls4", F.coalesce(c(f"{up}_cls4"), F.lit(-1)))
             .withColumn(f"{up}_cls_mask", F.coalesce(c(f"{up}_cls_mask"), F.lit(0))))
    return j


def threshold_sensitivity(buckets: DataFrame, active: DataFrame, factors: Sequence[float],
                          p: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """How many active windows have each risk class when all thresholds are multiplied by a factor.

    One row per metric, factor and class, also where no window has it. ``n_changed`` counts the
    windows whose class under the thresholds of ``p`` itself is another.
    """
    def classes(factor: float) -> DataFrame:
        scaled = {f"{m}_thresholds": tuple(factor * t for t in getattr(p, f"{m}_thresholds")) for m in ("ttc", "drac", "psd")}
        found = bucket_aggregates(weigh_buckets(buckets, p.with_(**scaled)))
        return active.select(*KEY).join(found, list(KEY), "left").select(
            *KEY, F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(f"{m}_cls4", F.lit(-1)).alias("cls"))
                            for m in TASKS]).alias("found"))

    base = classes(1.0).withColumnRenamed("found", "usual")
    every = reduce(DataFrame.unionByName, [classes(f).withColumn("factor", F.lit(float(f))) for f in factors])
    counts = (every.join(base, list(KEY)).select("factor", F.explode(F.arrays_zip("found", "usual")).alias("w"))
              .groupBy(F.col("w.found.metric").alias("metric"), "factor", F.col("w.found.cls").alias("cls"))
              .agg(F.count("*").alias("n_windows"), F.count_if(F.col("w.found.cls") != F.col("w.usual.cls")).alias("n_changed")))
    grid = active.sparkSession.createDataFrame([(m, float(f), k) for m in TASKS for f in factors for k in (-1, 0, 1, 2, 3)],
                                               "metric string, factor double, cls int")
    return grid.join(counts, ["metric", "factor", "cls"], "left").fillna(0, ["n_windows", "n_changed"])
