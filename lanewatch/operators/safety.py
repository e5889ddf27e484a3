"""Per-frame surrogate safety metrics: leader lookup, gaps, TTC, DRAC and PSD.

Leaders are looked up inside the frame group ``(recordingId, frame)``: one shuffle and a
per-frame list of vehicles replace three self-joins. The shuffle keeps stretches of successive
frames together, so that sums over a lane window combine before they are shuffled themselves. A
stretch holds some seconds of one road, so there are no heavy hitters, and the busiest recording
spreads over all of its stretches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.columns import safe_greatest
from lanewatch.params import DEFAULT_PARAMS, EPS, EPS_DISTANCE, EPS_SPEED, RiskParams

STRETCH = ("recordingId", "_stretch")
FRAMES_TOGETHER = 250  # about one lane window
LEADER_ROLES = (("B", "precedingId"), ("L", "leftPrecedingId"), ("R", "rightPrecedingId"))


def by_stretch(frames: DataFrame) -> DataFrame:
    """Hash-partition frame rows by recording and ``_stretch``, a number that successive frames share."""
    return frames.withColumn("_stretch", F.floor(F.col("frame") / FRAMES_TOGETHER)).repartition(*STRETCH)


def _with_peers(frames: DataFrame, value_cols) -> tuple[DataFrame, Callable[[Column], Column]]:
    """Adds ``_ids`` and ``_peers``, all vehicles of a row's frame and their ``value_cols`` in one order.

    Also returns the lookup of a vehicle in them by its id; it gives NULL
    for an id that is NULL or not in the frame. One hash partitioning by stretches of frames
    serves all lookups, and a lookup only runs through the ids, without building anything per row.
    """
    w = Window.partitionBy(*STRETCH, "frame")
    known = F.col("id").isNotNull()  # both lists leave out the same rows
    out = by_stretch(frames).withColumns({"_ids": F.collect_list(F.when(known, F.col("id"))).over(w),
                                          "_peers": F.collect_list(F.when(known, F.struct(*value_cols))).over(w)}).drop("_stretch")
    return out, lambda i: F.get("_peers", (F.array_position("_ids", i) - 1).cast("int"))


def attach_leaders(frames: DataFrame, scope: str = "lane", roles=LEADER_ROLES) -> DataFrame:
    """Adds ``<P>_lead_x``, ``<P>_lead_v`` (raw speed) and ``<P>_lead_len`` per leader role.

    The leader is the vehicle frame of the same recording and frame whose id is the
    leader id; under ``scope='lane'`` it must also share the follower's lane. A leader
    id of 0, NULL or naming no vehicle in that frame gives NULLs.
    """
    if scope not in ("lane", "recording"):
        raise ValueError("scope is 'lane' or 'recording'")
    out, find = _with_peers(frames, [F.col("x"), F.col("xVelocity").alias("v"),
                                     F.col("veh_len").alias("len"), F.col("laneId").alias("lane")])
    out = out.withColumn("_leads", F.transform(F.array(*[id_col for _, id_col in roles]), find)).drop("_ids", "_peers")
    out = out.withColumns({f"_{prefix}": F.get("_leads", F.lit(k)) for k, (prefix, _) in enumerate(roles)}).drop("_leads")
    counts = lambda prefix: F.col(f"_{prefix}.lane") == F.col("laneId") if scope == "lane" else F.lit(True)
    return out.withColumns({f"{prefix}_lead_{a}": F.when(counts(prefix), F.col(f"_{prefix}.{a}"))
                            for prefix, _ in roles for a in ("x", "v", "len")}).drop(*[f"_{prefix}" for prefix, _ in roles])


def preceding_velocity(frames: DataFrame) -> DataFrame:
    """Leader's smoothed (``lead_v_s``) and raw (``lead_v_raw``) speed, in any lane."""
    out, find = _with_peers(frames, [F.col("xVelocity_s").alias("vs"), F.col("xVelocity").alias("v")])
    return (out.withColumn("_lead", find(F.col("precedingId")))
            .withColumn("lead_v_s", F.col("_lead.vs"))
            .withColumn("lead_v_raw", F.col("_lead.v"))
            .drop("_ids", "_peers", "_lead"))


def _sign() -> Column:
    return F.when(F.col("inc"), 1.0).otherwise(-1.0)


def _apart(prefix: str) -> Column:
    """Bumper distance from positions, negative if the leader is behind; missing lengths count as 0."""
    half = (F.coalesce(F.col(f"{prefix}_lead_len"), F.lit(0.0))
            + F.coalesce(F.col("veh_len"), F.lit(0.0))) / 2.0
    return _sign() * (F.col(f"{prefix}_lead_x") - F.col("x")) - half


def _positive(c: str) -> Column:
    return F.when(F.col(c) > 0, F.col(c))


def _less_margins(gap: str, p: RiskParams) -> Column:
    return F.col(gap) - p.dist_margin_m - p.len_margin_frac * F.coalesce(F.col("veh_len"), F.lit(0.0))


def effective_gap(frames: DataFrame, p: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """D_net from positions, D_eff (supplied headway if above 0, else D_net) and D, shrunk by the
    safety margins to no less than 1 mm."""
    return (frames.withColumn("_apart", _apart("B")).withColumn("D_net", _positive("_apart"))
            .withColumn("D_eff", F.coalesce(_positive("dhw_src"), F.col("D_net")))
            .withColumn("_free", _less_margins("D_eff", p))
            .withColumn("D", safe_greatest(F.col("_free"), EPS_DISTANCE)).drop("_apart", "_free"))


def _ttc(D: Column, dv: Column, reach: Column) -> Column:
    return F.when((D > EPS_DISTANCE) & (dv > EPS_SPEED), safe_greatest(reach, EPS_DISTANCE) / (dv + EPS))


def _drac(closing: Column, dv: Column, room: Column) -> Column:
    return F.when(closing, dv * dv / (2.0 * safe_greatest(room, EPS_DISTANCE) + EPS))


def frame_ssm(frames: DataFrame, p: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """TTC, DRAC and PSD against the leader, plus TTC and DRAC against side leaders.

    Needs effective_gap columns, ``inc`` and the leader columns. Speeds are raw and
    aligned to the lane direction; side leaders use the position gap only, and get no PSD.

    What several formulas use is a column of its own. Written out in each of them it would make
    methods too long for the JVM to compile, and every row would be interpreted.
    """
    s = _sign()
    vf = s * F.col("xVelocity")
    out = frames.withColumns({"vf": vf, "vf_pos": safe_greatest(vf, 0.0), "_vl": s * F.col("B_lead_v"),
                              "_L_apart": _apart("L"), "_R_apart": _apart("R")})
    out = out.withColumns({"_L_gap": _positive("_L_apart"), "_R_gap": _positive("_R_apart")})
    vf, vf_pos = F.col("vf"), F.col("vf_pos")
    out = out.withColumns({"dv": vf - F.col("_vl"), "_L_dv": vf - s * F.col("L_lead_v"), "_R_dv": vf - s * F.col("R_lead_v"),
                           "_L_free": _less_margins("_L_gap", p), "_R_free": _less_margins("_R_gap", p)})
    out = out.withColumns({f"_{side}_D": safe_greatest(F.col(f"_{side}_free"), EPS_DISTANCE) for side in ("L", "R")})
    # Columns of the gap, the shrunk gap and the approach speed, for each leader.
    leaders = {"": ("D_eff", "D", "dv"), "_L": ("_L_gap", "_L_D", "_L_dv"), "_R": ("_R_gap", "_R_D", "_R_dv")}
    vl_pos = safe_greatest(F.col("_vl"), 0.0)
    steps = {"_need": (vf_pos * vf_pos - vl_pos * vl_pos) / (2.0 * p.mu * p.grav + EPS)}
    for side, (gap, D, dv) in leaders.items():
        steps[f"_closing{side}"] = F.coalesce((F.col(gap) > EPS_DISTANCE) & (F.col(dv) > EPS_SPEED), F.lit(False))
        steps[f"_reach{side}"] = F.col(D) - vf_pos * p.tau_ttc
        steps[f"_room{side}"] = F.col(D) - vf_pos * p.tau_drac
    out = out.withColumns(steps)
    need = F.col("_need")
    psd_ok = F.coalesce(F.col("_closing") & (vf_pos > EPS_SPEED) & (need > EPS_DISTANCE), F.lit(False))
    found = {"PSD": F.when(psd_ok, F.col("D") / (need + EPS)), "PSD_valid_mask": psd_ok.cast("int")}
    for side, (_, D, dv) in leaders.items():
        found[f"TTC{side}"] = _ttc(F.col(D), F.col(dv), F.col(f"_reach{side}"))
        found[f"DRAC{side}"] = _drac(F.col(f"_closing{side}"), F.col(dv), F.col(f"_room{side}"))
        found[f"DRAC{side}_valid_mask"] = F.col(f"_closing{side}").cast("int")
    return out.withColumns(found).drop(
        "_vl", "_L_apart", "_R_apart", "_L_free", "_R_free", *steps, *[c for names in leaders.values() for c in names if c.startswith("_")])


def worst_leader(frames: DataFrame) -> DataFrame:
    """Lowest TTC and highest valid DRAC over the three leaders; PSD when valid."""
    def valid(c, m):
        return F.when(F.col(m) == 1, F.col(c))

    return (frames
            .withColumn("ttc_min", F.least("TTC", "TTC_L", "TTC_R"))
            .withColumn("drac_max", F.greatest(valid("DRAC", "DRAC_valid_mask"),
                                               valid("DRAC_L", "DRAC_L_valid_mask"),
                                               valid("DRAC_R", "DRAC_R_valid_mask")))
            .withColumn("psd", valid("PSD", "PSD_valid_mask")))


def frame_ssm_basic(frames: DataFrame, p: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Simple metrics from supplied headway and TTC and the leader's raw speed.

    No margins and no direction sign. Needs ``lead_v_raw`` from preceding_velocity.
    """
    h = F.when(F.col("dhw_src") > 0, F.col("dhw_src"))
    t = F.when(F.col("ttc_src") > 0, F.col("ttc_src"))
    vf = F.col("xVelocity")
    dv = vf - F.col("lead_v_raw")
    closing = F.coalesce(h.isNotNull() & (dv > EPS_SPEED), F.lit(False))
    lin = F.when(closing, h / (dv + EPS))
    psd_allen = F.when(h.isNotNull() & (F.abs(vf) > EPS_SPEED),
                       F.greatest(h / (vf * vf / (2.0 * p.mu * p.grav + EPS) + EPS), F.lit(0.0)))
    return frames.select(
        "recordingId", "id", "frame",
        F.least(t, lin).alias("TTC"),
        F.when(closing, dv * dv / (2.0 * h + EPS)).alias("DRAC"),
        closing.cast("int").alias("DRAC_valid_mask"),
        psd_allen.alias("PSD_allen"))
