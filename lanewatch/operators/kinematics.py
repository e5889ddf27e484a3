"""Vehicle-level operators: one row per vehicle and frame.

All of them work on tracks hash-partitioned by vehicle ``(recordingId, id)``; that one
shuffle serves deduplication, smoothing, jerk and the in-lane position lag, since a
partitioning on ``(recordingId, id)`` also satisfies groupings and windows that add
``frame`` or ``laneId`` to the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VEHICLE = ("recordingId", "id")
VEHICLE_FRAME = ("recordingId", "id", "frame")

# Row kept for a duplicated key: least x, then xVelocity, then xAcceleration (nulls last),
# then the remaining columns, so the choice is deterministic.
DEDUPE_ORDER = ("x", "xVelocity", "xAcceleration", "laneId", "precedingId", "leftPrecedingId",
                "rightPrecedingId", "veh_len", "veh_wid", "dhw_src", "ttc_src")
ROWS_TOGETHER = 250_000  # in a partition; repairing them takes up to 3 kB of memory a row


def by_vehicle(df: DataFrame) -> DataFrame:
    """Hash-partition frame rows by vehicle (the shuffle the whole vehicle stage shares).

    The number of partitions follows the rows. Left to Spark it would follow the shuffled bytes, and
    track rows compress so well that one task would get millions of them.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, 1 + df.count() // ROWS_TOGETHER)
    return df.repartition(parts, *VEHICLE)


def dedupe_tracks(tracks: DataFrame) -> DataFrame:
    """One row per (recordingId, id, frame), with the repeat count and a conflict flag.

    Exact repeats collapse. When rows of a key differ, the least row in DEDUPE_ORDER is
    kept and ``conflict`` is true. Minimum and maximum of the same ordered struct decide
    both, so no row list is ever built per key.
    """
    fields = []
    for c in DEDUPE_ORDER:
        fields += [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    row = F.struct(*fields)
    g = (by_vehicle(tracks).groupBy(*VEHICLE_FRAME)
         .agg(F.min(row).alias("lo"), F.max(row).alias("hi"), F.count(F.lit(1)).alias("n_rows")))
    return g.select(
        *VEHICLE_FRAME,
        *[F.col(f"lo.{c}").alias(c) for c in DEDUPE_ORDER],
        "n_rows",
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflict"),
    ).select("recordingId", "id", "frame", "laneId", "x", "xVelocity", "xAcceleration",
             "precedingId", "leftPrecedingId", "rightPrecedingId", "veh_len", "veh_wid",
             "dhw_src", "ttc_src", "n_rows", "conflict")


def conflicting_rows(tracks: DataFrame, deduped: DataFrame) -> DataFrame:
    """All raw rows of keys whose repeated rows disagree (the quarantine table)."""
    bad = deduped.where("conflict").select(*VEHICLE_FRAME)
    return tracks.join(bad, list(VEHICLE_FRAME), "left_semi")


def frame_time(frames: DataFrame, recordings: DataFrame) -> DataFrame:
    """Adds frameRate (and duration), ``time = (frame - 1) / frameRate``, ``dt = 1 / frameRate``."""
    rec = recordings.select("recordingId", "frameRate",
                            *[c for c in ("duration",) if c in recordings.columns])
    return (frames.join(rec, "recordingId", "inner")
            .withColumn("time", (F.col("frame") - 1) / F.col("frameRate"))
            .withColumn("dt", 1.0 / F.col("frameRate")))


def attach_direction(frames: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Each frame gets its vehicle's drivingDirection; unknown vehicles keep NULL."""
    return frames.join(vehicles.select("recordingId", "id", "drivingDirection"),
                       list(VEHICLE), "left")


def smoothing_width(frame_rate: float) -> int:
    """Centred window width: round(0.4 * fps) half to even, made odd, at least 3."""
    w = int(round(0.4 * frame_rate))
    return max(3, w | 1)


def smooth_kinematics(frames: DataFrame, frame_rates, accel_clip: float | None = None) -> DataFrame:
    """Centred moving mean of xVelocity and xAcceleration per vehicle, keeping raw copies.

    The width follows each recording's frame rate. ``rowsBetween`` needs constant bounds,
    so one window expression is built per distinct width and picked with ``when``.
    A mean needs ``w // 2`` non-null values; a vehicle with fewer than ``w`` rows keeps
    its raw values.
    """
    widths = sorted({smoothing_width(float(r)) for r in frame_rates if r is not None and r > 0})
    order = Window.partitionBy(*VEHICLE).orderBy("frame")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)  # in the same pass
    w_col = F.greatest(F.lit(3), F.bround(F.col("frameRate") * 0.4).cast("int").bitwiseOR(F.lit(1)))
    n_rows = F.count(F.lit(1)).over(whole)

    def smoothed(c):
        expr = None
        for w in widths:
            h = w // 2
            frame = order.rowsBetween(-h, h)
            val = F.when(F.count(c).over(frame) >= h, F.avg(c).over(frame))
            expr = F.when(w_col == w, val) if expr is None else expr.when(w_col == w, val)
        if expr is None:
            return F.col(c)
        return F.when(n_rows < w_col, F.col(c)).otherwise(expr)

    out = frames.withColumns({
        "xVelocity_raw": F.col("xVelocity"), "xAcceleration_raw": F.col("xAcceleration"),
        "xVelocity_s": smoothed("xVelocity"), "xAcceleration_s": smoothed("xAcceleration")})
    if accel_clip is not None and accel_clip > 0:
        a = float(accel_clip)
        out = out.withColumn("xAcceleration_s",
                             F.when(F.col("xAcceleration_s").isNotNull(),
                                    F.least(F.greatest(F.col("xAcceleration_s"), F.lit(-a)), F.lit(a))))
    return out


def vehicle_jerk(frames: DataFrame) -> DataFrame:
    """jerk = change of smoothed acceleration from the vehicle's previous row, times fps."""
    order = Window.partitionBy(*VEHICLE).orderBy("frame")
    prev = F.lag("xAcceleration_s").over(order)
    return frames.withColumn("jerk", (F.col("xAcceleration_s") - prev) * F.col("frameRate"))


def previous_position(frames: DataFrame) -> DataFrame:
    """x_prev: the vehicle's x at its previous frame within the same lane."""
    order = Window.partitionBy(*VEHICLE, "laneId").orderBy("frame")  # nearly the order that the rows come in
    return frames.withColumn("x_prev", F.lag("x").over(order))
