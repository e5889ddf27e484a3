"""Lane and road geometry: direction, orientation, location anchors, detector lines,
direction-aligned kinematics and detector-line crossings.

Lane- and location-level tables are small aggregates (a few rows per recording); they
are joined back to frames by key and the optimizer broadcasts them when their runtime
size allows, falling back to a shuffled join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.operators.quantiles import exact_percentiles

LANE = ("recordingId", "laneId")


def vehicle_lanes(frames: DataFrame) -> DataFrame:
    """Per vehicle and lane: its frames there, and how far it moved (``delta``: last x - first x)."""
    return frames.groupBy(*LANE, "id").agg(F.count(F.lit(1)).alias("n_frames"),
                                           (F.max_by("x", "frame") - F.min_by("x", "frame")).alias("delta"))


def lane_direction(vehicle_lanes: DataFrame) -> DataFrame:
    """Most common drivingDirection per lane, counted over frames; ties to the smaller."""
    counts = (vehicle_lanes.where(F.col("drivingDirection").isNotNull())
              .groupBy(*LANE, "drivingDirection").agg(F.sum("n_frames").alias("n")))
    best = counts.groupBy(*LANE).agg(
        F.max(F.struct(F.col("n"), (-F.col("drivingDirection")).alias("neg_dir"))).alias("b"))
    return best.select(*LANE, (-F.col("b.neg_dir")).cast("int").alias("drivingDirection"),
                       F.col("b.n").cast("bigint").alias("n_frames"))


def lane_orientation(vehicle_lanes: DataFrame) -> DataFrame:
    """``inc`` per lane: is the median over vehicles of ``delta`` above 0?

    The median's sign is decided from counts and two extremes, so no lane ever gathers
    its vehicles' values: with n deltas of which p are positive, the median is positive
    when p > n/2; for even n and p = n/2 it is positive when the smallest positive delta
    outweighs the largest non-positive one.
    """
    s = vehicle_lanes.groupBy(*LANE).agg(
        F.count(F.lit(1)).alias("n_vehicles"), F.count("delta").alias("n"),
        F.count_if(F.col("delta") > 0).alias("p"),
        F.min(F.when(F.col("delta") > 0, F.col("delta"))).alias("min_pos"),
        F.max(F.when(~(F.col("delta") > 0), F.col("delta"))).alias("max_rest"))
    n, p = F.col("n"), F.col("p")
    inc = (F.when(2 * p > n, True)
           .when((2 * p == n) & (n > 0), (F.col("min_pos") + F.col("max_rest")) > 0)
           .otherwise(False))
    return s.select(*LANE, inc.alias("inc"), F.col("n_vehicles").cast("bigint").alias("n_vehicles"))


def recording_extents(raw_tracks: DataFrame, recordings: DataFrame, accuracy: int | None = None) -> DataFrame:
    """1st and 99th percentile of x per recording over all raw rows (repeats count).

    Exact percentiles narrow down the order statistics block by block (no recording is
    ever gathered in one task); ``accuracy`` switches to the approximate sketch, whose
    rank error is at most n / accuracy.
    """
    x = F.col("x")
    rec = recordings.select("recordingId", "locationId")
    if accuracy is None:
        ext = exact_percentiles(raw_tracks.select("recordingId", "x"), "x", {"x_lo": 0.01, "x_hi": 0.99},
                                ["recordingId"])
        return ext.join(rec, "recordingId").select("recordingId", "locationId", "x_lo", "x_hi")
    q = F.percentile_approx(x, F.array(F.lit(0.01), F.lit(0.99)), int(accuracy))
    ext = raw_tracks.where(x.isNotNull()).groupBy("recordingId").agg(q.alias("q"))
    return (ext.join(rec, "recordingId")
            .select("recordingId", "locationId", F.col("q")[0].alias("x_lo"), F.col("q")[1].alias("x_hi")))


def location_anchors(raw_tracks: DataFrame, recordings: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Road extent per location: medians over its recordings of the x percentiles."""
    return anchors_of(recording_extents(raw_tracks, recordings, accuracy))


def anchors_of(extents: DataFrame) -> DataFrame:
    """Location anchors from the extents of its recordings."""
    return extents.groupBy("locationId").agg(
        F.median("x_lo").alias("x_lo"), F.median("x_hi").alias("x_hi"),
        F.count(F.lit(1)).cast("bigint").alias("n_recordings"))


def section_lines(directions: DataFrame, orientations: DataFrame, recordings: DataFrame,
                  anchors: DataFrame, alpha: float = 0.10) -> DataFrame:
    """Upstream and downstream detector lines per lane, inset by ``alpha`` from the anchors.

    ``anchors`` holds an extent per ``recordingId`` or, for roads filmed more than once, per
    ``locationId``.
    """
    place = "recordingId" if "recordingId" in anchors.columns else "locationId"
    a = float(alpha)
    lanes = (directions.select(*LANE).join(orientations.select(*LANE, "inc"), list(LANE))
             .join(recordings.select("recordingId", "locationId"), "recordingId")
             .join(anchors.select(place, "x_lo", "x_hi"), place))
    span = F.col("x_hi") - F.col("x_lo")
    xu = F.col("x_lo") + a * span
    xd = F.col("x_hi") - a * span
    return lanes.select(
        *LANE, "locationId", "inc",
        F.when(F.col("inc"), xu).otherwise(xd).alias("X_up"),
        F.when(F.col("inc"), xd).otherwise(xu).alias("X_down"),
        xu.alias("loc_x_up"), xd.alias("loc_x_down"))


def align_direction(frames: DataFrame) -> DataFrame:
    """Direction-aligned speed and position; needs ``inc`` of the frame's lane."""
    s = F.when(F.col("inc"), 1.0).otherwise(-1.0)
    v_dir = s * F.col("xVelocity_s")
    return (frames.withColumn("v_dir", v_dir)
            .withColumn("v_abs", F.abs(v_dir))
            .withColumn("x_dir", s * F.col("x")))


def crossing_flags(frames: DataFrame) -> DataFrame:
    """Flags frames that pass the lane's upstream (U) or downstream (D) detector line.

    With X the line and x_prev the previous x in the lane: a lane towards larger x needs
    x_prev <= X <= x, the other direction x_prev >= X >= x. A missing x_prev never
    crosses, and a sample exactly on the line counts on two consecutive frames.
    """
    def crosses(line):
        X = F.col(line)
        up = (F.col("x_prev") <= X) & (F.col("x") >= X)
        down = (F.col("x_prev") >= X) & (F.col("x") <= X)
        return F.coalesce(F.when(F.col("inc"), up).otherwise(down), F.lit(False))

    return (frames.withColumn("cross_U", crosses("X_up"))
            .withColumn("cross_D", crosses("X_down")))


def crossing_events(frames: DataFrame) -> DataFrame:
    """One row per frame and line crossed (needs crossing_flags columns)."""
    ev = frames.where(F.col("cross_U") | F.col("cross_D")).select(
        "recordingId", "laneId", "id", "frame", "time", "v_abs", "veh_len",
        F.explode(F.filter(F.array(F.when(F.col("cross_U"), F.lit("U")),
                                   F.when(F.col("cross_D"), F.lit("D"))),
                           lambda v: v.isNotNull())).alias("line"))
    return ev.select("recordingId", "laneId", "line", "id", "frame", "time", "v_abs", "veh_len")
