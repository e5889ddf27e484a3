"""Episodes of dangerous following."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.operators.kinematics import VEHICLE
from lanewatch.params import DEFAULT_PARAMS, RiskParams


def in_conflict(p: RiskParams = DEFAULT_PARAMS) -> Column:
    """Whether a frame's TTC or DRAC reaches the slightest risk threshold."""
    return F.coalesce(F.col("TTC") <= p.ttc_thresholds[0], F.lit(False)) | F.coalesce(
        F.col("DRAC") >= p.drac_thresholds[0], F.lit(False))


def conflict_episodes(frames: DataFrame, p: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Longest runs of a vehicle's successive conflict frames behind one leader.

    A frame without conflict ends the run; missing frames and lane changes do not.
    """
    return _episodes(frames, p)


def placed_episodes(frames: DataFrame, p: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """``conflict_episodes`` with ``start_x``, where the follower was when each began."""
    return _episodes(frames, p, F.min_by("x", "frame").alias("start_x"))


def _episodes(frames: DataFrame, p: RiskParams, *more: Column) -> DataFrame:
    order = Window.partitionBy(*VEHICLE).orderBy("frame")
    # The leader of a conflict frame, else NULL: an episode begins where it changes.
    marked = frames.withColumn("leaderId", F.when(in_conflict(p), F.col("precedingId")))
    begins = F.col("leaderId").isNotNull() & ~F.col("leaderId").eqNullSafe(F.lag("leaderId").over(order))
    return (marked.withColumn("_begins", begins.cast("int")).withColumn("_episode", F.sum("_begins").over(order))
            .where("leaderId IS NOT NULL").groupBy(*VEHICLE, "_episode")
            .agg(F.min("frame").alias("start_frame"), F.max("frame").alias("end_frame"), F.min("leaderId").alias("leaderId"),
                 F.min_by("laneId", "frame").alias("laneId"), *more, F.count("*").alias("n_frames"),
                 (F.count("*") / F.max("frameRate")).alias("conflict_time"), F.min("TTC").alias("min_ttc"),
                 F.max("DRAC").alias("max_drac"))
            .drop("_episode"))
