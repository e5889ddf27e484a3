"""Typed readers of the input tables.

Every table is read with a declared schema, bound by column name, so the scan reads
only the declared columns and a wrong type fails loudly instead of silently shifting.
Tables live in one folder as ``<folder>/<name>.parquet`` (a file or a directory).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewatch.functions.columns import finite_or_null
from lanewatch.params import LABELS, MODEL_FEATURES

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RECORDINGS_SCHEMA = _schema(
    ("recordingId", L), ("frameRate", D), ("locationId", I), ("speedLimit", D),
    ("month", S), ("weekDay", S), ("startTime", S), ("duration", D),
    ("upperLaneMarkings", S), ("lowerLaneMarkings", S))

TRACKS_META_SCHEMA = _schema(
    ("recordingId", L), ("id", L), ("width", D), ("height", D), ("initialFrame", I),
    ("finalFrame", I), ("class", S), ("drivingDirection", I))

TRACKS_SCHEMA = _schema(
    ("recordingId", L), ("frame", I), ("id", L), ("x", D), ("y", D), ("width", D),
    ("height", D), ("xVelocity", D), ("yVelocity", D), ("xAcceleration", D),
    ("yAcceleration", D), ("dhw", D), ("thw", D), ("ttc", D), ("precedingXVelocity", D),
    ("precedingId", L), ("followingId", L), ("leftPrecedingId", L), ("rightPrecedingId", L),
    ("laneId", I))

PREDICTIONS_SCHEMA = _schema(
    ("row_id", L), ("model", S), ("task", S), ("y", I), ("proba", T.ArrayType(D, True)))

SCHEMAS = {
    "recordings": RECORDINGS_SCHEMA,
    "tracks_meta": TRACKS_META_SCHEMA,
    "tracks": TRACKS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one input table; known tables get their declared schema."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


class TrajectoryTables:
    """The three trajectory inputs of one run: recordings, vehicle metadata and tracks."""

    def __init__(self, recordings: DataFrame, tracks_meta: DataFrame, tracks: DataFrame):
        self.recordings = recordings
        self.tracks_meta = tracks_meta
        self.tracks = tracks

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrajectoryTables":
        return cls(read_table(spark, folder, "recordings"),
                   read_table(spark, folder, "tracks_meta"),
                   read_table(spark, folder, "tracks"))


def scan_recordings(t: TrajectoryTables) -> DataFrame:
    """Recordings that have both tracks and vehicle metadata (others are skipped)."""
    rec = t.recordings.select("recordingId", "frameRate", "duration", "locationId")
    with_tracks = t.tracks.select("recordingId").distinct()
    with_meta = t.tracks_meta.select("recordingId").distinct()
    return (rec.dropDuplicates(["recordingId"])
            .join(with_tracks, "recordingId", "left_semi")
            .join(with_meta, "recordingId", "left_semi"))


def skipped_recordings(t: TrajectoryTables) -> DataFrame:
    """Recordings left out of the run, naming what each one lacks."""
    rec = t.recordings.select("recordingId").distinct()
    with_tracks = t.tracks.select("recordingId").distinct().withColumn("has_tracks", F.lit(True))
    with_meta = t.tracks_meta.select("recordingId").distinct().withColumn("has_meta", F.lit(True))
    j = rec.join(with_tracks, "recordingId", "left").join(with_meta, "recordingId", "left")
    missing = F.concat_ws(",",
                          F.when(F.col("has_tracks").isNull(), F.lit("tracks")),
                          F.when(F.col("has_meta").isNull(), F.lit("tracks_meta")))
    return (j.where(F.col("has_tracks").isNull() | F.col("has_meta").isNull())
            .select("recordingId", missing.alias("missing")))


TRACK_COLUMNS = ("recordingId", "id", "frame", "laneId", "x", "xVelocity", "xAcceleration",
                 "precedingId", "leftPrecedingId", "rightPrecedingId",
                 "veh_len", "veh_wid", "dhw_src", "ttc_src")


def scan_tracks(t: TrajectoryTables, recordings: DataFrame | None = None) -> DataFrame:
    """Typed raw track rows of kept recordings.

    Vehicle length and width get their own names, and the supplied headway and TTC are
    renamed so derived columns never clash with them (column names ignore case).
    NaN and infinite doubles become NULL.
    """
    recordings = recordings if recordings is not None else scan_recordings(t)
    tr = t.tracks.join(recordings.select("recordingId"), "recordingId", "left_semi")
    return tr.select(
        "recordingId", "id", "frame", "laneId",
        finite_or_null("x").alias("x"),
        finite_or_null("xVelocity").alias("xVelocity"),
        finite_or_null("xAcceleration").alias("xAcceleration"),
        "precedingId", "leftPrecedingId", "rightPrecedingId",
        finite_or_null("width").alias("veh_len"),
        finite_or_null("height").alias("veh_wid"),
        finite_or_null("dhw").alias("dhw_src"),
        finite_or_null("ttc").alias("ttc_src"),
    )


def scan_vehicle_meta(t: TrajectoryTables) -> DataFrame:
    """One driving direction per vehicle (repeated metadata rows count once)."""
    return (t.tracks_meta.groupBy("recordingId", "id")
            .agg(F.max("drivingDirection").alias("drivingDirection")))


def scan_model_table(windows: DataFrame) -> DataFrame:
    """Window key, twelve model features and three labels, exactly as stored.

    Columns are matched by exact name; a missing one fails the job.
    """
    need = ("recId", "laneId", "t0", *MODEL_FEATURES, *LABELS)
    present = set(windows.columns)
    missing = [c for c in need if c not in present]
    if missing:
        raise ValueError(f"window table lacks columns: {missing}")
    return windows.select(
        F.col("`recId`").cast("bigint").alias("recId"),
        F.col("`laneId`").cast("int").alias("laneId"),
        F.col("`t0`").cast("double").alias("t0"),
        *[F.col(f"`{c}`").cast("double").alias(c) for c in MODEL_FEATURES],
        *[F.col(f"`{c}`").cast("int").alias(c) for c in LABELS])


def read_window_table(spark: SparkSession, folder: str, name: str = "conflict_windows") -> DataFrame:
    return read_table(spark, folder, name)
