"""Batch jobs: each reads its input tables, writes its result tables below an output
folder, and returns its main result read back (or as computed).

Output folders default to ``<output root>/<job name>`` (see ``lanewatch.session``), so a
re-run replaces what the previous run wrote instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewatch.operators import dataset as ds
from lanewatch.operators import kinematics as kin
from lanewatch.operators import metrics as M
from lanewatch.operators import probit
from lanewatch.params import (ABS_TIME_COLUMNS, EXTENDED_COLUMNS, EXTRA_SUMMARY_COLUMNS, LABELS, MODEL_FEATURES, TASKS,
                              WINDOW_COLUMNS)
from lanewatch.plans import evaluation_queries as ev
from lanewatch.plans import model_queries as mq
from lanewatch.plans.trajectory import TrajectoryPlan
from lanewatch.plans.window_queries import windows_table
from lanewatch.session import materialize, output_root
from lanewatch.sources.csv_files import incomplete_recordings, read_csv_recordings, read_csv_windows
from lanewatch.sources.tables import TrajectoryTables, scan_tracks, table_path


def job_folder(spark: SparkSession, name: str, out: str | None = None) -> str:
    return out or os.path.join(output_root(spark), name)


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


# ---- from CSV files ----------------------------------------------------------------------------
def load_csv_recordings(spark, deliveries: str, out: str | None = None) -> DataFrame:
    """Stores recordings delivered as CSV as the three typed tables that all other jobs read.

    Recordings that lack a file are left out of the stored tables and reported beside them.
    Returns the stored track rows as ``scan_tracks`` gives them.
    """
    path = job_folder(spark, "csv_recordings", out)
    found = read_csv_recordings(spark, deliveries)
    _write(incomplete_recordings(found), os.path.join(path, "skipped"))
    skipped = spark.read.schema("recordingId bigint, missing string").parquet(os.path.join(path, "skipped"))
    for name in ("recordings", "tracks_meta", "tracks"):
        complete = getattr(found, name).where("recordingId IS NOT NULL").join(skipped, "recordingId", "left_anti")
        _write(complete, table_path(path, name))
    return scan_tracks(TrajectoryTables.load(spark, path))


def load_csv_windows(spark, deliveries: str, out: str | None = None, **layout) -> DataFrame:
    """Stores the typed model table of lane windows delivered as CSV; ``layout`` says how the
    files are written (see ``read_csv_windows``)."""
    path = job_folder(spark, "csv_windows", out)
    _write(read_csv_windows(spark, deliveries, **layout), path)
    return spark.read.parquet(path)


# ---- from raw tracks ---------------------------------------------------------------------------
def store_unique_tracks(spark, folder, out: str | None = None) -> DataFrame:
    """Stores one row per vehicle frame, and all rows of those whose repeats disagree in a
    quarantine table; returns the former."""
    path = job_folder(spark, "unique_tracks", out)
    plan = TrajectoryPlan(TrajectoryTables.load(spark, folder))
    _write(plan.deduped, os.path.join(path, "tracks"))
    unique = spark.read.parquet(os.path.join(path, "tracks"))
    _write(kin.conflicting_rows(plan.raw_tracks, unique), os.path.join(path, "conflicts"))
    return unique


def build_risk_dataset(spark, folder, out: str | None = None, align_locations: bool = True) -> DataFrame:
    """From raw tracks to the stored lane windows, their clean model table and its summaries.

    Also stores which recordings were skipped and what they lack. A window is clean if it has
    all features and labels. Without ``align_locations`` each recording's own extent places its
    detector lines. The tables hold this run's windows only.
    """
    path = job_folder(spark, "risk_dataset", out)
    plan = TrajectoryPlan(TrajectoryTables.load(spark, folder), align_locations=align_locations)
    _write(plan.skipped, os.path.join(path, "skipped"))
    _write(plan.described_windows.select(*WINDOW_COLUMNS, *EXTENDED_COLUMNS), os.path.join(path, "windows"))
    complete = F.lit(True)
    for c in MODEL_FEATURES:
        complete &= F.col(c).isNotNull()
    for c in LABELS:
        complete &= F.col(c) != -1
    windows = spark.read.parquet(os.path.join(path, "windows")).withColumn("is_clean", complete)
    clean = windows.where("is_clean")
    _write(clean.select("recId", "laneId", "t0", *MODEL_FEATURES, *LABELS), os.path.join(path, "clean"))
    _write(ds.summary_stats(clean, extra_cols=(*EXTRA_SUMMARY_COLUMNS, *EXTENDED_COLUMNS)), os.path.join(path, "stats"))
    _write(ds.mask_coverage(clean), os.path.join(path, "mask_coverage"))
    _write(ds.label_counts(clean), os.path.join(path, "label_counts"))
    return windows.select("recId", "laneId", "t0", *MODEL_FEATURES, *LABELS, *EXTENDED_COLUMNS, "is_clean")


# ---- window table ------------------------------------------------------------------------------
STORED_COLUMNS = (*WINDOW_COLUMNS, *ABS_TIME_COLUMNS)


def stored_window_schema(sample: DataFrame) -> T.StructType:
    types = {f.name: f.dataType for f in sample.schema.fields}
    return T.StructType([T.StructField(c, types.get(c, T.DoubleType()), True) for c in STORED_COLUMNS])


def write_window_table(windows: DataFrame, path: str) -> None:
    """Writes windows partitioned by ``recId`` with the stored column order; only the
    partitions of the recordings being written are replaced. Few tasks write to each of them."""
    cols = [F.col(c) if c in windows.columns else F.lit(None).cast("double").alias(c) for c in STORED_COLUMNS]
    (windows.select(*cols).hint("rebalance", "recId").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("recId").parquet(path))


def read_window_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*STORED_COLUMNS)


def write_window_partitions(spark, folder, out: str | None = None) -> DataFrame:
    """Stores the window dataset one folder per recording and reads back what it stored.

    Recordings that earlier runs left in the same folder stay there and are not returned.
    """
    path = job_folder(spark, "window_partitions", out)
    w = windows_table(spark, folder)
    write_window_table(w, path)
    back = read_window_table(spark, path, stored_window_schema(w)).join(w.select("recId").distinct(), "recId", "left_semi")
    return back.select("recId", "laneId", "t0", "params_json", "TTC_cls4", "DRAC_cls4", "PSD_cls4", "UF")


# ---- cleaning, profiling, splitting ----------------------------------------------------------------
def clean_window_dataset(spark, folder, out: str | None = None, features=MODEL_FEATURES,
                         labels=LABELS, strict: bool = False) -> DataFrame:
    """Cleans a window table, writes the clean rows and a report, returns the clean rows."""
    path = job_folder(spark, "clean_windows", out)
    w = windows_table(spark, folder)
    clean = ds.clean_windows(w, features, labels, strict)
    _write(clean.rows, os.path.join(path, "clean"))
    report = ds.clean_report(w, clean).withColumn("absent_columns", F.lit(",".join(clean.missing)))
    _write(report, os.path.join(path, "report"))
    return spark.read.parquet(os.path.join(path, "clean"))


def summarize_window_dataset(spark, folder, out: str | None = None) -> DataFrame:
    """Writes statistics, mask coverage and label counts of a window table."""
    path = job_folder(spark, "window_summary", out)
    w = windows_table(spark, folder)
    _write(ds.summary_stats(w), os.path.join(path, "stats"))
    _write(ds.mask_coverage(w), os.path.join(path, "mask_coverage"))
    _write(ds.label_counts(w), os.path.join(path, "label_counts"))
    return spark.read.parquet(os.path.join(path, "stats"))


def split_window_dataset(spark, folder, out: str | None = None, seed: int = 42) -> DataFrame:
    """Model-ready rows split 80/20 and standardized; writes scaled and raw train/test
    tables and the class balance."""
    path = job_folder(spark, "window_split", out)
    std = mq.split_table(spark, folder, seed)
    z = [f"{c}_z" for c in MODEL_FEATURES]
    for side in ("train", "test"):
        rows = std.where(F.col("split") == side)
        _write(rows.select("recId", "laneId", "t0", *z, *LABELS), os.path.join(path, f"{side}_scaled"))
        _write(rows.select("recId", "laneId", "t0", *MODEL_FEATURES, *LABELS), os.path.join(path, f"{side}_raw"))
    _write(ds.class_balance(std), os.path.join(path, "class_balance"))
    return std.select("split", "recId", "laneId", "t0", "UF", "UF_z", "CV_v", "CV_v_z", *LABELS)


# ---- models ------------------------------------------------------------------------------------
def _evaluate_and_write(probs: DataFrame, path: str) -> DataFrame:
    scored = M.scored(probs)
    table, cm = M.evaluate(scored, ("task",))
    _write(table, os.path.join(path, "evaluation"))
    _write(cm, os.path.join(path, "confusion_matrix"))
    return table


def store_evaluation(spark, folder, out: str | None = None) -> DataFrame:
    """Stores all metrics and the confusion matrix of scored predictions per model and task."""
    path = job_folder(spark, "evaluation", out)
    table, cm = M.evaluate(ev.scored_predictions(spark, folder), ev.GROUP)
    _write(table, os.path.join(path, "metrics"))
    _write(cm, os.path.join(path, "confusion_matrix"))
    return spark.read.parquet(os.path.join(path, "metrics"))


def store_probit_coefficients(spark, folder, out: str | None = None) -> DataFrame:
    """Fits ordered probit models and stores their coefficients with errors and p-values."""
    path = os.path.join(job_folder(spark, "ordered_probit_fit", out), "coefficients")
    _write(mq.ordered_probit_fit(spark, folder), path)
    return spark.read.parquet(path)


def ordered_probit_job(spark, folder, out: str | None = None) -> DataFrame:
    """Fits ordered probit models, writes coefficients and the test evaluation."""
    path = job_folder(spark, "ordered_probit", out)
    split = mq.split_table(spark, folder)
    fits = mq.fit_probit(split)
    _write(probit.coefficient_table(spark, fits), os.path.join(path, "coefficients"))
    _write(probit.significant_coefficients(spark, fits, MODEL_FEATURES, TASKS),
           os.path.join(path, "significant_coefficients"))
    test = split.where(F.col("split") == "test")
    probs = materialize(probit.predict(test, fits, MODEL_FEATURES, mq.LABEL_OF.get))
    return _evaluate_and_write(probs, path)


def marginal_effects_job(spark, folder, feature: str = "CV_v", out: str | None = None) -> DataFrame:
    """Fits ordered probit models, writes coefficients and one probability curve per task."""
    path = job_folder(spark, "marginal_effects", out)
    split = mq.split_table(spark, folder)
    fits = mq.fit_probit(split)
    _write(probit.coefficient_table(spark, fits), os.path.join(path, "coefficients"))
    train = split.where(F.col("split") == "train")
    curves = materialize(probit.marginal_effects(train, fits, feature, MODEL_FEATURES))
    for t in sorted(fits):
        _write(curves.where(F.col("task") == t), os.path.join(path, f"curve_{t}"))
    return curves


def boosted_trees_job(spark, folder, wide_grid: bool = False, out: str | None = None) -> DataFrame:
    """Fits boosted trees (default setting, or the cross-validated best of the grid),
    writes importances and the test evaluation."""
    path = job_folder(spark, "boosted_trees", out)
    split = mq.split_table(spark, folder)
    train = mq.training_rows(split)
    settings = None
    if wide_grid:
        table, settings = mq.grid_search(train)
        _write(spark.createDataFrame(table, mq.GRID_SCHEMA), os.path.join(path, "grid"))
    models, _ = mq.fit_boosted(train, settings)
    _write(mq.importance_table(spark, models), os.path.join(path, "feature_importance"))
    probs = materialize(mq.predict_boosted(split, models))
    return _evaluate_and_write(probs, path)


def shap_explain_job(spark, folder, out: str | None = None) -> DataFrame:
    """Refits the best grid points, writes importances and dependence data, returns the
    Shapley values of every test row."""
    path = job_folder(spark, "shap_explain", out)
    split, models = mq.refit_best(spark, folder)
    _write(mq.importance_table(spark, models), os.path.join(path, "feature_importance"))
    arrays = materialize(mq.shap_arrays(split, models))
    shap = mq.shap_rows(arrays)
    _write(mq.shap_importance_of(shap), os.path.join(path, "shap_importance"))
    (mq.shap_dependence_of(arrays).write.mode("overwrite")
     .partitionBy("task", "class", "feature").parquet(os.path.join(path, "dependence")))
    return shap
