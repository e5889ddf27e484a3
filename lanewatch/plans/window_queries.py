"""Queries over an exported lane-window dataset (the ``conflict_windows`` table):
cleaning, profiling, model-ready filtering, splitting and standardisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewatch.operators import dataset as ds
from lanewatch.params import LABELS, MODEL_FEATURES
from lanewatch.sources.tables import read_table
from lanewatch.sources.tables import scan_model_table as _scan_model_table

WINDOWS = "conflict_windows"


def windows_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WINDOWS)


def scan_model_table(spark, folder) -> DataFrame:
    """Window key, twelve model features and three labels, exactly as stored."""
    return _scan_model_table(windows_table(spark, folder))


def finite_values(spark, folder) -> DataFrame:
    """Traffic features with NaN and infinities turned into NULL."""
    return ds.finite_values(windows_table(spark, folder))


def clean_windows(spark, folder) -> DataFrame:
    """Window rows whose features and labels are present, valid and defined."""
    return ds.clean_windows(windows_table(spark, folder)).rows


def clean_report(spark, folder) -> DataFrame:
    """Rows dropped by cleaning and kept labels outside 0 to 3."""
    w = windows_table(spark, folder)
    return ds.clean_report(w, ds.clean_windows(w))


def summary_stats(spark, folder) -> DataFrame:
    """Statistics of features, valid labels and extra risk columns."""
    return ds.summary_stats(windows_table(spark, folder))


def mask_coverage(spark, folder) -> DataFrame:
    """Feature finiteness against stored validity masks."""
    return ds.mask_coverage(windows_table(spark, folder))


def label_counts(spark, folder) -> DataFrame:
    """Valid labels and class counts per label."""
    return ds.label_counts(windows_table(spark, folder))


def model_ready(spark, folder) -> DataFrame:
    """Cleaned rows with finite features and labels in 0 to 3."""
    return ds.model_ready(ds.clean_windows(windows_table(spark, folder)).rows)


def split_rows(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return ds.stratified_split(ds.model_ready(ds.clean_windows(windows_table(spark, folder)).rows), seed=seed)


def stratified_split(spark, folder, seed: int = 42) -> DataFrame:
    """Model-ready rows with their stratum and train/test side (80/20, seeded)."""
    return split_rows(spark, folder, seed).select(
        "recId", "laneId", "t0", *LABELS, "stratum", "split")


def class_balance(spark, folder) -> DataFrame:
    """Class counts and shares per label for all rows, train and test."""
    return ds.class_balance(split_rows(spark, folder))


def standardized_rows(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return ds.standardize(split_rows(spark, folder, seed))


def standardize(spark, folder) -> DataFrame:
    """Both splits with raw features and z-scores from training statistics."""
    return standardized_rows(spark, folder).select(
        "split", "recId", "laneId", "t0", *MODEL_FEATURES, *[f"{c}_z" for c in MODEL_FEATURES], *LABELS)


def window_risk_weights(spark, folder) -> DataFrame:
    """Weights and classes recomputed from stored risk values, to check stored labels."""
    return ds.window_risk_weights(windows_table(spark, folder))


# ---- the same results in SQL ----------------------------------------------------------------
_FEATS = ", ".join(MODEL_FEATURES)
_MASKED = ("UAS", "DAS", "UAL", "DAL", "UD", "DD", "rq_rel", "rk_rel", "CV_v", "E_BRK")

CLEAN_WINDOWS_SQL = f"""
SELECT recId, laneId, t0, {_FEATS},
       CAST(TTC_cls4 AS INT) AS TTC_cls4, CAST(DRAC_cls4 AS INT) AS DRAC_cls4, CAST(PSD_cls4 AS INT) AS PSD_cls4
FROM conflict_windows
WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in MODEL_FEATURES)}
  AND {" AND ".join(f"coalesce(trunc({c}_mask), 0) = 1" for c in _MASKED)}
  AND {" AND ".join(f"{c} IS NOT NULL AND {c} <> -1 AND coalesce(trunc({m}), 0) = 1"
                    for c, m in (("TTC_cls4", "TTC_cls_mask"), ("DRAC_cls4", "DRAC_cls_mask"),
                                 ("PSD_cls4", "PSD_cls_mask")))}
"""

MODEL_READY_SQL = f"""
SELECT * FROM ({CLEAN_WINDOWS_SQL}) c
WHERE {" AND ".join(f"isfinite({c})" for c in MODEL_FEATURES)}
  AND TTC_cls4 BETWEEN 0 AND 3 AND DRAC_cls4 BETWEEN 0 AND 3 AND PSD_cls4 BETWEEN 0 AND 3
"""

CLEAN_REPORT_SQL = f"""
WITH c AS ({CLEAN_WINDOWS_SQL}),
n AS (SELECT (SELECT count(*) FROM conflict_windows) AS rows_in, (SELECT count(*) FROM c) AS rows_kept)
SELECT label, rows_in, rows_kept, rows_in - rows_kept AS rows_dropped, out_of_range FROM n,
  (SELECT 'TTC_cls4' AS label, count(*) FILTER (WHERE TTC_cls4 NOT IN (0, 1, 2, 3)) AS out_of_range FROM c
   UNION ALL SELECT 'DRAC_cls4', count(*) FILTER (WHERE DRAC_cls4 NOT IN (0, 1, 2, 3)) FROM c
   UNION ALL SELECT 'PSD_cls4', count(*) FILTER (WHERE PSD_cls4 NOT IN (0, 1, 2, 3)) FROM c)
"""

FINITE_VALUES_SQL = "SELECT recId, laneId, t0, " + ", ".join(
    f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in
    ("UF", "UAS", "UD", "UAL", "DF", "DAS", "DD", "DAL", "rq_rel", "rk_rel", "K_EDIE", "K_QV",
     "QKV_relerr_q", "CV_v", "E_BRK", "JBR")) + " FROM conflict_windows"

SCAN_MODEL_TABLE_SQL = f"SELECT recId, laneId, t0, {_FEATS}, TTC_cls4, DRAC_cls4, PSD_cls4 FROM conflict_windows"


def _summary_part(name: str, cond: str) -> str:
    x = f"CASE WHEN {cond} THEN CAST({name} AS DOUBLE) END"
    return (f"SELECT '{name}' AS name, avg({x}) AS mean, "
            f"CASE WHEN count({x}) = 1 THEN 0.0 ELSE stddev_samp({x}) END AS std, "
            f"min({x}) AS min, max({x}) AS max, count({x}) AS valid, count(*) AS total FROM conflict_windows")


SUMMARY_STATS_SQL = "\nUNION ALL\n".join(
    [_summary_part(c, f"isfinite({c})") for c in MODEL_FEATURES]
    + [_summary_part(c, f"{c} BETWEEN 0 AND 3 AND coalesce(trunc({m}), 0) = 1")
       for c, m in (("TTC_cls4", "TTC_cls_mask"), ("DRAC_cls4", "DRAC_cls_mask"), ("PSD_cls4", "PSD_cls_mask"))]
    + [_summary_part(c, f"isfinite({c})") for c in
       ("TTC_weight_avg", "DRAC_weight_avg", "TTC_exp_s1", "TTC_exp_s2", "TTC_exp_s3",
        "DRAC_exp_s1", "DRAC_exp_s2", "DRAC_exp_s3")])

MASK_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {('NULL' if c in ('UF', 'DF') else repr(c + '_mask'))} AS mask_col, "
    f"count(*) FILTER (WHERE isfinite({c})) AS valid_by_finite, "
    f"count(*) FILTER (WHERE NOT coalesce(isfinite({c}), false)) AS invalid_by_finite, "
    + ("NULL::BIGINT AS mask_ones, NULL::BIGINT AS mask_zeros" if c in ("UF", "DF") else
       f"count(*) FILTER (WHERE coalesce(trunc({c}_mask), 0) = 1) AS mask_ones, "
       f"count(*) FILTER (WHERE NOT coalesce(trunc({c}_mask), 0) = 1) AS mask_zeros")
    + " FROM conflict_windows" for c in MODEL_FEATURES)

LABEL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS label, '{m}' AS mask_col, "
    f"count(*) FILTER (WHERE {c} BETWEEN 0 AND 3 AND coalesce(trunc({m}), 0) = 1) AS valid, "
    f"count(*) FILTER (WHERE NOT ({c} BETWEEN 0 AND 3 AND coalesce(trunc({m}), 0) = 1) OR {c} IS NULL) AS invalid, "
    + ", ".join(f"count(*) FILTER (WHERE {c} = {k} AND coalesce(trunc({m}), 0) = 1) AS n_class_{k}" for k in range(4))
    + " FROM conflict_windows"
    for c, m in (("TTC_cls4", "TTC_cls_mask"), ("DRAC_cls4", "DRAC_cls_mask"), ("PSD_cls4", "PSD_cls_mask")))

WINDOW_RISK_WEIGHTS_SQL = """
SELECT recId, laneId, t0,
  CASE WHEN TTC_p05 IS NULL OR isnan(TTC_p05) THEN NULL WHEN TTC_p05 > 4 THEN 0 WHEN TTC_p05 > 3 THEN 1
       WHEN TTC_p05 > 2 THEN 2 WHEN TTC_p05 > 0 THEN 3 END AS ttc_w,
  CASE WHEN DRAC_p95 IS NULL OR isnan(DRAC_p95) THEN NULL WHEN DRAC_p95 < 3.4 THEN 0 WHEN DRAC_p95 < 6.7 THEN 1
       WHEN DRAC_p95 < 8.45 THEN 2 ELSE 3 END AS drac_w,
  CASE WHEN PSD_p95 IS NULL OR isnan(PSD_p95) THEN NULL WHEN PSD_p95 >= 1.5 THEN 0 WHEN PSD_p95 >= 1.2 THEN 1
       WHEN PSD_p95 >= 1.0 THEN 2 ELSE 3 END AS psd_w,
  CASE WHEN NOT coalesce(isfinite(PSD_p95), false) THEN -1 WHEN PSD_p95 >= 1.5 THEN 0 WHEN PSD_p95 >= 1.2 THEN 1
       WHEN PSD_p95 >= 1.0 THEN 2 ELSE 3 END AS psd_cls,
  CASE WHEN NOT coalesce(isfinite(TTC_weight_avg), false) THEN -1 WHEN abs(TTC_weight_avg) < 1e-12 THEN 0
       WHEN TTC_weight_avg <= 1 THEN 1 WHEN TTC_weight_avg <= 2 THEN 2 ELSE 3 END AS ttc_cls,
  CASE WHEN NOT coalesce(isfinite(DRAC_weight_avg), false) THEN -1 WHEN abs(DRAC_weight_avg) < 1e-12 THEN 0
       WHEN DRAC_weight_avg <= 1 THEN 1 WHEN DRAC_weight_avg <= 2 THEN 2 ELSE 3 END AS drac_cls
FROM conflict_windows
"""
