"""Window-dataset queries against DuckDB statements of the same results, plus the laws of
the split and standardisation."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same, data_dir, duck
from lanewatch.plans import window_queries as wq

ORACLES = {
    "scan_model_table": wq.SCAN_MODEL_TABLE_SQL,
    "finite_values": wq.FINITE_VALUES_SQL,
    "clean_windows": wq.CLEAN_WINDOWS_SQL,
    "clean_report": wq.CLEAN_REPORT_SQL,
    "summary_stats": wq.SUMMARY_STATS_SQL,
    "mask_coverage": wq.MASK_COVERAGE_SQL,
    "label_counts": wq.LABEL_COUNTS_SQL,
    "model_ready": wq.MODEL_READY_SQL,
    "window_risk_weights": wq.WINDOW_RISK_WEIGHTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, folder, name):
    d = data_dir(folder)
    assert_same(getattr(wq, name)(spark, d), duck(d).execute(ORACLES[name]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_quotas_and_seed(spark, folder):
    d = data_dir(folder)
    a = wq.stratified_split(spark, d).collect()
    n = len(a)
    n_test = sum(r["split"] == "test" for r in a)
    assert n_test == math.ceil(0.2 * n)
    assert n == wq.model_ready(spark, d).count()
    b = wq.stratified_split(spark, d).collect()
    assert sorted(tuple(r) for r in a) == sorted(tuple(r) for r in b)
    other = wq.stratified_split(spark, d, seed=7).collect()
    assert sum(r["split"] == "test" for r in other) == n_test
