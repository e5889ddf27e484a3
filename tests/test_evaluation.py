"""Evaluation metrics against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from conftest import assert_same, data_dir, duck
from lanewatch.plans import evaluation_queries as ev

ORACLES = {
    "predicted_class": ev.PREDICTED_CLASS_SQL,
    "confusion_matrix": ev.CONFUSION_MATRIX_SQL,
    "accuracy": ev.ACCURACY_SQL,
    "macro_f1": ev.MACRO_F1_SQL,
    "quadratic_kappa": ev.QUADRATIC_KAPPA_SQL,
    "ordinal_mae": ev.ORDINAL_MAE_SQL,
    "log_loss": ev.LOG_LOSS_SQL,
    "brier_score": ev.BRIER_SCORE_SQL,
    "macro_auroc": ev.MACRO_AUROC_SQL,
    "calibration_error": ev.CALIBRATION_ERROR_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, folder, name):
    d = data_dir(folder)
    assert_same(getattr(ev, name)(spark, d), duck(d).execute(ORACLES[name]))


def test_report_joins_every_metric(spark):
    d = data_dir("sf0.01")
    report = {(r["model"], r["task"]): r for r in ev.evaluate_tasks(spark, d).collect()}
    acc = {(r["model"], r["task"]): r["accuracy"] for r in ev.accuracy(spark, d).collect()}
    ece = {(r["model"], r["task"]): r["ece"] for r in ev.calibration_error(spark, d).collect()}
    assert set(report) == set(acc)
    for k, r in report.items():
        assert r["accuracy"] == pytest.approx(acc[k])
        assert r["ece"] == pytest.approx(ece[k])
        assert 0.0 <= r["auroc"] <= 1.0
