"""Ordinal models on unseen roads and on new recordings."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from lanewatch.operators import probit


def _rows(spark, n=600, seed=4):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 2)) * [1.0, 30.0] + [0.0, 100.0]
    y = np.digitize(x[:, 0] + 0.02 * x[:, 1] + rng.normal(size=n), [1.0, 2.0, 3.5])
    rows = [("T", "abc"[i % 3], [float(v) for v in x[i]], int(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "task string, part string, x array<double>, y int").repartition(4)


def test_models_fitted_together_equal_models_fitted_alone(spark):
    rows = _rows(spark)
    together = probit.fit_leaving_out(rows, ("a", "b"))
    assert set(together) == {("T", None), ("T", "a"), ("T", "b"), ("T", "c")}
    for part in ("a", "b", "c"):
        alone = probit.fit_ordered_probit(rows.where(F.col("part") != part).drop("part"), ("a", "b"))["T"]
        fit = together["T", part]
        assert np.allclose(fit.beta, alone.beta, atol=1e-8) and np.allclose(fit.cuts, alone.cuts, atol=1e-8)
        assert fit.n_rows == alone.n_rows == 400


def test_rows_without_a_finite_optimum_give_no_model(spark):
    apart = [("apart", [float(i)], int(i >= 10)) for i in range(20)]  # told apart without error
    flat = [("flat", [1.0], i % 2) for i in range(20)]  # the feature never changes
    fine = [("fine", [float(i % 7)], i % 2) for i in range(20)]
    rows = spark.createDataFrame(apart + flat + fine + [("one", [1.0], 2)], "task string, x array<double>, y int")
    assert set(probit.fit_ordered_probit(rows, ("a",))) == {"fine"}


def test_stored_models_predict_like_the_fit(spark):
    fits = probit.fit_leaving_out(_rows(spark).where("y != 1"), ("a", "b"))
    stored = probit.model_table(spark, {("T", None): fits["T", None]})
    rows = _rows(spark, 50, seed=9)
    got = probit.apply_models(rows, stored, ["task"]).select("x", "eta", "proba").collect()
    wide = rows.select(F.col("x")[0].alias("a"), F.col("x")[1].alias("b"), "x")
    fit = fits["T", None]
    want = {tuple(r.x): r for r in wide.select("x", probit.linear_predictor(fit).alias("eta"), F.array(
        *probit.class_probabilities(probit.linear_predictor(fit), fit)).alias("proba")).collect()}
    for r in got:
        assert r.eta == pytest.approx(want[tuple(r.x)].eta) and r.proba == pytest.approx(want[tuple(r.x)].proba)
        assert r.proba[1] == 0.0 and sum(r.proba) == pytest.approx(1.0)
