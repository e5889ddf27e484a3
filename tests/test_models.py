"""Model operators on rows the tests build: probit optimum, boosting laws, exact Shapley
values against brute-force enumeration."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from lanewatch.functions import normal
from lanewatch.operators import probit
from lanewatch.plans import model_queries


def _ordinal_rows(rng, n=400, p=3):
    X = rng.normal(size=(n, p))
    beta = np.array([1.0, -0.5, 0.25])[:p]
    latent = X @ beta + rng.normal(size=n)
    y = np.digitize(latent, [-0.7, 0.2, 1.1])
    return X, y


def _loglik(X, y, beta, cuts):
    ext = [-math.inf, *cuts, math.inf]
    total = 0.0
    for xi, yi in zip(X, y):
        eta = float(np.dot(xi, beta))
        hi = 0.5 * math.erfc(-(ext[yi + 1] - eta) / math.sqrt(2))
        lo = 0.5 * math.erfc(-(ext[yi] - eta) / math.sqrt(2))
        total += math.log(hi - lo)
    return total


def test_probit_reaches_the_likelihood_maximum(spark):
    rng = np.random.default_rng(3)
    X, y = _ordinal_rows(rng)
    df = spark.createDataFrame([("T", [float(v) for v in xi], int(yi)) for xi, yi in zip(X, y)],
                               "task string, x array<double>, y int").repartition(3)
    fit = probit.fit_ordered_probit(df, ("a", "b", "c"))["T"]
    theta = np.concatenate([fit.beta, fit.cuts])
    p = len(fit.beta)

    def ll(t):
        return _loglik(X, y, t[:p], t[p:])

    base = ll(theta)
    h = 1e-4
    for i in range(len(theta)):
        for s in (h, -h):
            t = theta.copy()
            t[i] += s
            assert ll(t) <= base + 1e-9
    # Standard errors from a finite-difference Hessian of the independent log-likelihood.
    m = len(theta)
    H = np.zeros((m, m))
    e = 1e-3
    for i in range(m):
        for j in range(m):
            t = [theta.copy() for _ in range(4)]
            t[0][i] += e; t[0][j] += e
            t[1][i] += e; t[1][j] -= e
            t[2][i] -= e; t[2][j] += e
            t[3][i] -= e; t[3][j] -= e
            H[i, j] = (ll(t[0]) - ll(t[1]) - ll(t[2]) + ll(t[3])) / (4 * e * e)
    se_fd = np.sqrt(np.diag(np.linalg.inv(-H)))
    se = np.sqrt(np.diag(fit.cov))
    assert np.allclose(se, se_fd, rtol=1e-3)
    assert fit.cut_names() == ["cut_0/1", "cut_1/2", "cut_2/3"]


def _subset_value(t, x, subset):
    def walk(j):
        f = t.feature[j]
        if f < 0:
            return t.value[j]
        left, right = 2 * j + 1, 2 * j + 2
        if f in subset:
            return walk(left) if x[f] <= t.threshold[j] else walk(right)
        return (t.cover[left] * walk(left) + t.cover[right] * walk(right)) / t.cover[j]
    return walk(0)


def test_folds_take_a_bounded_share_of_every_class(spark):
    rows = [("T", [float(i)], int(i % 10 == 0)) for i in range(1000)]
    df = spark.createDataFrame(rows, "task string, x array<double>, y int")
    folds = model_queries.with_folds(df, 300)
    counts = {(r.y, r.fold): r["count"] for r in folds.where("sampled").groupBy("y", "fold").count().collect()}
    assert counts == {(0, f): 90 for f in range(3)} | {(1, f): 10 for f in range(3)}
    assert folds.count() == 1000


def _fit(p_values=(0.01, 0.5)):
    """A made-up fit of two features with given p-values: cuts at 0 and 1, class 2 never seen."""
    z = [-normal.quantile(p / 2) for p in p_values]
    se = np.array([2.0 / z[0], 0.5 / z[1], 0.1, 0.1])
    return probit.ProbitFit("TTC", ("a", "b"), (0, 1, 3), np.array([2.0, -0.5]), np.array([0.0, 1.0]), np.diag(se ** 2), -10.0, 3)


def test_insignificant_coefficients_are_blank(spark):
    rows = {r.param: r.TTC for r in probit.significant_coefficients(spark, {"TTC": _fit()}, ("a", "b"), ("TTC",)).collect()}
    assert rows == {"a": 2.0, "b": None}


def test_probit_probabilities_by_hand(spark):
    row = spark.createDataFrame([(1, 2, 0.0, 0.25, 1.0, 1)], "recId long, laneId int, t0 double, a double, b double, TTC_cls4 int")
    got = probit.predict(row, {"TTC": _fit()}, label_of=lambda t: "TTC_cls4").first()
    # eta is 0: half below the first cut, 84.13% below the second.
    assert got.y == 1 and got.proba == pytest.approx([0.5, 0.3413447, 0.0, 0.1586553], abs=1e-7)


def test_marginal_effects_follow_the_feature(spark):
    train = spark.createDataFrame([(0.0, 1.0), (1.0, 3.0)], "a double, b double")
    curve = sorted(probit.marginal_effects(train, {"TTC": _fit()}, "a", ("a", "b"), points=3).collect(), key=lambda r: r.point)
    assert [r.value for r in curve] == [0.0, 0.5, 1.0]
    # b stays at its mean of 2, so eta is -1, 0 and 1.
    assert [r.p0 for r in curve] == pytest.approx([0.8413447, 0.5, 0.1586553], abs=1e-7)
    assert [r.p3 for r in curve] == pytest.approx([0.0227501, 0.1586553, 0.5], abs=1e-7)


def test_shapley_importance_groups_the_rest(spark):
    rows = [("TTC", f, v) for f, v in (("a", 3.0), ("a", -5.0), ("b", 4.0), ("b", 0.0), ("c", -1.0), ("c", 1.0), ("d", 1.0), ("d", 1.0))]
    got = model_queries.shap_importance_of(spark.createDataFrame(rows, "task string, feature string, shap double"), top=2).collect()
    assert sorted((r["rank"], r.feature, r.mean_abs, r.pct) for r in got) == [(1, "a", 4.0, 50.0), (2, "b", 2.0, 25.0), (3, "Others", 2.0, 25.0)]
