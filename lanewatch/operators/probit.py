"""Ordered probit: maximum-likelihood fit by distributed Newton steps, prediction,
coefficient tables and marginal-effect curves.

Model: P(y <= k | x) = Phi(c_k - x.beta), no intercept, one cut point between each pair
of consecutive classes present. Each Newton iteration is one Spark job for all models at once:
every partition sums the log-likelihood, gradient and Hessian of its rows (numpy, per model),
and a grouped sum adds the partials. Only those sums (1 + P + P^2 numbers per model) reach
the driver, which solves the P x P step. The rows never leave the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.functions import normal

MAX_ITER = 100
GAIN_TOL = 1e-12  # log-likelihood that a further step could gain
STEP_TOL = 1e-4  # move of a linear predictor by that step; larger where there is no finite maximum
SIGNIFICANCE = 0.10


@dataclass
class ProbitFit:
    """One task's fitted model: coefficients, cut points and their covariance."""

    task: str
    features: tuple[str, ...]
    classes: tuple[int, ...]
    beta: np.ndarray
    cuts: np.ndarray
    cov: np.ndarray
    loglik: float
    iterations: int
    n_rows: int = 0

    def cut_names(self) -> list[str]:
        return [f"cut_{a}/{b}" for a, b in zip(self.classes[:-1], self.classes[1:])]

    def rows(self) -> list[tuple]:
        est = np.concatenate([self.beta, self.cuts])
        se = np.sqrt(np.clip(np.diag(self.cov), 0.0, None))
        with np.errstate(divide="ignore", invalid="ignore"):
            z = est / se
        p = normal.two_sided_p(z)
        names = list(self.features) + self.cut_names()
        return [(self.task, n, float(e), float(s), float(zz), float(pp))
                for n, e, s, zz, pp in zip(names, est, se, z, p)]


def _partials(X: np.ndarray, j: np.ndarray, beta: np.ndarray, cuts: np.ndarray):
    """Log-likelihood, gradient and Hessian of rows with features X and class index j."""
    n, p = X.shape
    K = len(cuts) + 1
    eta = X @ beta
    ext = np.concatenate([[-np.inf], cuts, [np.inf]])
    a = ext[j + 1] - eta
    b = ext[j] - eta
    # P = Phi(a) - Phi(b), taken in the upper tail when both are high.
    upper = b > 0
    P = np.where(upper, normal.cdf(-b) - normal.cdf(-a), normal.cdf(a) - normal.cdf(b))
    P = np.maximum(P, 1e-300)
    fa, fb = normal.pdf(a), normal.pdf(b)
    ga, gb = fa / P, -fb / P
    a_fin, b_fin = np.where(np.isfinite(a), a, 0.0), np.where(np.isfinite(b), b, 0.0)
    haa = -a_fin * fa / P - ga * ga
    hbb = b_fin * fb / P - gb * gb
    hab = -ga * gb
    m = p + K - 1
    U = np.zeros((n, m))
    W = np.zeros((n, m))
    U[:, :p] = -X
    W[:, :p] = -X
    rows = np.arange(n)
    has_a = j < K - 1
    has_b = j > 0
    U[rows[has_a], p + j[has_a]] = 1.0
    W[rows[has_b], p + j[has_b] - 1] = 1.0
    grad = U.T @ ga + W.T @ gb
    hess = (U.T * haa) @ U + (W.T * hbb) @ W + (U.T * hab) @ W + (W.T * hab) @ U
    return float(np.log(P).sum()), grad, hess


def _partial_sums_fn(models: list[tuple]):
    """mapInPandas body: per-partition sums of every model, over the rows it learns from."""
    def run(batches):
        acc = {}
        for pdf in batches:
            for task, g in pdf.groupby("task"):
                X = np.stack(g["x"].to_numpy()).astype(float)
                y, part = g["y"].to_numpy(), g["part"].to_numpy()
                for i, (own_task, without, beta, cuts, class_index) in enumerate(models):
                    if own_task != task:
                        continue
                    use = slice(None) if without is None else part != without
                    j = np.array([class_index[k] for k in y[use]], int)
                    ll, grad, hess = _partials(X[use], j, beta, cuts)
                    acc[i] = acc.get(i, 0.0) + np.concatenate([[ll], grad, hess.ravel()])
        for i, vec in acc.items():
            yield pd.DataFrame({"model": np.int32(i), "k": np.arange(len(vec), dtype=np.int32), "v": vec})
    return run


def _evaluate(rows: DataFrame, models: list[tuple]) -> list[tuple]:
    """One Spark pass: (loglik, gradient, Hessian) of each model at the given parameters."""
    sums = (rows.mapInPandas(_partial_sums_fn(models), "model int, k int, v double")
            .groupBy("model", "k").agg(F.sum("v").alias("v")).collect())
    out = []
    for i, (_, _, beta, cuts, _) in enumerate(models):
        m = len(beta) + len(cuts)
        vec = np.zeros(1 + m + m * m)
        for r in sums:
            if r["model"] == i:
                vec[r["k"]] = r["v"]
        out.append((vec[0], vec[1:1 + m], vec[1 + m:].reshape(m, m)))
    return out


class _Ascent:
    """Newton's method for one model, with steps halved where they lead down."""

    def __init__(self, task: str, without: str | None, counts: dict[int, int], features: int):
        self.task, self.without, self.n = task, without, sum(counts.values())
        self.classes = tuple(sorted(counts))
        self.index = {k: i for i, k in enumerate(self.classes)}
        below = np.cumsum([counts[k] for k in self.classes])[:-1] / self.n
        self.p = features
        self.trial = np.concatenate([np.zeros(features), [normal.quantile(float(q)) for q in below]])
        self.theta = self.loglik = self.hess = self.step = self.scale = None
        self.iterations, self.open, self.found = 0, True, False

    def model(self) -> tuple:
        return self.task, self.without, self.trial[:self.p], self.trial[self.p:], self.index

    def advance(self, loglik: float, grad: np.ndarray, hess: np.ndarray) -> None:
        """Take in the sums at ``trial``, and choose the next one or stop."""
        self.iterations += 1
        if self.iterations > MAX_ITER:
            self.open = False
            return
        rises = np.isfinite(loglik) and np.all(np.diff(self.trial[self.p:]) > 0)
        if self.loglik is not None and not (rises and loglik >= self.loglik - 1e-13 * abs(self.loglik)):
            self.step = self.step / 2.0
            self.trial = self.theta + self.step
            return
        self.theta, self.loglik, self.hess = self.trial, loglik, hess
        if self.scale is None:  # about how much a unit of each parameter moves a linear predictor
            self.scale = np.sqrt(np.maximum(-np.diag(hess), 0) / self.n)
            self.scale[self.p:] = 1.0
        size = np.sqrt(np.maximum(-np.diag(hess), 1e-300))
        if np.linalg.eigvalsh(-hess / np.outer(size, size))[0] < 1e-13:
            self.open = False  # some direction changes nothing: no single maximum
            return
        self.step = np.linalg.solve(-hess, grad)
        if grad @ self.step < GAIN_TOL:
            # Where classes can be told apart without error, nothing is gained any more, yet the steps stay long.
            self.open, self.found = False, bool(np.max(np.abs(self.step) * self.scale) < STEP_TOL)
            return
        self.trial = self.theta + self.step


def fit_ordered_probit(rows: DataFrame, features: tuple[str, ...]) -> dict[str, ProbitFit]:
    """Fit one model per task. ``rows`` has ``task``, ``x`` (array of the features) and ``y``.

    Tasks whose likelihood has no single finite maximum are left out of the result.
    """
    fits = fit_leaving_out(rows.withColumn("part", F.lit(None).cast("string")), features)
    return {task: fit for (task, _), fit in fits.items()}


def fit_leaving_out(rows: DataFrame, features: tuple[str, ...]) -> dict[tuple[str, str | None], ProbitFit]:
    """Per task one model of all rows, under ``(task, None)``, and for every ``part`` one of the
    rows of all others, under ``(task, part)``.

    ``rows`` also has ``part`` (string). All models take their Newton steps in the same passes over
    the rows. A model without rows, or whose likelihood has no single finite maximum, is left out.
    """
    rows = rows.select("task", "part", "x", "y")
    counts: dict[str, dict[str | None, dict[int, int]]] = {}
    for r in rows.groupBy("task", "part", "y").count().collect():
        counts.setdefault(r["task"], {}).setdefault(r["part"], {})[int(r["y"])] = int(r["count"])
    models = []
    for task, parts in sorted(counts.items()):
        for without in [None, *sorted(p for p in parts if p is not None)]:
            total: dict[int, int] = {}
            for part, by_class in parts.items():
                if without is None or part != without:
                    for k, n in by_class.items():
                        total[k] = total.get(k, 0) + n
            if len(total) > 1:
                models.append(_Ascent(task, without, total, len(features)))
    while active := [m for m in models if m.open]:
        for m, sums in zip(active, _evaluate(rows, [m.model() for m in active])):
            m.advance(*sums)
    return {(m.task, m.without): ProbitFit(m.task, tuple(features), m.classes, m.theta[:m.p], m.theta[m.p:], np.linalg.inv(-m.hess),
                                           float(m.loglik), m.iterations, m.n) for m in models if m.found}


MODEL_SCHEMA = "task string, held_out string, n_train bigint, features array<string>, beta array<double>, edges array<double>"


def model_table(spark: SparkSession, fits: dict[tuple[str, str | None], ProbitFit]) -> DataFrame:
    """Fitted models as rows that can be stored: class k lies between ``edges[k]`` and ``edges[k + 1]``.

    A class absent from training has no room between its edges.
    """
    rows = []
    for (task, part), fit in fits.items():
        upper, edges = dict(zip(fit.classes, [*fit.cuts, math.inf])), [-math.inf]
        for k in range(4):
            edges.append(float(upper.get(k, edges[-1])))
        rows.append((task, part, fit.n_rows, list(fit.features), [float(b) for b in fit.beta], edges))
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def apply_models(rows: DataFrame, models: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` (with ``x``) under the stored model that agrees in ``on``: adds ``eta`` and ``proba``."""
    eta = F.aggregate(F.zip_with("x", "beta", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    below = [F.lit(0.0), *[normal.norm_cdf(F.col("edges")[k] - F.col("eta")) for k in (1, 2, 3)], F.lit(1.0)]
    proba = F.array(*[F.greatest(hi - lo, F.lit(0.0)) for lo, hi in zip(below, below[1:])])
    return (rows.join(models.select(*on, "beta", "edges"), on).withColumn("eta", eta)
            .withColumn("proba", proba).drop("beta", "edges"))


COEF_SCHEMA = "task string, param string, estimate double, std_err double, z double, p_value double"


def coefficient_table(spark: SparkSession, fits: dict[str, ProbitFit]) -> DataFrame:
    rows = [r for t in sorted(fits) for r in fits[t].rows()]
    return spark.createDataFrame(rows, COEF_SCHEMA)


def significant_coefficients(spark: SparkSession, fits: dict[str, ProbitFit], features, tasks,
                             threshold: float = SIGNIFICANCE) -> DataFrame:
    """One row per feature; a task column holds the estimate when p <= threshold, else NULL."""
    table = {}
    for t, fit in fits.items():
        for (_, name, est, _, _, pv) in fit.rows():
            if name in features:
                table[(name, t)] = est if pv <= threshold else None
    rows = [(f, *[table.get((f, t)) for t in tasks]) for f in features]
    schema = "param string, " + ", ".join(f"{t} double" for t in tasks)
    return spark.createDataFrame(rows, schema)


def class_probabilities(eta, fit: ProbitFit):
    """Spark columns of the four class probabilities at linear predictor ``eta``.

    Classes missing from the fit's training rows get probability 0.
    """
    cdfs = [normal.norm_cdf(F.lit(float(c)) - eta) for c in fit.cuts]
    pos = {k: i for i, k in enumerate(fit.classes)}
    probs = []
    for k in range(4):
        if k not in pos:
            probs.append(F.lit(0.0))
            continue
        i = pos[k]
        hi = cdfs[i] if i < len(cdfs) else F.lit(1.0)
        lo = cdfs[i - 1] if i > 0 else F.lit(0.0)
        probs.append(F.greatest(hi - lo, F.lit(0.0)))
    return probs


def linear_predictor(fit: ProbitFit, cols=None):
    cols = cols or fit.features
    eta = F.lit(0.0)
    for b, c in zip(fit.beta, cols):
        eta = eta + F.lit(float(b)) * F.col(c)
    return eta


def predict(rows: DataFrame, fits: dict[str, ProbitFit], cols=None, label_of=None) -> DataFrame:
    """Per row and fitted task: ``task``, ``y`` (the task's label) and ``proba``."""
    parts = []
    for t in sorted(fits):
        fit = fits[t]
        probs = class_probabilities(linear_predictor(fit, cols), fit)
        y = F.col(label_of(t)).cast("int") if label_of else F.lit(None).cast("int")
        parts.append(rows.select("recId", "laneId", "t0", F.lit(t).alias("task"), y.alias("y"),
                                 F.array(*probs).alias("proba")))
    if not parts:
        return rows.sparkSession.createDataFrame([], "recId bigint, laneId int, t0 double, task string, "
                                                     "y int, proba array<double>")
    out = parts[0]
    for q in parts[1:]:
        out = out.unionByName(q)
    return out


def marginal_effects(train: DataFrame, fits: dict[str, ProbitFit], feature: str, features,
                     points: int = 100) -> DataFrame:
    """Class probabilities along ``feature`` from its training min to max (100 points),
    the other features at their training means, per fitted task."""
    spark = train.sparkSession
    stats = train.agg(F.min(feature).alias("_lo"), F.max(feature).alias("_hi"),
                      *[F.avg(c).alias(f"_m_{c}") for c in features])
    grid = spark.range(points).select(F.col("id").cast("int").alias("point")).crossJoin(F.broadcast(stats))
    value = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / float(points - 1)
    grid = grid.withColumn("value", value)
    parts = []
    for t in sorted(fits):
        fit = fits[t]
        eta = F.lit(0.0)
        for b, c in zip(fit.beta, features):
            x = F.col("value") if c == feature else F.col(f"_m_{c}")
            eta = eta + F.lit(float(b)) * x
        probs = class_probabilities(eta, fit)
        parts.append(grid.select(F.lit(t).alias("task"), "point", "value",
                                 *[p.alias(f"p{k}") for k, p in enumerate(probs)]))
    if not parts:
        return spark.createDataFrame([], "task string, point int, value double, p0 double, p1 double, "
                                         "p2 double, p3 double")
    out = parts[0]
    for q in parts[1:]:
        out = out.unionByName(q)
    finite = F.lit(True)
    for k in range(4):
        finite = finite & F.col(f"p{k}").isNotNull() & ~F.isnan(f"p{k}")
    bad_tasks = out.where(~finite).select("task").distinct()
    return out.join(bad_tasks, "task", "left_anti").select("task", "point", "value", "p0", "p1", "p2", "p3")
