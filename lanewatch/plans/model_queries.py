"""Model queries over the window dataset: ordered probit fits, predictions, coefficient
tables and marginal effects; boosted trees, cross-validated settings, importances and
Shapley-value explanations.

Every model trains on the ``train`` side of the standardized split of the cleaned,
model-ready windows and predicts the ``test`` side. The split is written once to the
shared checkpoint folder, since iterative fits read it many times.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewatch.operators import boosting, probit, shapley
from lanewatch.operators import dataset as ds
from lanewatch.params import LABELS, MODEL_FEATURES, TASKS
from lanewatch.plans.window_queries import standardized_rows
from lanewatch.session import materialize, output_root

LABEL_OF = dict(zip(TASKS, LABELS))


def split_table(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Standardized train and test rows, written once."""
    return materialize(standardized_rows(spark, folder, seed))


def feature_columns(scaled: bool = False) -> tuple[str, ...]:
    return tuple(f"{c}_z" for c in MODEL_FEATURES) if scaled else MODEL_FEATURES


def task_rows(split: DataFrame, side: str, scaled: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """Rows of one split side in long form: one per row and task, ``x`` the feature
    array and ``y`` that task's label."""
    cols = feature_columns(scaled)
    rows = split.where(F.col("split") == side)
    parts = [rows.select(F.lit(t).alias("task"), "recId", "laneId", "t0", *also,
                         F.array(*[F.col(c) for c in cols]).alias("x"),
                         F.col(LABEL_OF[t]).cast("int").alias("y"))
             for t in TASKS]
    out = parts[0]
    for q in parts[1:]:
        out = out.unionByName(q)
    return out


# ---- ordered probit ---------------------------------------------------------------------------
def fit_probit(split: DataFrame, scaled: bool = False) -> dict[str, probit.ProbitFit]:
    train = materialize(task_rows(split, "train", scaled).select("task", "x", "y"))
    return probit.fit_ordered_probit(train, feature_columns(scaled))


def ordered_probit_fit(spark, folder, scaled: bool = False) -> DataFrame:
    """Maximum-likelihood coefficients, cut points, standard errors and p-values per task."""
    fits = fit_probit(split_table(spark, folder), scaled)
    return probit.coefficient_table(spark, fits)


def significant_coefficients(spark, folder) -> DataFrame:
    """Probit estimates by feature and task, NULL where not significant at 10%."""
    fits = fit_probit(split_table(spark, folder))
    return probit.significant_coefficients(spark, fits, MODEL_FEATURES, TASKS)


def ordered_probit_predict(spark, folder, scaled: bool = False) -> DataFrame:
    """Class probabilities of the fitted probit models for every test row and task."""
    split = split_table(spark, folder)
    fits = fit_probit(split, scaled)
    test = split.where(F.col("split") == "test")
    return probit.predict(test, fits, feature_columns(scaled), LABEL_OF.get)


def marginal_effects(spark, folder, feature: str = "CV_v") -> DataFrame:
    """Probit class probabilities along one feature's training range, others at means."""
    split = split_table(spark, folder)
    fits = fit_probit(split)
    train = split.where(F.col("split") == "train")
    return probit.marginal_effects(train, fits, feature, MODEL_FEATURES)


# ---- boosted trees ----------------------------------------------------------------------------
DEFAULT_SETTING = {"max_depth": 3, "learning_rate": 0.1, "n_estimators": 100, "reg_lambda": 1.0}
N_FEATURES = len(MODEL_FEATURES)


def training_rows(split: DataFrame) -> DataFrame:
    """Long-form training rows (task, x, y), written once for the boosting rounds."""
    return materialize(task_rows(split, "train").select("task", "x", "y"))


def fit_boosted(train: DataFrame, settings: dict | None = None):
    """One booster per task with the given settings (per task, or one for all)."""
    specs = []
    for i, t in enumerate(TASKS):
        s = (settings or {}).get(t, DEFAULT_SETTING)
        specs.append(boosting.FitSpec(i, t, int(s["max_depth"]), float(s["learning_rate"]),
                                      int(s["n_estimators"]), float(s["reg_lambda"])))
    boosters, edges = boosting.train(train, specs, N_FEATURES)
    return {b.spec.task: b for b in boosters.values()}, edges


def prior_logloss(train: DataFrame) -> DataFrame:
    """Training log loss of predicting each task's class shares."""
    counts = train.groupBy("task", "y").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("task")
    share = F.col("n") / F.sum("n").over(w)
    return (counts.withColumn("_t", -share * F.log(share))
            .groupBy("task").agg(F.sum("_t").alias("prior_logloss")))


def boosted_trees_fit(spark, folder) -> DataFrame:
    """Per task: trees trained (rounds x classes), prior and final training log loss."""
    train = training_rows(split_table(spark, folder))
    models, edges = fit_boosted(train)
    by_fit = {b.spec.fit: b for b in models.values()}
    losses = boosting.training_loss(train, by_fit, edges, N_FEATURES)
    rows = [(b.spec.task, len(b.trees) * boosting.N_CLASSES, float(losses[b.spec.fit]))
            for b in models.values()]
    fitted = spark.createDataFrame(rows, "task string, n_trees int, train_logloss double")
    return fitted.join(prior_logloss(train), "task").select("task", "n_trees", "prior_logloss", "train_logloss")


def boosted_trees_predict(spark, folder, settings: dict | None = None) -> DataFrame:
    """Softmax class probabilities of the fitted boosters for every test row and task."""
    split = split_table(spark, folder)
    models, _ = fit_boosted(training_rows(split), settings)
    return predict_boosted(split, models)


def predict_boosted(split: DataFrame, models: dict) -> DataFrame:
    test = task_rows(split, "test").select("recId", "laneId", "t0", "task", "y", "x")
    return test.mapInPandas(boosting.predict_fn(models, N_FEATURES),
                            "recId bigint, laneId int, t0 double, task string, y int, proba array<double>")


def importance_table(spark: SparkSession, models: dict) -> DataFrame:
    rows = []
    for t in TASKS:
        if t in models:
            imp = boosting.feature_importance(models[t], N_FEATURES)
            rows += [(t, f, float(v)) for f, v in zip(MODEL_FEATURES, imp)]
    return spark.createDataFrame(rows, "task string, feature string, importance double")


def feature_importance(spark, folder) -> DataFrame:
    """Normalized mean split gain per task and feature of the default-setting boosters."""
    models, _ = fit_boosted(training_rows(split_table(spark, folder)))
    return importance_table(spark, models)


# ---- cross-validated settings -------------------------------------------------------------------
GRID = {"max_depth": (3, 4), "learning_rate": (0.05, 0.075, 0.1),
        "n_estimators": (100, 150, 200), "reg_lambda": (0.5, 1.5, 2.0)}
FOLDS = 3


def grid_points():
    """The grid in its listed order (max_depth outermost, reg_lambda innermost)."""
    return [dict(max_depth=d, learning_rate=lr, n_estimators=n, reg_lambda=lam)
            for d in GRID["max_depth"] for lr in GRID["learning_rate"]
            for n in GRID["n_estimators"] for lam in GRID["reg_lambda"]]


def with_folds(train: DataFrame, rows_per_task: int, seed: int = 42) -> DataFrame:
    """All rows in stratified folds; about ``rows_per_task`` of each task at most are ``sampled``,
    classes in proportion.

    Rows of each task and class are put in a seeded hash order and dealt to folds 0, 1, 2 in
    turn; the first ones are the sample.
    """
    sizes = train.groupBy("task", "y").agg(F.count("*").alias("_n"))
    share = F.least(F.lit(1.0), rows_per_task / F.sum("_n").over(Window.partitionBy("task")))
    wanted = sizes.select("task", "y", F.ceil(F.col("_n") * share).alias("_wanted"))
    return (ds.positions_within(train, ["task", "y"], seed).join(wanted, ["task", "y"])
            .withColumn("sampled", F.col("_pos") < F.col("_wanted")).withColumn("fold", (F.col("_pos") % FOLDS).cast("int"))
            .drop("_pos", "_wanted"))


def grid_search(train: DataFrame, rows_per_task: int = 20_000, seed: int = 42):
    """Mean held-out accuracy of every grid point per task, and the best point per task.

    Settings are fitted to at most about ``rows_per_task`` rows of each task, and their accuracy
    is that on all held-out rows; the chosen ones are meant to be refit on all rows.
    """
    settings = [(t, d, lr, lam) for t in TASKS for d in GRID["max_depth"]
                for lr in GRID["learning_rate"] for lam in GRID["reg_lambda"]]
    names = ["max_depth", "learning_rate", "n_estimators", "reg_lambda"]
    rows = materialize(with_folds(train, rows_per_task, seed))
    scores = (boosting.cross_validate(rows, settings, GRID["n_estimators"], N_FEATURES, rows.where("sampled"))
              .groupBy("task", *names).agg(F.avg("accuracy").alias("accuracy")).collect())
    accuracy = {(r.task, *(r[n] for n in names)): round(r.accuracy, 12) for r in scores}
    table, best = [], {}
    for t in {r.task: 0 for r in sorted(scores)}:
        best[t] = max(grid_points(), key=lambda p: accuracy[t, *p.values()])  # the earliest of equals
        table += [(t, p["max_depth"], p["learning_rate"], p["n_estimators"], p["reg_lambda"],
                   accuracy[t, *p.values()], p == best[t]) for p in grid_points()]
    return table, best


GRID_SCHEMA = ("task string, max_depth int, learning_rate double, n_estimators int, reg_lambda double, "
               "mean_accuracy double, is_best boolean")


def grid_search_cv(spark, folder, out: str | None = None) -> DataFrame:
    """3-fold stratified cross-validated accuracy of the 54 grid points per task.

    The best points are refit on all training rows and their trees written below ``out``.
    """
    train = training_rows(split_table(spark, folder))
    table, best = grid_search(train)
    models, _ = fit_boosted(train, best)
    tree_table(spark, models).write.mode("overwrite").parquet(out or os.path.join(output_root(spark), "grid_search", "trees"))
    return spark.createDataFrame(table, GRID_SCHEMA)


def tree_table(spark: SparkSession, models: dict) -> DataFrame:
    """The nodes of all trees: children of ``node`` are 2 * node + 1 (values up to ``threshold``) and 2 * node + 2."""
    rows = [(task, r, k, i, MODEL_FEATURES[f] if f >= 0 else None, float(tree.threshold[i]), float(tree.value[i]),
             float(tree.cover[i]), float(tree.gain[i]))
            for task, model in models.items() for r, trees in enumerate(model.trees) for k, tree in enumerate(trees)
            for i, f in enumerate(tree.feature) if tree.cover[i]]
    return spark.createDataFrame(rows, "task string, round int, class int, node int, feature string, threshold double, "
                                       "value double, cover double, gain double")


# ---- Shapley values -----------------------------------------------------------------------------
SHAP_SCHEMA = ("recId bigint, laneId int, t0 double, position int, task string, class int, x array<double>, "
               "shap array<double>, base_value double, margin double")


def _shap_fn(models: dict):
    def run(batches):
        for pdf in batches:
            for task, g in pdf.groupby("task"):
                b = models.get(task)
                if b is None or g.empty:
                    continue
                X = np.stack(g["x"].to_numpy()).astype(float)
                for k, (phi, base, margin) in enumerate(shapley.ensemble_shap(b.trees, X, boosting.N_CLASSES)):
                    yield g.assign(**{"class": np.int32(k), "shap": list(phi), "base_value": base, "margin": margin})
    return run


def shap_arrays(split: DataFrame, models: dict) -> DataFrame:
    """One row per test row, task and class: feature values ``x`` and their Shapley values ``shap``."""
    # Rows that share a window are numbered by their values, so that all tasks number them alike.
    place = F.row_number().over(Window.partitionBy("recId", "laneId", "t0").orderBy(*MODEL_FEATURES, *LABELS))
    numbered = split.where(F.col("split") == "test").withColumn("position", place)
    test = task_rows(numbered, "test", also=("position",)).select("recId", "laneId", "t0", "position", "task", "x")
    return test.mapInPandas(_shap_fn(models), SHAP_SCHEMA)


def shap_rows(arrays: DataFrame) -> DataFrame:
    """The rows of ``shap_arrays`` with one row per feature."""
    names = F.array(*[F.lit(f) for f in MODEL_FEATURES])
    return (arrays.select("*", F.explode(F.arrays_zip(names.alias("feature"), F.col("x").alias("feature_value"),
                                                      F.col("shap").alias("value"))).alias("_f"))
            .select("recId", "laneId", "t0", "position", "task", "class", F.col("_f.feature").alias("feature"),
                    F.col("_f.feature_value").alias("feature_value"), F.col("_f.value").alias("shap"), "base_value", "margin"))


def refit_best(spark: SparkSession, folder: str):
    split = split_table(spark, folder)
    train = training_rows(split)
    _, best = grid_search(train)
    models, _ = fit_boosted(train, best)
    return split, models


def default_shap_arrays(spark: SparkSession, folder: str) -> DataFrame:
    split = split_table(spark, folder)
    models, _ = fit_boosted(training_rows(split))
    return shap_arrays(split, models)


def shap_values(spark, folder) -> DataFrame:
    """Exact Shapley values per test row, task, class and feature, of the default boosters."""
    return shap_rows(default_shap_arrays(spark, folder))


def shap_importance_of(shap: DataFrame, top: int = 12) -> DataFrame:
    per = shap.groupBy("task", "feature").agg(F.avg(F.abs("shap")).alias("mean_abs"))
    w = Window.partitionBy("task")
    ranked = (per.withColumn("rank", F.row_number().over(w.orderBy(F.desc("mean_abs"), "feature")))
              .withColumn("pct", 100.0 * F.col("mean_abs") / F.sum("mean_abs").over(w)))
    kept = ranked.where(F.col("rank") <= top)
    rest = (ranked.where(F.col("rank") > top).groupBy("task")
            .agg(F.sum("mean_abs").alias("mean_abs"), F.sum("pct").alias("pct"))
            .select("task", F.lit("Others").alias("feature"), F.lit(top + 1).alias("rank"), "mean_abs", "pct"))
    return kept.select("task", "feature", F.col("rank").cast("int"), "mean_abs", "pct").unionByName(
        rest.select("task", "feature", F.col("rank").cast("int"), "mean_abs", "pct"))


def shap_importance(spark, folder) -> DataFrame:
    """Mean absolute Shapley value and its percentage per task and feature."""
    return shap_importance_of(shap_values(spark, folder))


def _correlation(a: Column, b: Column) -> Column:
    """NULL where one side never changes (``corr`` would divide by zero)."""
    return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))


def shap_dependence_of(arrays: DataFrame) -> DataFrame:
    """Feature value against Shapley value per task, class and feature, with the other
    feature whose values correlate most (in absolute value) with this feature's Shapley
    values: the usual pick for colouring a dependence view."""
    others = arrays.select("task", "class", "shap", F.posexplode("x").alias("other", "value"))
    strength = others.groupBy("task", "class", "other").agg(
        F.array(*[F.coalesce(F.abs(_correlation(F.col("shap")[i], F.col("value"))), F.lit(-1.0)) for i in range(N_FEATURES)]).alias("c"))
    names = F.array(*[F.lit(f) for f in MODEL_FEATURES])
    best = (strength.select("task", "class", "other", F.posexplode("c").alias("i", "c")).where("i <> other")
            .groupBy("task", "class", "i").agg(F.max_by("other", F.struct("c", "other")).alias("other"))
            .select("task", "class", names[F.col("i")].alias("feature"), names[F.col("other")].alias("interaction_feature")))
    return (shap_rows(arrays).join(best, ["task", "class", "feature"], "left")
            .select("task", "class", "feature", "feature_value", "shap", "interaction_feature"))


def shap_dependence(spark, folder) -> DataFrame:
    """Dependence data per task, class and feature (see ``shap_dependence_of``)."""
    return shap_dependence_of(materialize(default_shap_arrays(spark, folder)))
