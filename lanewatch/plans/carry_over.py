"""Risk models outside of the windows they were fitted on: on other roads, on new recordings and on
later traffic; and whether new windows resemble the old ones at all."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.operators import dataset as ds
from lanewatch.operators import metrics as M
from lanewatch.operators import probit
from lanewatch.operators.quantiles import running_sums
from lanewatch.params import LABELS, MODEL_FEATURES, TASKS
from lanewatch.plans.jobs import job_folder
from lanewatch.plans.trajectory import TrajectoryPlan
from lanewatch.plans.window_queries import windows_table
from lanewatch.session import materialize
from lanewatch.sources.tables import TrajectoryTables

BASELINE = "none"


def task_windows(windows: DataFrame, *keep: str) -> DataFrame:
    """One row per window and task: ``x`` (the features) and ``y`` (the task's class)."""
    x = F.array(*MODEL_FEATURES).alias("x")
    return reduce(DataFrame.unionByName, [windows.select(*keep, F.lit(task).alias("task"), x, F.col(label).cast("int").alias("y"))
                                          for task, label in zip(TASKS, LABELS)])


def learning_windows(spark: SparkSession, folder: str) -> DataFrame:
    """All model-ready windows in long form, with their location as ``part``; written once."""
    ready = ds.model_ready(ds.clean_windows(windows_table(spark, folder), also=("locationId",)).rows)
    return materialize(task_windows(ready.withColumn("part", F.col("locationId").cast("string")), "part"))


def location_holdout(spark, folder) -> DataFrame:
    """How well the probit models do on a road they have not seen.

    Per location and task, the model of all other locations is evaluated on this one's windows. Rows
    with ``held_out`` 'none' are the baseline: fitted and evaluated on all windows. A model without a
    single finite optimum has no row.
    """
    rows = learning_windows(spark, folder)
    models = materialize(probit.model_table(spark, probit.fit_leaving_out(rows, MODEL_FEATURES))
                         .withColumn("held_out", F.coalesce("held_out", F.lit(BASELINE))))
    seen = rows.withColumn("held_out", F.explode(F.array("part", F.lit(BASELINE)))).drop("part")
    scored = materialize(M.scored(probit.apply_models(seen, models, ["held_out", "task"]).select("held_out", "task", "y", "proba")))
    metrics, _ = M.evaluate(scored, ("held_out", "task"))
    return metrics.join(models.select("held_out", "task", "n_train"), ["held_out", "task"]).select(
        "held_out", "task", "n_train", *metrics.columns[2:])


def score_recordings(spark, folder, out: str | None = None) -> DataFrame:
    """Risk classes of newly recorded lane windows, predicted by models of the exported windows.

    Stores the models, the scored windows, and how the predictions compare with the classes that the
    recordings themselves show. The models are read back from where they are stored, so another run
    can score further recordings without fitting again.
    """
    path = job_folder(spark, "score_recordings", out)
    fits = probit.fit_ordered_probit(learning_windows(spark, folder), MODEL_FEATURES)
    probit.coefficient_table(spark, fits).write.mode("overwrite").parquet(os.path.join(path, "coefficients"))
    stored = os.path.join(path, "models")
    probit.model_table(spark, {(task, None): fit for task, fit in fits.items()}).write.mode("overwrite").parquet(stored)
    plan = TrajectoryPlan(TrajectoryTables.load(spark, folder))
    return score_windows(spark, plan.lane_windows, stored, path)


def score_windows(spark: SparkSession, windows: DataFrame, stored: str, path: str) -> DataFrame:
    """Score the ``windows`` that have all features with the models in ``stored``; writes below ``path``."""
    complete = windows.dropna(subset=list(MODEL_FEATURES)).withColumn("recordingId", F.col("recId"))
    rows = task_windows(complete, "recordingId", "laneId", "t0")
    scored = M.predicted_class(probit.apply_models(rows, spark.read.parquet(stored), ["task"]))
    (scored.select("recordingId", "laneId", "t0", "task", "y", "eta", "pred", "proba")
     .write.mode("overwrite").parquet(os.path.join(path, "scored")))
    written = spark.read.parquet(os.path.join(path, "scored"))
    metrics, _ = M.evaluate(M.scored(written), ("task",))
    metrics.write.mode("overwrite").parquet(os.path.join(path, "evaluation"))
    return written


def feature_drift(spark, folder) -> DataFrame:
    """How far the features of newly recorded windows lie from those the models are trained on.

    ``ks`` is the largest difference between the two distribution functions, ``outside_share`` the share of
    new values beyond all old ones.
    """
    old = ds.model_ready(ds.clean_windows(windows_table(spark, folder)).rows).select(*MODEL_FEATURES)
    new = TrajectoryPlan(TrajectoryTables.load(spark, folder)).lane_windows.dropna(subset=list(MODEL_FEATURES)).select(*MODEL_FEATURES)
    long = materialize(old.withColumn("is_new", F.lit(0)).unionByName(new.withColumn("is_new", F.lit(1)))
                       .unpivot("is_new", list(MODEL_FEATURES), "feature", "v"))
    values = long.groupBy("feature", (F.round("v", 9) + 0.0).alias("value")).agg(F.count_if(F.col("is_new") == 0).alias("old"), F.sum("is_new").alias("new"))
    upto = running_sums(values, ["feature"], "value", ["old", "new"])
    side = lambda fn, k: fn(F.when(F.col("is_new") == k, F.col("v")))
    means = long.groupBy("feature").agg(side(F.count, 0).alias("n_old"), side(F.count, 1).alias("n_new"), side(F.avg, 0).alias("mean_old"),
                                        side(F.avg, 1).alias("mean_new"))
    known = values.where("old > 0").groupBy("feature").agg(F.min("value").alias("least"), F.max("value").alias("most"))
    share = lambda c: F.try_divide(F.col(f"{c}_upto"), F.col(f"n_{c}"))
    outside = F.sum(F.when((F.col("value") < F.col("least")) | (F.col("value") > F.col("most")), F.col("new")).otherwise(0))
    apart = (upto.join(means, "feature").join(known, "feature").groupBy("feature")
             .agg(F.max(F.abs(share("old") - share("new"))).alias("ks"), F.try_divide(outside, F.max("n_new")).alias("outside_share")))
    every = spark.createDataFrame([(f,) for f in MODEL_FEATURES], "feature string")
    return every.join(means, "feature", "left").join(apart, "feature", "left").fillna(0, ["n_old", "n_new"]).select(
        "feature", "n_old", "n_new", "mean_old", "mean_new", "ks", "outside_share")


def forecast_risk(spark, folder, out: str | None = None) -> DataFrame:
    """How well the next window's risk is told from the current one: by a probit model, and by 'persistence'.

    Models learn from the first four fifths of each recording and are tested on the rest. Stores the
    coefficients and the class probabilities of all tested pairs of windows.
    """
    path = job_folder(spark, "forecast_risk", out)
    ready = ds.model_ready(ds.clean_windows(windows_table(spark, folder).distinct(), also=("t1", "params_json")).rows)
    cut = ready.groupBy("recId").agg((0.8 * F.max("t1") - 1e-6).alias("cut"))
    place = ["recId", "laneId", "params_json"]
    later = ready.select(*place, F.col("t0").alias("t1"), *[F.col(c).alias(f"next_{c}") for c in LABELS])
    x = F.array(*[F.col(c).cast("double") for c in (*MODEL_FEATURES, *LABELS)]).alias("x")
    pairs = ready.join(later, [*place, "t1"]).join(cut, "recId")
    tested = (F.col("t1") >= F.col("cut")).alias("tested")
    rows = materialize(reduce(DataFrame.unionByName, [pairs.select(
        "recId", "laneId", "t0", F.lit(task).alias("task"), x, F.col(f"next_{c}").alias("y"), F.col(c).alias("now"), tested) for task, c in zip(TASKS, LABELS)]))
    fits = probit.fit_ordered_probit(rows.where("NOT tested"), (*MODEL_FEATURES, *[f"{c}_now" for c in LABELS]))
    probit.coefficient_table(spark, fits).write.mode("overwrite").parquet(os.path.join(path, "coefficients"))
    models = probit.model_table(spark, {(task, None): fit for task, fit in fits.items()})
    test = rows.where("tested")
    (M.predicted_class(probit.apply_models(test, models, ["task"])).select("recId", "laneId", "t0", "task", "y", "pred", "proba")
     .write.mode("overwrite").parquet(os.path.join(path, "probabilities")))
    known = spark.read.parquet(os.path.join(path, "probabilities")).select(F.lit("model").alias("predictor"), "task", "y", "pred")
    scored = materialize(known.unionByName(test.select(F.lit("persistence").alias("predictor"), "task", "y", F.col("now").alias("pred"))))
    group = ("task", "predictor")
    counts = M.confusion_matrix(scored, group)
    n_train = rows.groupBy("task").agg(F.count_if(~F.col("tested")).alias("n_train"))
    return (M.accuracy(scored, group).join(M.macro_f1(counts, group), list(group)).join(M.quadratic_kappa(counts, group), list(group), "left")
            .join(M.ordinal_mae(scored, group), list(group)).join(n_train, "task")
            .select("task", "predictor", "n_train", "n", "accuracy", "macro_f1", "qwk", "ordmae"))
