"""Evaluation of class probabilities: predicted class, confusion counts and the eight
task metrics, for any grouping (``model, task`` for stored predictions, ``task`` for a
freshly fitted model).

Input rows carry ``y`` (true class) and ``proba`` (array of four probabilities).
Everything is a grouped aggregate over rows; AUROC uses running sums over ranges of scores,
never a sort of a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.operators.quantiles import running_sums

N_CLASSES = 4
ECE_BINS = 15
LOG_CLIP = 1e-12


def predicted_class(df: DataFrame) -> DataFrame:
    """Adds ``pred`` (first position of the highest probability) and ``confidence``."""
    p = F.col("proba")
    top = F.array_max(p)
    return (df.withColumn("confidence", top)
            .withColumn("pred", (F.array_position(p, top) - 1).cast("int")))


def scored(df: DataFrame) -> DataFrame:
    """Rows the metrics use: y in 0 to 3 and a proba of four non-null values."""
    p = F.col("proba")
    ok = (F.col("y").isin(0, 1, 2, 3) & p.isNotNull() & (F.size(p) == N_CLASSES)
          & F.forall(p, lambda v: v.isNotNull()))
    return predicted_class(df.where(ok))


def confusion_matrix(sc: DataFrame, group=("model", "task")) -> DataFrame:
    """All 16 (y, pred) cells per group, zeros included."""
    g = list(group)
    counts = sc.groupBy(*g, "y", "pred").agg(F.count(F.lit(1)).alias("n"))
    cells = sc.sparkSession.range(N_CLASSES * N_CLASSES).select(
        (F.col("id") / N_CLASSES).cast("int").alias("y"), (F.col("id") % N_CLASSES).cast("int").alias("pred"))
    groups = sc.select(*g).distinct()
    return (groups.crossJoin(F.broadcast(cells))
            .join(counts, [*g, "y", "pred"], "left")
            .select(*g, "y", "pred", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def accuracy(sc: DataFrame, group=("model", "task")) -> DataFrame:
    return sc.groupBy(*group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg((F.col("pred") == F.col("y")).cast("double")).alias("accuracy"))


def ordinal_mae(sc: DataFrame, group=("model", "task")) -> DataFrame:
    return sc.groupBy(*group).agg(F.avg(F.abs(F.col("y") - F.col("pred")).cast("double")).alias("ordmae"))


def log_loss(sc: DataFrame, group=("model", "task")) -> DataFrame:
    p = F.element_at(F.col("proba"), F.col("y") + 1)
    clipped = F.least(F.greatest(p, F.lit(LOG_CLIP)), F.lit(1.0))
    return sc.groupBy(*group).agg(F.avg(-F.log(clipped)).alias("nll"))


def brier_score(sc: DataFrame, group=("model", "task")) -> DataFrame:
    sq = F.aggregate(
        F.transform(F.col("proba"), lambda v, i: (v - F.when(i == F.col("y"), 1.0).otherwise(0.0)) ** 2),
        F.lit(0.0), lambda acc, v: acc + v)
    return sc.groupBy(*group).agg(F.avg(sq).alias("brier"))


def _cells(cm: DataFrame, group) -> DataFrame:
    """Per group and class: tp, row total (true) and column total (predicted)."""
    g = list(group)
    row = cm.groupBy(*g, F.col("y").alias("k")).agg(F.sum("n").alias("row"))
    col = cm.groupBy(*g, F.col("pred").alias("k")).agg(F.sum("n").alias("col"))
    tp = cm.where(F.col("y") == F.col("pred")).select(*g, F.col("y").alias("k"), F.col("n").alias("tp"))
    return tp.join(row, [*g, "k"]).join(col, [*g, "k"])


def macro_f1(cm: DataFrame, group=("model", "task")) -> DataFrame:
    """Mean F1 over classes that occur as truth or prediction (0 for 0/0)."""
    c = _cells(cm, group).where((F.col("row") + F.col("col")) > 0)
    denom = F.col("row") + F.col("col")
    f1 = F.when(denom > 0, 2.0 * F.col("tp") / denom).otherwise(0.0)
    return c.groupBy(*group).agg(F.avg(f1).alias("macro_f1"))


def quadratic_kappa(cm: DataFrame, group=("model", "task")) -> DataFrame:
    """Quadratic-weighted kappa with weights on ranks among the classes that occur."""
    g = list(group)
    cells = _cells(cm, group).where((F.col("row") + F.col("col")) > 0)
    ranks = cells.withColumn("r", F.dense_rank().over(Window.partitionBy(*g).orderBy("k")) - 1)
    ri = ranks.select(*g, F.col("k").alias("y"), F.col("r").alias("ri"), F.col("row"))
    rj = ranks.select(*g, F.col("k").alias("pred"), F.col("r").alias("rj"), F.col("col"))
    tot = cm.groupBy(*g).agg(F.sum("n").alias("total"))
    pairs = (ri.join(rj, g).join(cm, [*g, "y", "pred"], "left").join(tot, g)
             .withColumn("w", (F.col("ri") - F.col("rj")) ** 2))
    s = pairs.groupBy(*g).agg(
        F.sum(F.col("w") * F.coalesce(F.col("n"), F.lit(0))).alias("wo"),
        F.sum(F.col("w") * F.col("row") * F.col("col") / F.col("total")).alias("we"))
    return s.select(*g, F.when(F.col("we") != 0, 1.0 - F.col("wo") / F.col("we")).alias("qwk"))


def macro_auroc(sc: DataFrame, group=("model", "task")) -> DataFrame:
    """One-vs-rest AUROC per class, averaged; NULL when a class has no or all rows.

    AUC_k counts, for every score value, positives times negatives with a lower score
    plus half the negatives with the same score. Rows are first reduced to counts per
    (group, class, score).
    """
    gk = [*group, "k"]
    counts = (sc.select(*group, "y", F.posexplode("proba").alias("k", "score")).groupBy(*gk, "score")
              .agg(F.count_if(F.col("y") == F.col("k")).alias("pos"), F.count_if(F.col("y") != F.col("k")).alias("neg")))
    auc = F.when((F.sum("pos") > 0) & (F.sum("neg") > 0),
                 F.sum(F.col("pos") * (F.col("neg_upto") - 0.5 * F.col("neg"))) / F.sum("pos") / F.sum("neg"))
    per_class = running_sums(counts, gk, "score", ["neg"]).groupBy(*gk).agg(auc.alias("auc"))
    return per_class.groupBy(*group).agg(
        F.when((F.count(F.lit(1)) == N_CLASSES) & (F.count("auc") == N_CLASSES), F.avg("auc")).alias("auroc"))


def calibration_error(sc: DataFrame, group=("model", "task"), n_bins: int = ECE_BINS) -> DataFrame:
    """Expected calibration error over ``n_bins`` half-open confidence bins.

    Bin edges are ``i * (1 / n_bins)`` as doubles; a confidence of exactly 1.0 falls in
    no bin but still counts in the denominator.
    """
    step = 1.0 / n_bins
    conf = F.col("confidence")
    b0 = F.floor(conf * n_bins).cast("int")
    b = (F.when(conf < b0 * step, b0 - 1).when(conf >= (b0 + 1) * step, b0 + 1).otherwise(b0))
    binned = sc.withColumn("_bin", b)
    tot = sc.groupBy(*group).agg(F.count(F.lit(1)).alias("_total"))
    per_bin = (binned.where((F.col("_bin") >= 0) & (F.col("_bin") < n_bins))
               .groupBy(*group, "_bin").agg(F.count(F.lit(1)).alias("_n"),
                                            F.avg((F.col("pred") == F.col("y")).cast("double")).alias("_acc"),
                                            F.avg("confidence").alias("_conf")))
    e = per_bin.join(tot, list(group)).groupBy(*group).agg(
        F.sum(F.col("_n") / F.col("_total") * F.abs(F.col("_acc") - F.col("_conf"))).alias("ece"))
    return tot.join(e, list(group), "left").select(*group, F.coalesce(F.col("ece"), F.lit(0.0)).alias("ece"))


def evaluate(sc: DataFrame, group=("model", "task")) -> tuple[DataFrame, DataFrame]:
    """All eight metrics per group (one table) and the confusion matrix (second table)."""
    g = list(group)
    cm = confusion_matrix(sc, group)
    out = (accuracy(sc, group)
           .join(macro_f1(cm, group), g, "left")
           .join(quadratic_kappa(cm, group), g, "left")
           .join(ordinal_mae(sc, group), g, "left")
           .join(log_loss(sc, group), g, "left")
           .join(brier_score(sc, group), g, "left")
           .join(macro_auroc(sc, group), g, "left")
           .join(calibration_error(sc, group), g, "left"))
    return out.select(*g, "n", "accuracy", "macro_f1", "qwk", "ordmae", "nll", "brier", "auroc", "ece"), cm
