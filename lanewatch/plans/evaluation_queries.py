"""Evaluation queries over stored class probabilities (the ``predictions`` table).

Each query takes a session and the folder holding the tables. The SQL constants state
the same results in plain SQL over the same tables (used by the tests as a second,
independent computation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanewatch.operators import metrics as M
from lanewatch.sources.tables import read_table

GROUP = ("model", "task")


def scored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return M.scored(read_table(spark, folder, "predictions"))


def predicted_class(spark, folder) -> DataFrame:
    """Predicted class and confidence of every stored prediction row."""
    p = M.predicted_class(read_table(spark, folder, "predictions"))
    return p.select("row_id", "model", "task", "y", "pred", "confidence")


def confusion_matrix(spark, folder) -> DataFrame:
    """Four-by-four confusion counts per model and task."""
    return M.confusion_matrix(scored_predictions(spark, folder), GROUP)


def accuracy(spark, folder) -> DataFrame:
    """Share of correct predictions per model and task."""
    return M.accuracy(scored_predictions(spark, folder), GROUP)


def macro_f1(spark, folder) -> DataFrame:
    """Unweighted mean F1 over occurring classes per model and task."""
    return M.macro_f1(M.confusion_matrix(scored_predictions(spark, folder), GROUP), GROUP)


def quadratic_kappa(spark, folder) -> DataFrame:
    """Quadratic-weighted kappa per model and task."""
    return M.quadratic_kappa(M.confusion_matrix(scored_predictions(spark, folder), GROUP), GROUP)


def ordinal_mae(spark, folder) -> DataFrame:
    """Mean absolute class distance per model and task."""
    return M.ordinal_mae(scored_predictions(spark, folder), GROUP)


def log_loss(spark, folder) -> DataFrame:
    """Mean negative log probability of the true class per model and task."""
    return M.log_loss(scored_predictions(spark, folder), GROUP)


def brier_score(spark, folder) -> DataFrame:
    """Multiclass Brier score per model and task."""
    return M.brier_score(scored_predictions(spark, folder), GROUP)


def macro_auroc(spark, folder) -> DataFrame:
    """One-vs-rest macro AUROC per model and task."""
    return M.macro_auroc(scored_predictions(spark, folder), GROUP)


def calibration_error(spark, folder) -> DataFrame:
    """Expected calibration error over 15 bins per model and task."""
    return M.calibration_error(scored_predictions(spark, folder), GROUP)


def evaluate_tasks(spark, folder) -> DataFrame:
    """All metrics per model and task in one table."""
    return M.evaluate(scored_predictions(spark, folder), GROUP)[0]


# ---- the same results in SQL ----------------------------------------------------------------
SCORED_ROWS_SQL = """
scored AS (
  SELECT row_id, model, task, y, proba,
         list_position(proba, list_max(proba)) - 1 AS pred,
         list_max(proba) AS confidence
  FROM predictions
  WHERE y BETWEEN 0 AND 3 AND proba IS NOT NULL AND len(proba) = 4
        AND list_count(proba) = 4
)"""

CONFUSION_SQL = """
cm AS (
  SELECT g.model, g.task, yy.k AS y, pp.k AS pred,
         (SELECT count(*) FROM scored s WHERE s.model = g.model AND s.task = g.task
            AND s.y = yy.k AND s.pred = pp.k) AS n
  FROM (SELECT DISTINCT model, task FROM scored) g,
       (SELECT range::INT AS k FROM range(4)) yy,
       (SELECT range::INT AS k FROM range(4)) pp
)"""

CLASS_CELLS_SQL = """
cells AS (
  SELECT model, task, k,
         sum(CASE WHEN y = k AND pred = k THEN n ELSE 0 END) AS tp,
         sum(CASE WHEN y = k THEN n ELSE 0 END) AS rowsum,
         sum(CASE WHEN pred = k THEN n ELSE 0 END) AS colsum
  FROM cm, (SELECT range::INT AS k FROM range(4))
  GROUP BY model, task, k
)"""

PREDICTED_CLASS_SQL = """
SELECT row_id, model, task, y,
       list_position(proba, list_max(proba)) - 1 AS pred,
       list_max(proba) AS confidence
FROM predictions
"""

CONFUSION_MATRIX_SQL = f"WITH {SCORED_ROWS_SQL}, {CONFUSION_SQL} SELECT * FROM cm"

ACCURACY_SQL = f"""WITH {SCORED_ROWS_SQL}
SELECT model, task, count(*) AS n, avg(CASE WHEN pred = y THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM scored GROUP BY model, task"""

ORDINAL_MAE_SQL = f"""WITH {SCORED_ROWS_SQL}
SELECT model, task, avg(abs(y - pred))::DOUBLE AS ordmae FROM scored GROUP BY model, task"""

LOG_LOSS_SQL = f"""WITH {SCORED_ROWS_SQL}
SELECT model, task, avg(-ln(least(greatest(proba[y + 1], 1e-12), 1.0))) AS nll
FROM scored GROUP BY model, task"""

BRIER_SCORE_SQL = f"""WITH {SCORED_ROWS_SQL}
SELECT model, task,
       avg(power(proba[1] - CASE WHEN y = 0 THEN 1 ELSE 0 END, 2)
         + power(proba[2] - CASE WHEN y = 1 THEN 1 ELSE 0 END, 2)
         + power(proba[3] - CASE WHEN y = 2 THEN 1 ELSE 0 END, 2)
         + power(proba[4] - CASE WHEN y = 3 THEN 1 ELSE 0 END, 2)) AS brier
FROM scored GROUP BY model, task"""

MACRO_F1_SQL = f"""WITH {SCORED_ROWS_SQL}, {CONFUSION_SQL}, {CLASS_CELLS_SQL}
SELECT model, task, avg(2.0 * tp / (rowsum + colsum))::DOUBLE AS macro_f1
FROM cells WHERE rowsum + colsum > 0 GROUP BY model, task"""

QUADRATIC_KAPPA_SQL = f"""WITH {SCORED_ROWS_SQL}, {CONFUSION_SQL}, {CLASS_CELLS_SQL},
present AS (
  SELECT model, task, k, rowsum, colsum,
         dense_rank() OVER (PARTITION BY model, task ORDER BY k) - 1 AS r
  FROM cells WHERE rowsum + colsum > 0
),
tot AS (SELECT model, task, sum(n) AS total FROM cm GROUP BY model, task),
sums AS (
  SELECT a.model, a.task,
         sum(power(a.r - b.r, 2) * cm.n) AS wo,
         sum(power(a.r - b.r, 2) * a.rowsum * b.colsum / tot.total) AS we
  FROM present a
  JOIN present b ON a.model = b.model AND a.task = b.task
  JOIN cm ON cm.model = a.model AND cm.task = a.task AND cm.y = a.k AND cm.pred = b.k
  JOIN tot ON tot.model = a.model AND tot.task = a.task
  GROUP BY a.model, a.task
)
SELECT model, task, CASE WHEN we <> 0 THEN 1 - wo / we END AS qwk FROM sums"""

MACRO_AUROC_SQL = f"""WITH {SCORED_ROWS_SQL},
cls AS (SELECT range::INT AS k FROM range(4)),
pairs AS (
  SELECT p.model, p.task, cls.k,
         sum(CASE WHEN p.proba[cls.k + 1] > q.proba[cls.k + 1] THEN 1.0
                  WHEN p.proba[cls.k + 1] = q.proba[cls.k + 1] THEN 0.5 ELSE 0 END) AS u,
         count(*) AS npairs
  FROM scored p JOIN scored q ON p.model = q.model AND p.task = q.task, cls
  WHERE p.y = cls.k AND q.y <> cls.k
  GROUP BY p.model, p.task, cls.k
),
g AS (SELECT DISTINCT model, task FROM scored)
SELECT g.model, g.task,
       CASE WHEN (SELECT count(*) FROM pairs WHERE pairs.model = g.model AND pairs.task = g.task) = 4
            THEN (SELECT avg(u / npairs) FROM pairs WHERE pairs.model = g.model AND pairs.task = g.task) END AS auroc
FROM g"""

CALIBRATION_ERROR_SQL = f"""WITH {SCORED_ROWS_SQL},
edges AS (SELECT range AS b, range * (1::DOUBLE / 15) AS lo, (range + 1) * (1::DOUBLE / 15) AS hi FROM range(15)),
tot AS (SELECT model, task, count(*) AS total FROM scored GROUP BY model, task),
bins AS (
  SELECT s.model, s.task, e.b, count(*) AS n,
         avg(CASE WHEN s.pred = s.y THEN 1.0 ELSE 0.0 END) AS acc, avg(s.confidence) AS conf
  FROM scored s JOIN edges e ON s.confidence >= e.lo AND s.confidence < CASE WHEN e.b = 14 THEN 1.0 ELSE e.hi END
  GROUP BY s.model, s.task, e.b
)
SELECT tot.model, tot.task, coalesce(sum(bins.n / tot.total * abs(bins.acc - bins.conf)), 0)::DOUBLE AS ece
FROM tot LEFT JOIN bins ON bins.model = tot.model AND bins.task = tot.task
GROUP BY tot.model, tot.task"""
