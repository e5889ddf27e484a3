"""Column expressions shared by the pipeline: finiteness, risk weights and classes.

Everything here returns a ``Column`` so that it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewatch.params import EPS

INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True when the value is present, not NaN and not infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def finite_or_null(c) -> Column:
    """NaN and +-inf become NULL; finite values pass unchanged."""
    c = col(c)
    return F.when(is_finite(c), c)


def not_nan_or_null(c) -> Column:
    """NaN becomes NULL (infinities are kept)."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def mask_is_one(c) -> Column:
    """A stored 0/1 mask counts as set when it truncates to 1; NULL counts as 0."""
    c = col(c)
    return F.coalesce(c.cast("double").cast("long") == 1, F.lit(False))


def flag(cond: Column) -> Column:
    """Boolean condition as an INT 0/1 column (NULL counts as 0)."""
    return F.when(cond, 1).otherwise(0).cast("int")


def safe_greatest(c, floor: float) -> Column:
    """``max(c, floor)`` that keeps NULL (``greatest`` would return ``floor``)."""
    c = col(c)
    return F.when(c.isNotNull(), F.greatest(c, F.lit(floor)))


def ttc_weight(c, thresholds=(4.0, 3.0, 2.0)) -> Column:
    """Ordinal TTC weight: above t1 is 0, (t2, t1] 1, (t3, t2] 2, (0, t3] 3, else NULL."""
    c = col(c)
    t1, t2, t3 = (float(t) for t in thresholds)
    ok = c.isNotNull() & ~F.isnan(c)
    return (F.when(~ok, F.lit(None))
            .when(c > t1, 0)
            .when(c > t2, 1)
            .when(c > t3, 2)
            .when(c > 0, 3)
            .cast("int"))


def drac_weight(c, thresholds=(3.4, 6.7, 8.45)) -> Column:
    """Ordinal DRAC weight: below d1 is 0 (values <= 0 included), [d1, d2) 1, [d2, d3) 2, else 3."""
    c = col(c)
    d1, d2, d3 = (float(t) for t in thresholds)
    ok = c.isNotNull() & ~F.isnan(c)
    return (F.when(~ok, F.lit(None))
            .when(c < d1, 0)
            .when(c < d2, 1)
            .when(c < d3, 2)
            .otherwise(3)
            .cast("int"))


def psd_weight(c, thresholds=(1.5, 1.2, 1.0)) -> Column:
    """Ordinal PSD weight: at least p1 is 0, [p2, p1) 1, [p3, p2) 2, below p3 3."""
    c = col(c)
    p1, p2, p3 = (float(t) for t in thresholds)
    ok = c.isNotNull() & ~F.isnan(c)
    return (F.when(~ok, F.lit(None))
            .when(c >= p1, 0)
            .when(c >= p2, 1)
            .when(c >= p3, 2)
            .otherwise(3)
            .cast("int"))


def weight_class(avg) -> Column:
    """Four-class label of an average weight; -1 when it is not finite."""
    a = col(avg)
    return (F.when(~is_finite(a), -1)
            .when(F.abs(a) < EPS, 0)
            .when(a <= 1, 1)
            .when(a <= 2, 2)
            .otherwise(3)
            .cast("int"))


def psd_class(c, thresholds=(1.5, 1.2, 1.0)) -> Column:
    """PSD weight of a window quantile, or -1 when the quantile is not finite."""
    c = col(c)
    return F.when(is_finite(c), psd_weight(c, thresholds)).otherwise(-1).cast("int")
