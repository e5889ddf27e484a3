"""Standard normal distribution for model code: numpy helpers and a vectorised column UDF.

Spark SQL has no normal distribution function, so the CDF runs as an Arrow-batched
pandas UDF; the numpy helpers serve per-partition model code.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

SQRT2 = math.sqrt(2.0)
INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)

_erfc = np.frompyfunc(math.erfc, 1, 1)


def cdf(z) -> np.ndarray:
    """Phi(z), accurate in both tails (via erfc); +-inf give 1 and 0."""
    z = np.asarray(z, dtype=float)
    return (0.5 * _erfc(-z / SQRT2)).astype(float)


def pdf(z) -> np.ndarray:
    """phi(z); +-inf give 0."""
    z = np.asarray(z, dtype=float)
    with np.errstate(over="ignore", invalid="ignore"):
        out = INV_SQRT_2PI * np.exp(-0.5 * z * z)
    return np.where(np.isfinite(z), out, 0.0)


def two_sided_p(z) -> np.ndarray:
    """Two-sided normal p-value of a z statistic."""
    z = np.abs(np.asarray(z, dtype=float))
    return _erfc(z / SQRT2).astype(float)


def quantile(p: float) -> float:
    """Phi^-1(p) for one probability, by bisection on the CDF (driver-side, scalars only)."""
    if p <= 0.0:
        return -math.inf
    if p >= 1.0:
        return math.inf
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if 0.5 * math.erfc(-mid / SQRT2) < p:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


@pandas_udf(DoubleType())
def norm_cdf(z: pd.Series) -> pd.Series:
    """Column function: Phi of a double column (NULL stays NULL)."""
    v = z.to_numpy(dtype=float, na_value=np.nan)
    out = cdf(np.nan_to_num(v, nan=0.0))
    out[np.isnan(v)] = np.nan
    return pd.Series(out).where(~np.isnan(v), None)
