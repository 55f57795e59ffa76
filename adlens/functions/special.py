"""Special functions for Arrow-batched pandas UDFs: log-gamma, digamma, trigamma, erfc.

Spark has no built-in for these.  They run on NumPy arrays, one Arrow batch
at a time, and are only applied to small aggregated tables (one row per ad
or per distinct count pair), never to raw events.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

def lgamma(x):
    """log Gamma(x), elementwise."""
    return np.vectorize(math.lgamma, otypes=[float])(np.asarray(x, dtype=float))


def erfc(x):
    """Complementary error function, elementwise."""
    return np.vectorize(math.erfc, otypes=[float])(np.asarray(x, dtype=float))


def digamma(x):
    """psi(x) for x > 0: recurrence up to x >= 6, then the asymptotic series."""
    x = np.array(x, dtype=float, copy=True)
    out = np.zeros_like(x)
    small = x < 6
    while small.any():
        out[small] -= 1.0 / x[small]
        x[small] += 1.0
        small = x < 6
    f = 1.0 / (x * x)
    series = f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132))))
    return out + np.log(x) - 0.5 / x - series


def trigamma(x):
    """psi'(x) for x > 0: recurrence up to x >= 6, then the asymptotic series."""
    x = np.array(x, dtype=float, copy=True)
    out = np.zeros_like(x)
    small = x < 6
    while small.any():
        out[small] += 1.0 / (x[small] * x[small])
        x[small] += 1.0
        small = x < 6
    f = 1.0 / (x * x)
    series = (1 + f * (1 / 6 - f * (1 / 30 - f * (1 / 42 - f / 30)))) / x
    return out + series + 0.5 * f


@F.pandas_udf(T.DoubleType())
def two_sided_normal_p(z: pd.Series) -> pd.Series:
    """Two-sided standard-normal tail probability of |z|: erfc(|z| / sqrt 2)."""
    values = z.to_numpy(dtype=float, na_value=np.nan)
    out = np.full(values.shape, np.nan)
    ok = ~np.isnan(values)
    out[ok] = erfc(np.abs(values[ok]) / math.sqrt(2.0))
    return pd.Series(out)
