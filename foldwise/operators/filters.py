"""Recursive filters over ordered series: Kalman smoothing and IIR filters.

A recurrence cannot be written as a window expression, so these run per series in
an Arrow-batched pandas function (``groupBy(keys).applyInPandas``): Spark shuffles
rows by series and sorts them, and each task filters whole series in NumPy.  A
series must fit in one task's memory; recordings here have a fixed time range, so
more data means more series, not longer ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def kalman_random_walk(y: np.ndarray, q: float, r: float) -> np.ndarray:
    """Fixed-interval (Rauch-Tung-Striebel) smoothed state of a random walk observed
    with noise; the forward filter starts at the first value with variance ``r``."""
    n = len(y)
    x = np.empty(n)
    p = np.empty(n)
    x[0], p[0] = y[0], r
    for t in range(1, n):
        pp = p[t - 1] + q
        k = pp / (pp + r)
        x[t] = x[t - 1] + k * (y[t] - x[t - 1])
        p[t] = (1 - k) * pp
    s = x.copy()
    for t in range(n - 2, -1, -1):
        c = p[t] / (p[t] + q)
        s[t] = x[t] + c * (s[t + 1] - x[t])
    return s


def butter_lowpass_1(wn: float) -> tuple[list[float], list[float]]:
    """First-order Butterworth low-pass by the bilinear transform; ``wn`` is the
    cutoff as a fraction of the Nyquist rate."""
    k = math.tan(math.pi * wn / 2.0)
    b0 = k / (1.0 + k)
    return [b0, b0], [1.0, (k - 1.0) / (k + 1.0)]


def notch(f0: float, q: float, fs: float) -> tuple[list[float], list[float]]:
    """Second-order IIR notch at ``f0`` Hz with quality ``q`` for sampling rate ``fs``."""
    w0 = f0 / (fs / 2.0)
    bw = w0 / q
    beta = math.tan(bw * math.pi / 2.0)
    gain = 1.0 / (1.0 + beta)
    c = math.cos(w0 * math.pi)
    return [gain, -2.0 * gain * c, gain], [1.0, -2.0 * gain * c, 2.0 * gain - 1.0]


def _steady_state(b, a):
    """Initial conditions (transposed direct form II) for a unit step."""
    n = max(len(a), len(b))
    b = np.r_[b, np.zeros(n - len(b))]
    a = np.r_[a, np.zeros(n - len(a))]
    if n == 1:
        return np.zeros(0)
    m = np.eye(n - 1) - np.c_[-a[1:], np.r_[np.eye(n - 2), np.zeros((1, n - 2))]] if n > 2 \
        else np.array([[1.0 + a[1]]])
    rhs = b[1:] - a[1:] * b[0]
    return np.linalg.solve(m, rhs)


def iir_filter(b, a, x: np.ndarray, steady: bool = True) -> np.ndarray:
    """Run a small IIR filter forward (transposed direct form II), optionally from the
    steady state of a constant input equal to the first sample."""
    n = max(len(a), len(b))
    b = np.r_[b, np.zeros(n - len(b))] / a[0]
    a = np.r_[a, np.zeros(n - len(a))] / a[0]
    z = _steady_state(b, a) * x[0] if steady and len(x) else np.zeros(n - 1)
    y = np.empty(len(x))
    for i, xi in enumerate(x):
        yi = b[0] * xi + (z[0] if n > 1 else 0.0)
        for j in range(n - 2):
            z[j] = b[j + 1] * xi + z[j + 1] - a[j + 1] * yi
        if n > 1:
            z[n - 2] = b[n - 1] * xi - a[n - 1] * yi
        y[i] = yi
    return y


def zero_phase(b, a, x: np.ndarray) -> np.ndarray:
    """Forward then backward pass, each from its own steady state (no padding)."""
    fwd = iir_filter(b, a, x)
    return iir_filter(b, a, fwd[::-1])[::-1]


def apply_per_series(df: DataFrame, keys: Sequence[str], order: str, value: str,
                     outputs: dict, schema: str) -> DataFrame:
    """Group by ``keys``, sort each series by ``order`` and add one column per entry of
    ``outputs`` (name -> function of the value array)."""
    keys = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        x = pdf[value].to_numpy(dtype=float)
        out = pdf[[*keys, order]].copy()
        for name, fn in outputs.items():
            out[name] = fn(x)
        return out

    return df.select(*keys, order, value).groupBy(*keys).applyInPandas(run, schema)
