"""Signal recurrences against independent NumPy formulations."""

import numpy as np
import pytest

from foldwise.operators import filters
from foldwise.plans import signal


def test_kalman_equals_least_squares_posterior():
    rng = np.random.default_rng(3)
    y = np.cumsum(rng.normal(size=60)) * 0.1 + rng.normal(size=60) * 0.05
    q, r = 0.1, 0.0015
    n = len(y)
    # posterior mean of x given y: minimize sum (y - x)^2 / r + sum (x_t - x_{t-1})^2 / q
    d = np.diff(np.eye(n), axis=0)
    a = np.eye(n) / r + d.T @ d / q
    expect = np.linalg.solve(a, y / r)
    assert np.allclose(filters.kalman_random_walk(y, q, r), expect, atol=1e-9)


@pytest.mark.parametrize("wn", signal.LOWPASS_CUTOFFS)
def test_lowpass_difference_equation(wn):
    b, a = filters.butter_lowpass_1(wn)
    x = np.sin(np.arange(200) / 7.0) + 3.0
    got = filters.iir_filter(b, a, x)
    y = np.empty_like(x)
    prev_x, prev_y = x[0], x[0]
    for i, xi in enumerate(x):
        y[i] = b[0] * xi + b[1] * prev_x - a[1] * prev_y
        prev_x, prev_y = xi, y[i]
    assert np.allclose(got, y)
    assert np.allclose(filters.iir_filter(b, a, np.full(50, 2.5)), 2.5)


def test_notch_passes_constant_and_removes_hum():
    b, a = filters.notch(50.0, 100.0, 10000.0)
    assert np.allclose(filters.iir_filter(b, a, np.full(100, 4.0)), 4.0)
    t = np.arange(100000) / 10000.0
    hum = np.sin(2 * np.pi * 50 * t)
    out = filters.zero_phase(b, a, 1.0 + hum)
    assert np.abs(out[40000:60000] - 1.0).max() < 0.05


def test_signal_jobs_keep_every_row(spark, sf):
    n = signal.recordings(spark, sf).count()
    for job in (signal.signal_kalman_smooth, signal.signal_lowpass, signal.signal_notch_filter,
                signal.signal_group_kfold):
        assert job(spark, sf).count() == n


def test_group_folds_hold_whole_blocks(spark, sf):
    f = signal.signal_group_kfold(spark, sf).toPandas()
    assert (f.groupby(["series_id", "block"])["fold"].nunique() == 1).all()
    sizes = f.groupby("fold").size()
    assert sizes.max() - sizes.min() <= 4000
