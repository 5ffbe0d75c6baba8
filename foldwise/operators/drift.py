"""Slow additive drift of a signal: found by matching histograms, removed as a fitted curve."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_shifts(windows: np.ndarray, clean: np.ndarray, step: int = 10) -> np.ndarray:
    """Shift of each window's histogram against the clean one, in bins.

    The path of shifts starts within ``step`` bins of 0, moves at most ``step`` bins from window
    to window, and has the largest total overlap with the clean histogram.
    """
    bins = len(clean)
    overlap = np.array([np.correlate(w, clean, "full") for w in windows])  # place bins - 1 is no shift
    reach = lambda before: np.max([np.pad(before, step, constant_values=-np.inf)[i : i + len(before)] for i in range(2 * step + 1)], axis=0)
    start = np.full(overlap.shape[1], -np.inf)
    start[bins - 1] = 0.0
    totals = []
    for row in overlap:
        start = reach(start) + row
        totals.append(start)
    path = [int(np.argmax(totals[-1]))]
    for total in reversed(totals[:-1]):
        low = max(path[-1] - step, 0)
        path.append(low + int(np.argmax(total[low : path[-1] + step + 1])))
    return np.array(path[::-1]) - (bins - 1)


def remove_drift(df: DataFrame, keys: Sequence[str], order: str, col: str, clean: DataFrame, out: str = "corrected",
                 window: int = 1000, width: float = 0.05, step: int = 10, degree: int = 4) -> DataFrame:
    """Subtract each series' slow drift; adds ``drift`` and ``out``.

    ``clean(keys.., bin, share)`` holds, for the series to correct, the histogram of a stretch
    without drift, in bins of ``width``; other series stay as they are.  Each window of
    ``window`` rows is shifted to match it (:func:`match_shifts`), and a polynomial through the
    shifts at the window centres is the drift.  Null signals stay null.
    """
    keys = list(keys)
    by = Window.partitionBy(*keys)
    placed = df.withColumn("at_", F.row_number().over(by.orderBy(order)) - 1).withColumn("rows_", F.count(F.lit(1)).over(by))
    # A short rest belongs to the last full window.
    last = F.greatest(F.floor(F.col("rows_") / window) - 1, F.lit(0))
    counts = (placed.where(F.col(col).isNotNull())
              .groupBy(*keys, "rows_", F.least(F.floor(F.col("at_") / window), last).alias("window_"), F.floor(F.col(col) / width).alias("bin"))
              .count())

    def curve(found: pd.DataFrame, clean_: pd.DataFrame) -> pd.DataFrame:
        names = [*keys, "curve_"]
        if found.empty or clean_.empty:
            return pd.DataFrame(columns=names)
        low = int(min(found["bin"].min(), clean_["bin"].min()))
        size = int(max(found["bin"].max(), clean_["bin"].max())) - low + 1
        places = np.sort(found["window_"].unique())
        hist = np.zeros((len(places), size))
        hist[np.searchsorted(places, found["window_"]), found["bin"].astype(int) - low] = found["count"]
        shape = np.zeros(size)
        shape[clean_["bin"].astype(int) - low] = clean_["share"]
        shifts = match_shifts(hist, shape, step) * width
        rows = int(found["rows_"].iloc[0])
        ends = np.append(places[1:] * window, rows)
        fit = np.polyfit((places * window + ends) / 2 / rows, shifts, min(degree, len(places) - 1))
        return pd.DataFrame([[*found[keys].iloc[0].tolist(), fit.tolist()]], columns=names)

    schema = ", ".join([*(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys), "curve_ array<double>"])
    curves = counts.groupBy(*keys).cogroup(clean.groupBy(*keys)).applyInPandas(curve, schema)
    x = (F.col("at_") + 0.5) / F.col("rows_")
    value = F.coalesce(F.aggregate("curve_", F.lit(0.0), lambda total, c: total * x + c), F.lit(0.0))
    return (placed.join(curves, keys, "left").withColumn("drift", value).withColumn(out, F.col(col) - F.col("drift"))
            .drop("at_", "rows_", "curve_"))


def level_histogram(df: DataFrame, keys: Sequence[str], col: str, width: float = 0.05) -> DataFrame:
    """Share of each bin of ``width`` per group, as :func:`remove_drift` takes it."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*keys, F.floor(F.col(col) / width).alias("bin")).count()
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy(*keys))).drop("count")
