"""Array expressions: row statistics, norms, softmax, element-wise arithmetic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dense(cols: Sequence[str]) -> Column:
    """The non-null values of ``cols`` as a sorted array of doubles."""
    return F.array_sort(F.array_compact(F.array(*[F.col(c).cast("double") for c in cols])))


def array_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(a: Column) -> Column:
    return F.try_divide(array_sum(a), F.size(a))


def array_std(a: Column, ddof: int = 1) -> Column:
    """Standard deviation of an array (sample with ``ddof=1``, population with 0).

    One pass of Welford's update (count, mean, sum of squared deviations), so the
    mean is not recomputed for every element.
    """
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("m"), F.lit(0.0).alias("s"))

    def step(acc, x):
        n = acc["n"] + 1
        m = acc["m"] + (x - acc["m"]) / n
        return F.struct(n.alias("n"), m.alias("m"), (acc["s"] + (x - acc["m"]) * (x - m)).alias("s"))

    def finish(acc):
        return F.when(acc["n"] - ddof > 0, F.sqrt(acc["s"] / (acc["n"] - ddof)))

    return F.aggregate(a, zero, step, finish)


def sorted_quantile(s: Column, q: float) -> Column:
    """Linear-interpolation quantile of an already sorted array (null when empty)."""
    n = F.size(s)
    h = (n - 1) * F.lit(float(q))
    lo = F.floor(h).cast("int")
    a = F.element_at(s, lo + 1)
    b = F.element_at(s, F.least(lo + 2, n))
    return F.when(n > 0, a + (b - a) * (h - lo))


def l2_normalize(a: Column) -> Column:
    """Divide by the Euclidean norm; a zero vector stays zero.

    The norm is the aggregate's accumulator and the division happens in its finish
    step, so it is computed once per array rather than once per element.
    """
    return F.aggregate(
        a, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x,
        lambda ss: F.transform(a, lambda x: F.when(ss > 0, x / F.sqrt(ss)).otherwise(F.lit(0.0))))


def softmax(a: Column) -> Column:
    m = F.array_max(a)
    e = F.transform(a, lambda x: F.exp(x - m))
    s = array_sum(e)
    return F.transform(e, lambda x: x / s)


def zip_add(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)
