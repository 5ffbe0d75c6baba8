"""Numeric column expressions shared by the jobs.

All are built from Spark SQL functions so they run inside generated code.  A few
are also rendered as SQL text (``*_sql``) so the same formula can be written for
DuckDB in the reference queries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that gives null for a zero or null denominator instead of failing."""
    return F.try_divide(col(num), col(den))


def nan_to_null(c: str | Column) -> Column:
    """NaN and infinities become null, so aggregates skip them."""
    x = col(c)
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None)).otherwise(x)


def signed_log(c: str | Column) -> Column:
    """sign(x) * ln(1 + |x|)."""
    x = col(c)
    return F.signum(x) * F.log1p(F.abs(x))


def sigmoid(c: str | Column) -> Column:
    return 1.0 / (1.0 + F.exp(-col(c)))


def guarded_pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over complete pairs; null when either side is constant.

    ``corr`` raises under ANSI mode for a constant input; dividing the sample
    covariance by the product of sample deviations with ``try_divide`` returns null.
    """
    xc, yc = col(x), col(y)
    both = xc.isNotNull() & yc.isNotNull()
    xs = F.when(both, xc.cast("double"))
    ys = F.when(both, yc.cast("double"))
    den = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(F.count(xs) >= 2, F.try_divide(F.covar_samp(xs, ys), F.when(den != 0, den)))


# Wichura's algorithm AS 241 (Applied Statistics, 1988): the inverse standard normal
# distribution function to about 16 significant digits.  Coefficients of the three
# rational approximations, lowest power first, as published.
_AS241_CENTRAL = (
    [3.387132872796366608, 133.14166789178437745, 1971.5909503065514427,
     13731.693765509461125, 45921.953931549871457, 67265.770927008700853,
     33430.575583588128105, 2509.0809287301226727],
    [1.0, 42.313330701600911252, 687.1870074920579083, 5394.1960214247511077,
     21213.794301586595867, 39307.89580009271061, 28729.085735721942674,
     5226.495278852545925],
)
_AS241_NEAR = (
    [1.42343711074968357734, 4.6303378461565452959, 5.7694972214606914055,
     3.64784832476320460504, 1.27045825245236838258, 0.24178072517745061177,
     0.0227238449892691845833, 7.7454501427834140764e-4],
    [1.0, 2.05319162663775882187, 1.6763848301838038494, 0.68976733498510000455,
     0.14810397642748007459, 0.0151986665636164571966, 5.475938084995344946e-4,
     1.05075007164441684324e-9],
)
_AS241_TAIL = (
    [6.6579046435011037772, 5.4637849111641143699, 1.7848265399172913358,
     0.29656057182850489123, 0.026532189526576123093, 0.0012426609473880784386,
     2.71155556874348757815e-5, 2.01033439929228813265e-7],
    [1.0, 0.59983220655588793769, 0.13692988092273580531, 0.0148753612908506148525,
     7.868691311456132591e-4, 1.8463183175100546818e-5, 1.4215117583164458887e-7,
     2.04426310338993978564e-15],
)


def _double_literal(c: float) -> str:
    """A literal that both engines read as a double, not a decimal."""
    text = repr(float(c))
    return text if "e" in text else text + "e0"


def _poly_sql(coefs: list[float], var: str) -> str:
    expr = _double_literal(coefs[-1])
    for c in reversed(coefs[:-1]):
        expr = f"({expr} * {var} + {_double_literal(c)})"
    return expr


def inverse_normal_sql(p: str) -> str:
    """SQL text of the inverse standard normal CDF of expression ``p`` (0 < p < 1).

    Valid in Spark SQL and DuckDB alike; ``p`` outside (0, 1) gives null.
    """
    p = f"CAST({p} AS DOUBLE)"
    q = f"({p} - 0.5e0)"
    r_c = f"(0.180625e0 - {q} * {q})"
    central = f"({q} * {_poly_sql(_AS241_CENTRAL[0], r_c)} / {_poly_sql(_AS241_CENTRAL[1], r_c)})"
    tail_r = f"sqrt(-ln(least(({p}), 1 - ({p}))))"
    near_v = f"({tail_r} - 1.6e0)"
    far_v = f"({tail_r} - 5.0e0)"
    near = f"({_poly_sql(_AS241_NEAR[0], near_v)} / {_poly_sql(_AS241_NEAR[1], near_v)})"
    far = f"({_poly_sql(_AS241_TAIL[0], far_v)} / {_poly_sql(_AS241_TAIL[1], far_v)})"
    tail = f"(CASE WHEN {tail_r} <= 5.0e0 THEN {near} ELSE {far} END)"
    signed_tail = f"(CASE WHEN {q} < 0 THEN -{tail} ELSE {tail} END)"
    return (f"(CASE WHEN ({p}) IS NULL OR ({p}) <= 0 OR ({p}) >= 1 THEN NULL "
            f"WHEN abs({q}) <= 0.425e0 THEN {central} ELSE {signed_tail} END)")


def inverse_normal(p_sql: str) -> Column:
    """Inverse standard normal CDF of a SQL expression, as a Column."""
    return F.expr(inverse_normal_sql(p_sql))
