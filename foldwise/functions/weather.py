"""Weather formulas as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper edges of the Beaufort scale in m/s, right-closed: (0, 0.3] is force 0,
# (0.3, 1.6] force 1, ... (28.5, 33] force 11.
BEAUFORT_EDGES = [0, 0.3, 1.6, 3.4, 5.5, 8, 10.8, 13.9, 17.2, 20.8, 24.5, 28.5, 33]


def compass(direction: str) -> Column:
    """One of 16 compass sectors: round(d / 22.5 + 0.5) mod 16, half to even."""
    return F.pmod(F.bround(F.col(direction) / 22.5 + 0.5, 0).cast("long"), F.lit(16)).cast("int")


def beaufort(speed: str) -> Column:
    """Beaufort class from right-closed bins; 0, above 33 and null give null."""
    s = F.col(speed)
    edges = F.array(*[F.lit(float(e)) for e in BEAUFORT_EDGES])
    below = F.size(F.filter(edges, lambda e: e < s)) - 1
    return F.when((s > 0) & (s <= BEAUFORT_EDGES[-1]), below.cast("int"))


def to_fahrenheit(c: Column) -> Column:
    return c * 9.0 / 5.0 + 32.0


def relative_humidity(temp: Column, dew: Column) -> Column:
    """Percent, from the Magnus formula on air and dew-point temperature (C)."""
    a, b = 17.625, 243.04
    return 100.0 * F.exp(a * dew / (b + dew)) / F.exp(a * temp / (b + temp))


def heat_index(temp_c: Column, rh: Column) -> Column:
    """Rothfusz regression of the heat index (F) from temperature and humidity."""
    t = to_fahrenheit(temp_c)
    return (-42.379 + 2.04901523 * t + 10.14333127 * rh - 0.22475541 * t * rh
            - 0.00683783 * t * t - 0.05481717 * rh * rh + 0.00122874 * t * t * rh
            + 0.00085282 * t * rh * rh - 0.00000199 * t * t * rh * rh)


def wind_chill(temp_c: Column, wind_ms: Column) -> Column:
    """Wind chill (F); null unless at most 50 F and at least 3 mph."""
    t = to_fahrenheit(temp_c)
    v = wind_ms * 2.23694
    wc = 35.74 + 0.6215 * t - 35.75 * F.pow(v, 0.16) + 0.4275 * t * F.pow(v, 0.16)
    return F.when((t <= 50) & (v >= 3), wc)


def feels_like(temp_c: Column, rh: Column, wind_ms: Column) -> Column:
    """Heat index from 80 F up, wind chill where it applies, else the air temperature (F)."""
    t = to_fahrenheit(temp_c)
    return (F.when(t >= 80, heat_index(temp_c, rh))
            .otherwise(F.coalesce(wind_chill(temp_c, wind_ms), t)))
