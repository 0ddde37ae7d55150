"""Scaling of indicator columns: min-max, fixed range and z-scores, per group or over the table.

Groups hold one row for each region, so their statistics come from a window over the group and the
table is computed once. With no group the statistics are one row, which is broadcast, instead of an
unpartitioned window that would pull every row into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportmeter.functions.numeric import round_half_even


def _attach(df: DataFrame, stats: dict[str, Column], by: Sequence[str]) -> DataFrame:
    if by:
        group = Window.partitionBy(*by)
        return df.withColumns({name: stat.over(group) for name, stat in stats.items()})
    return df.join(F.broadcast(df.agg(*(stat.alias(name) for name, stat in stats.items()))), how="left")


def minmax_scale(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), digits: int | None = None,
                 constant: float | None = None) -> DataFrame:
    """Replace each column by (x - min) / (max - min) over its group.

    A constant column (max = min) gives `constant` (NULL by default); NULL inputs stay NULL.
    With `digits` the result is rounded half to even.
    """
    stats = {}
    for c in cols:
        stats |= {f"_min_{c}": F.min(c), f"_max_{c}": F.max(c)}
    out = _attach(df, stats, by)
    for c in cols:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        x = F.col(c).cast("double")
        scaled: Column = F.try_divide(x - lo, hi - lo)
        if constant is not None:
            scaled = F.when(hi == lo, F.when(x.isNotNull(), F.lit(float(constant)))).otherwise(scaled)
        else:
            scaled = F.when(hi != lo, scaled)
        if digits is not None:
            scaled = round_half_even(scaled, digits)
        out = out.withColumn(c, scaled)
    return out.drop(*[f"_min_{c}" for c in cols], *[f"_max_{c}" for c in cols])


def apply_bounds(df: DataFrame, bounds: DataFrame, cols: Sequence[str], constant: float = 0.5) -> DataFrame:
    """Scale columns with previously fitted bounds (`<col>_min`, `<col>_max`), not clamped."""
    out = df.join(F.broadcast(bounds), how="left")
    for c in cols:
        lo, hi = F.col(f"{c}_min"), F.col(f"{c}_max")
        x = F.col(c).cast("double")
        out = out.withColumn(
            c, F.when(hi == lo, F.when(x.isNotNull(), F.lit(float(constant)))).otherwise(F.try_divide(x - lo, hi - lo))
        )
    return out.drop(*[f"{c}_min" for c in cols], *[f"{c}_max" for c in cols])


def fit_bounds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row holding `<col>_min` and `<col>_max` for each column."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).cast("double").alias(f"{c}_min"), F.max(c).cast("double").alias(f"{c}_max")]
    return df.agg(*aggs)


def fixed_range_scale(c: Column | str, lo: float = 0.0, hi: float = 300.0) -> Column:
    """(x - lo) / (hi - lo) against fixed bounds, with no clamping."""
    x = F.col(c) if isinstance(c, str) else c
    return (x - F.lit(float(lo))) / F.lit(float(hi - lo))


def zscore(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), digits: int | None = 2) -> DataFrame:
    """Replace each column by (x - mean) / sd with the sample deviation; sd 0 or undefined gives NULL."""
    stats = {}
    for c in cols:
        stats |= {f"_mean_{c}": F.avg(c), f"_sd_{c}": F.stddev_samp(c)}
    out = _attach(df, stats, by)
    for c in cols:
        mean, sd = F.col(f"_mean_{c}"), F.col(f"_sd_{c}")
        z = F.when(sd != 0, F.try_divide(F.col(c).cast("double") - mean, sd))
        if digits is not None:
            z = round_half_even(z, digits)
        out = out.withColumn(c, z)
    return out.drop(*[f"_mean_{c}" for c in cols], *[f"_sd_{c}" for c in cols])
