"""Rounding helpers that match pandas/numpy and keep float noise out of ceilings and floors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round half to even at `digits` decimals, as numpy and pandas do.

    Spark's `bround` works on the decimal expansion of the double and so disagrees with numpy on
    values such as 0.125 scaled by float noise; scaling, `rint` and scaling back matches numpy.
    Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**digits)
    if digits == 0:
        return F.rint(_col(c)) + F.lit(0.0)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_half_up(c: Column | str, digits: int = 0) -> Column:
    """SQL ROUND: half away from zero."""
    return F.round(_col(c), digits)


def ceil_guarded(c: Column | str, digits: int) -> Column:
    """Round up to `digits` decimals after cutting float noise at 6 further decimals.

    `ceil(0.02 * 1000)` is 21 in floating point because 0.02 is stored as 0.0200000000000000004;
    rounding the scaled value to 6 decimals first gives 20 as intended.
    """
    scale = float(10**digits)
    return F.ceil(F.round(_col(c) * F.lit(scale), 6)) / F.lit(scale)


def floor_guarded(c: Column | str) -> Column:
    """Integer floor after cutting float noise at 6 decimals."""
    return F.floor(F.round(_col(c), 6))
