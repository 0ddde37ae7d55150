"""Calendar-day helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Days since 1970-01-01 of 0001-01-01 and 9999-12-31.
FIRST_DAY, LAST_DAY = -719162, 2932896


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_from_epoch(c: Column | str) -> Column:
    """UTC calendar day of an epoch-seconds value, whatever the session time zone.

    A value outside the years 1 to 9999 (milliseconds or nanoseconds, say) gives NULL.
    """
    days = F.floor(_col(c) / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(F.when(days.between(FIRST_DAY, LAST_DAY), days).cast("int"))


def midnight_seconds(day: Column | str) -> Column:
    """Epoch seconds of a day's UTC midnight, as a double."""
    return (F.unix_date(_col(day)).cast("bigint") * F.lit(SECONDS_PER_DAY)).cast("double")


def epoch_text(day: Column | str) -> Column:
    """A day's UTC midnight printed as epoch seconds with one decimal, e.g. '1659312000.0'.

    The midnight is a whole number of seconds, so printing the integer and appending '.0' avoids
    the exponent form that Spark uses when it prints such a double.
    """
    whole = F.unix_date(_col(day)).cast("bigint") * F.lit(SECONDS_PER_DAY)
    return F.concat(whole.cast("string"), F.lit(".0"))
