"""Regional activity indicators from current activity documents.

Totals and means need only each document's reading count and quantity sum, which are computed
inside the document before any shuffle (`current_activity_summaries`). Only the distinct-device
and quantile estimates look at single readings; they explode the arrays in the map stage and feed
mergeable sketches, so no reading crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportmeter.functions.text import region_key
from sportmeter.operators.documents import ACTIVITY_TYPES


def _region(by_key: bool) -> Column:
    return region_key("region") if by_key else F.col("region")


def _known(summaries: DataFrame, by_key: bool, types: Sequence[str] = ACTIVITY_TYPES) -> DataFrame:
    region = _region(by_key)
    return summaries.where(F.col("type").isin(*types) & region.isNotNull()).withColumn("region", region)


def activity_totals(summaries: DataFrame, by: Sequence[str] = (), by_key: bool = False,
                    types: Sequence[str] = ACTIVITY_TYPES, with_readings: bool = False) -> DataFrame:
    """Sum of quantity per region (and `by`), one column `total_<type>` per activity type.

    A region-type with no readings gives NULL. The pivot values are listed, so the table is read
    once for all types. `with_readings` leaves out groups without a reading of any type.
    """
    agg = _by_type(summaries, by, by_key, types, with_readings)
    return agg.select(*by, "region", *[F.col(f"{t}_t").alias(f"total_{t}") for t in types])


def _by_type(summaries: DataFrame, by: Sequence[str], by_key: bool, types: Sequence[str], with_readings: bool) -> DataFrame:
    """Total `<type>_t` and reading count `<type>_n` of each type per region (and `by`)."""
    agg = _known(summaries, by_key, types).groupBy(*by, "region").pivot("type", list(types)).agg(
        F.try_sum("total").alias("t"), F.sum("n").alias("n")
    )
    return agg.where(" OR ".join(f"{t}_n > 0" for t in types)) if with_readings else agg


def activity_means(summaries: DataFrame, by: Sequence[str] = (), by_key: bool = False,
                   types: Sequence[str] = ACTIVITY_TYPES, with_readings: bool = False) -> DataFrame:
    """Mean quantity per reading per region (and `by`), one column `mean_<type>` per type.

    The mean is the exact integer sum divided once by the reading count. Regions with documents
    but no readings of a type get NULL for it. `with_readings` leaves out groups without any reading.
    """
    agg = _by_type(summaries, by, by_key, types, with_readings)
    return agg.select(
        *by, "region",
        *[F.when(F.col(f"{t}_n") > 0, F.col(f"{t}_t") / F.col(f"{t}_n")).alias(f"mean_{t}") for t in types],
    )


def daily_readings(summaries: DataFrame, activity_type: str = "steps", by_key: bool = False) -> DataFrame:
    """Reading count per (day, region) for one activity type; only region-days with readings."""
    docs = _known(summaries, by_key, (activity_type,))
    return docs.groupBy("day", "region").agg(F.sum("n").alias("readings")).where(F.col("readings") > 0)


def readings_of(docs: DataFrame, types: Sequence[str] = ACTIVITY_TYPES) -> DataFrame:
    """Single readings (region, day, type, device, quantity) of documents of the given types with a region."""
    kept = docs.where(F.col("type").isin(*types) & F.col("region").isNotNull())
    return kept.select("day", "region", "type", F.inline("activity"))


def distinct_devices(docs: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct devices per (day, region).

    One theta sketch of 2**log_entries hashes per group, merged from partial ones. A group with
    fewer devices than that is counted exactly, a larger one within about 1 %.
    """
    readings = readings_of(docs).select("day", "region", "device")
    sketches = readings.groupBy("day", "region").agg(F.theta_sketch_agg("device", log_entries).alias("sketch"))
    return sketches.select("day", "region", F.theta_sketch_estimate("sketch").cast("double").alias("devices"))


def steps_quantiles(docs: DataFrame, quantiles: Sequence[float] = (0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Reading count and approximate quantiles of steps per reading per region.

    `percentile_approx` keeps a mergeable sketch per region whose rank error is at most n/accuracy.
    """
    readings = readings_of(docs, ("steps",))
    agg = readings.groupBy("region").agg(
        F.count("*").alias("readings"),
        F.percentile_approx("quantity", list(quantiles), accuracy).alias("q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("region", "readings", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def participation_rate_daily(summaries: DataFrame, expected: DataFrame) -> DataFrame:
    """Daily steps readings per region key against the region's expected active residents."""
    readings = daily_readings(summaries, "steps", by_key=True)
    exp = expected.groupBy("region").agg(F.sum("participants").alias("expected"))
    joined = readings.join(exp, "region")
    return joined.select(
        "day", "region", "readings", "expected",
        F.when(F.col("expected") != 0, F.col("readings") / F.col("expected")).alias("rate"),
    )


def observed_vs_expected(summaries: DataFrame, baseline: DataFrame) -> DataFrame:
    """Observed mean steps per reading per region key against the baseline's expected daily steps."""
    docs = _known(summaries, True, ("steps",))
    obs = docs.groupBy("region").agg(F.try_sum("total").alias("t"), F.sum("n").alias("n")).select(
        "region", F.when(F.col("n") > 0, F.col("t") / F.col("n")).alias("observed_steps")
    )
    b = baseline.select("region", F.col("daily_steps").alias("expected_steps"), "steps_stdev")
    joined = obs.join(b, "region")
    return joined.select(
        "region", "observed_steps", "expected_steps",
        F.when(F.col("expected_steps") != 0, F.col("observed_steps") / F.col("expected_steps")).alias("steps_ratio"),
        F.when(F.col("steps_stdev") != 0,
               (F.col("observed_steps") - F.col("expected_steps")) / F.col("steps_stdev")).alias("steps_z"),
    )
