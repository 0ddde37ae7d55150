"""What missing reports hide: estimates for municipalities that delivered nothing, and residents who stay silent.

A municipality's reports of the period are brought together once, as a map from day to value that holds
no more than the days of the calendar. The calendar is then laid out next to it, so the grid of all
municipalities and days is summed where it arises and never exchanged or joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportmeter.functions.text import region_key
from sportmeter.operators.documents import ACTIVITY_TYPES, arrival_order


def _calendar(first_day: str, last_day: str) -> Column:
    return F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("day")


def _by_day(value: Column) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(F.col("day"), value)))


def completed_totals(municipalities: DataFrame, summaries: DataFrame, first_day: str, last_day: str,
                     types: Sequence[str] = ACTIVITY_TYPES) -> DataFrame:
    """Totals per day, region key and type, with an estimate for each municipality that has no document.

    The estimate is the mean total of the municipality's documents of that type in the period. Columns:
    day, region, type, reported, missing (municipalities without a document), unestimated (those of
    them without any document of the type) and completed (reported plus all estimates).
    """
    known = municipalities.select("istat", region_key("region").alias("region"), F.explode(F.array(*map(F.lit, types))).alias("type")).where("region is not null")
    within = summaries.where(F.col("type").isin(*types) & F.col("day").between(F.lit(first_day), F.lit(last_day)))
    total = F.when(F.col("n") == 0, 0).otherwise(F.col("total")).cast("bigint")
    reports = within.groupBy(F.col("city_code").alias("istat"), "type").agg(_by_day(total).alias("totals"), F.avg(total).alias("usual"))
    grid = known.join(reports, ["istat", "type"], "left").select("region", "type", "totals", "usual", _calendar(first_day, last_day))
    missing = ~F.coalesce(F.map_contains_key("totals", F.col("day")), F.lit(False))
    sums = grid.groupBy("day", "region", "type").agg(
        F.coalesce(F.try_sum(F.try_element_at("totals", F.col("day"))), F.lit(0)).alias("reported"),
        F.count_if(missing).alias("missing"),
        F.count_if(missing & F.col("usual").isNull()).alias("unestimated"),
        F.coalesce(F.sum(F.when(missing, F.col("usual"))), F.lit(0.0)).alias("estimates"),
    )
    return sums.select("day", "region", "type", "reported", "missing", "unestimated", (F.col("reported") + F.col("estimates")).alias("completed"))


def reporting_devices(log: DataFrame, activity_type: str = "steps") -> DataFrame:
    """Distinct devices in each current document of one type: (city_code, day, devices).

    Devices are counted within each message, so no reading leaves the place where it is read.
    """
    devices = F.size(F.array_distinct(F.transform("activity", lambda r: r["device"])))
    counted = log.where(F.col("type") == activity_type).select("city_code", "day", devices.alias("devices"), arrival_order().alias("at"))
    return counted.groupBy("city_code", "day").agg(F.max_by("devices", "at").alias("devices"))


def participation_gap(expected: DataFrame, devices: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Share of each region's expected active residents without a reading, per day: (day, region, expected, silent, gap).

    `expected` holds (istat, region, participants); municipalities that expect nobody are left out. More
    devices than residents in one municipality never make up for silence in another.
    """
    towns = expected.where("participants > 0").select("istat", "region", "participants")
    reports = devices.where(F.col("day").between(F.lit(first_day), F.lit(last_day))).groupBy(F.col("city_code").alias("istat")).agg(_by_day(F.col("devices")).alias("devices"))
    grid = towns.join(reports, "istat", "left").select("region", "participants", "devices", _calendar(first_day, last_day))
    silent = F.greatest(F.col("participants") - F.coalesce(F.try_element_at("devices", F.col("day")), F.lit(0)), F.lit(0))
    sums = grid.groupBy("day", "region").agg(F.sum("participants").alias("expected"), F.sum(silent).alias("silent"))
    return sums.select("day", "region", "expected", "silent", (F.col("silent") / F.col("expected")).alias("gap"))
