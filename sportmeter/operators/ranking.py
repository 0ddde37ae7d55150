"""Rankings and smoothing of daily index rows, partitioned by day or by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_per_day(daily: DataFrame, n: int = 5, score: str = "activity_index") -> DataFrame:
    """The n highest-scoring regions of each day (NULL last, ties by region), with their rank."""
    w = Window.partitionBy("day").orderBy(F.col(score).desc_nulls_last(), F.col("region").asc())
    ranked = daily.select("day", F.row_number().over(w).cast("int").alias("rank"), "region", score)
    return ranked.where(F.col("rank") <= n)


def rank_movement(daily: DataFrame, score: str = "activity_index") -> DataFrame:
    """Each region's daily rank, its rank on the previous calendar day, and the change.

    rank = 1 + regions of the day with a strictly higher index (NULL index, NULL rank);
    change = prev_rank - rank, so a positive change means the region climbed.
    """
    by_day = Window.partitionBy("day").orderBy(F.col(score).desc_nulls_last())
    ranked = daily.select(
        "day", "region", F.when(F.col(score).isNotNull(), F.rank().over(by_day)).cast("int").alias("rank")
    )
    by_region = Window.partitionBy("region").orderBy("day")
    prev_day = F.lag("day").over(by_region)
    prev_rank = F.lag("rank").over(by_region)
    with_prev = ranked.select(
        "day", "region", "rank",
        F.when(F.date_diff("day", prev_day) == 1, prev_rank).alias("prev_rank"),
    )
    return with_prev.select("day", "region", "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("change"))


def rolling_mean(daily: DataFrame, days: int = 7, score: str = "activity_index") -> DataFrame:
    """Mean of each region's non-NULL index over the trailing calendar days, and how many were used."""
    w = Window.partitionBy("region").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "day", "region",
        F.avg(score).over(w).alias("index_7d"),
        F.count(score).over(w).cast("int").alias("days_used"),
    )
