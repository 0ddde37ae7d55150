"""Search interest: long layout and the interest indicator per region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportmeter.functions.text import region_key

KEYWORDS = ("sport", "palestra", "piscina")


def search_interest_long(exports: DataFrame, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """One row per (day, region, keyword); low volume (NULL) becomes 0, exact repeated rows count once."""
    distinct = exports.select("day", "region", *keywords).distinct()
    long = distinct.unpivot(["day", "region"], list(keywords), "keyword", "interest")
    return long.select("day", "region", "keyword", F.coalesce(F.col("interest"), F.lit(0)).cast("int").alias("interest"))


def daily_interest(exports: DataFrame, keyword: str = "sport") -> DataFrame:
    """Interest in one keyword per (day, region key); NULL as 0 and repeated rows once."""
    keyed = exports.select("day", region_key("region").alias("region"),
                           F.coalesce(F.col(keyword), F.lit(0)).alias("interest"))
    return keyed.where(F.col("region").isNotNull()).groupBy("day", "region").agg(
        F.max("interest").cast("double").alias("interest")
    )


def last_day_interest(exports: DataFrame, keyword: str = "sport") -> DataFrame:
    """Interest per region key on the last day of the exports."""
    daily = daily_interest(exports, keyword)
    last = exports.agg(F.max("day").alias("day"))
    return daily.join(F.broadcast(last), "day").select("region", "interest")
