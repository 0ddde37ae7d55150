"""Reading stored documents back, as the index job fetches them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_documents(spark: SparkSession, location: str, fmt: str = "parquet", activity_type: str | None = None,
                   options: Mapping[str, str] | None = None) -> DataFrame:
    """Stored current documents, all of them or one activity type (exact text).

    The type filter is part of the scan, so Parquet pushes it into the reader; a MongoDB or other
    connector given as `fmt` receives it the same way.
    """
    docs = spark.read.format(fmt).options(**(options or {})).load(location)
    return docs if activity_type is None else docs.where(F.col("type") == F.lit(activity_type))
