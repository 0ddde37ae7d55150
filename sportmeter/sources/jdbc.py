"""Relational tables over JDBC: appends and range-partitioned parallel reads.

Connection settings (URL, user, driver and so on) always come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str], mode: str = "append",
               column_types: str | None = None, batch_size: int = 10000) -> None:
    """Write rows to a database table in batches; `mode='overwrite'` replaces the table."""
    w = df.write.mode(mode).option("batchsize", str(batch_size))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=dict(properties))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str], column: str,
              lower: int, upper: int, partitions: int) -> DataFrame:
    """Read a table in `partitions` parallel range scans on a numeric column.

    The bounds only split the range; rows outside them are still read by the first and last scan.
    Filters on the result are pushed into each scan's WHERE clause.
    """
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=dict(properties),
    )


def key_range(df: DataFrame, column: str) -> tuple[int, int]:
    """Smallest and largest value of a key column, for choosing partition bounds."""
    row = df.agg({column: "min"}).join(df.agg({column: "max"})).first()
    return int(row[0] or 0), int(row[1] or 0)
