"""Reading the input tables of a data folder with their declared schemas, and tables that jobs keep."""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sportmeter.sources.schemas import RAW_TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table `name` in `folder`: a Parquet file or folder named `<name>.parquet`."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table, with its declared schema when it has one.

    Declaring the schema skips inference and makes a drifted export fail at the scan rather than
    deep inside a job; Parquet still prunes columns and pushes filters into the scan.
    """
    reader = spark.read
    schema = RAW_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType, days: Sequence[date] | None = None) -> DataFrame:
    """A stored Parquet table, or an empty frame of its schema when nothing has been written yet.

    With `days`, only the folders of those days are listed and read.
    """
    if days is not None and not days:
        return spark.createDataFrame([], schema)
    try:
        if days is None:
            return spark.read.schema(schema).parquet(path)
        return spark.read.schema(schema).option("basePath", path).parquet(os.path.join(path, f"day={{{','.join(map(str, days))}}}"))
    except AnalysisException as e:
        if (e.getCondition() or "") == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


#: What one task takes of rows that are brought together by key.
TASK_BYTES = 128 << 20


def spread(df: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """`df` of about `size` bytes, dealt out by `key` when the session's number of shuffle partitions is too small for it."""
    parts = -(-size // TASK_BYTES)
    return df.repartition(parts, *key) if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def dealt_evenly(df: DataFrame, text: str) -> DataFrame:
    """`df`, dealt out row by row when one of its partitions holds more of column `text` than a task decodes.

    Files are read by row groups, which Spark does not split, so a partition is as large as they were written.
    A decoded message that is kept with its text takes over twice the text's length, and each later step reads
    all of it again. So a task decodes a quarter of what it takes of rows otherwise.
    """
    limit = max(1, TASK_BYTES // 4)
    lengths = df.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(F.octet_length(text)).alias("length"))
    total, most = lengths.agg(F.sum("length"), F.max("length")).first()
    if (most or 0) <= limit:
        return df
    return df.withColumn("__row", F.monotonically_increasing_id()).repartition(-(-total // limit), "__row").drop("__row")


class Tables:
    """The input tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
