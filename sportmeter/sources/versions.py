"""Tables that are kept as whole versions: a job adds a version and never touches an earlier one."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sportmeter.sources.sinks import write_table
from sportmeter.sources.tables import read_table_or_empty


def latest_version(spark: SparkSession, path: str, schema: T.StructType) -> tuple[int, DataFrame]:
    """Number and rows of the table's latest version; 0 and no rows before the first."""
    versions = read_table_or_empty(spark, path, T.StructType([*schema.fields, T.StructField("version", T.IntegerType())]))
    number = versions.agg(F.max("version")).first()[0] or 0
    return number, versions.where(F.col("version") == number).drop("version")


def add_version(df: DataFrame, path: str) -> DataFrame:
    """Store `df` as the next version of the table, `<path>/version=<n>`, and read it back."""
    number, _ = latest_version(df.sparkSession, path, df.schema)
    out = os.path.join(path, f"version={number + 1}")
    write_table(df, out, mode="error")
    return df.sparkSession.read.schema(df.schema).parquet(out)
