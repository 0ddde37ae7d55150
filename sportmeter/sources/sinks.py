"""Writers: tables, day-partition replacement, CSV exports, message publishing and index snapshots."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportmeter.session import materialized


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table."""
    write_table(df, path, mode="append", partition_by=partition_by)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str] = ("day",)) -> None:
    """Replace exactly the partitions present in `df`; other partitions stay.

    Dynamic partition overwrite makes the write safe to retry: a rerun rewrites the same
    partitions instead of adding rows.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_days(df: DataFrame, path: str, days: Sequence[date]) -> None:
    """Replace the daily results of `days`, all of them: a day without rows in `df` loses those it had.

    Dynamic overwrite leaves a partition alone that gets no row, so such a day's partition is replaced by an empty file.
    """
    results = materialized(df)
    replace_partitions(results, path, ("day",))
    filled = {r["day"] for r in results.select("day").distinct().collect()}
    for day in set(days) - filled:
        write_table(results.drop("day").limit(0), os.path.join(path, f"day={day}"))


def export_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder."""
    df.write.mode("overwrite").option("header", "true").csv(path)


def publish_events(messages: DataFrame, target: str, fmt: str = "json",
                   options: Mapping[str, str] | None = None) -> None:
    """Publish keyed messages (topic, msg_key, value) to a topic or a folder.

    With `fmt='kafka'` the rows go to the broker named in `options`; each row's `topic` column
    picks the topic. A folder sink writes one record per message with its topic, key and value.
    """
    rows = messages.select("topic", F.col("msg_key").alias("key"), "value")
    if fmt == "kafka":
        rows.write.format("kafka").options(**(options or {})).save()
        return
    rows.write.mode("overwrite").options(**(options or {})).format(fmt).save(target)


def write_index_snapshot(snapshot: DataFrame, path: str, days: Sequence[date] | None = None) -> None:
    """Store one result document per day, replacing a day's document when it is written again.

    With `days`, a document of these days that `snapshot` no longer holds is replaced by an empty one.
    """
    if days is None:
        replace_partitions(snapshot, path, ("day",))
    else:
        replace_days(snapshot, path, days)
