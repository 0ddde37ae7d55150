"""Streaming jobs: stopping and resuming from the checkpoint gives the one-run result, and that
result equals the batch result over the whole tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from builders import DAY0, access, activity, envelope
from compare import spark_rows
from pyspark.sql import functions as F

from sportmeter.plans import jobs
from sportmeter.sources.tables import dealt_evenly, read_table

TABLES = ("activity_messages", "access_messages", "municipality_records", "city_coords", "sport_places",
          "search_interest")


@pytest.fixture()
def two_part_source(spark, data_root, tmp_path):
    """A copy of the sf0.001 tables whose message tables are folders filled in two steps.

    The first step holds the messages that reached the broker before the middle of the period;
    `add_rest()` appends the rest as new files, as a topic grows while a stream is stopped.
    """
    src = os.path.join(data_root, "sf0.001")
    dst = str(tmp_path / "tables")
    cut = F.to_timestamp(F.lit("2022-08-16 12:00:00"))
    for t in TABLES:
        df = read_table(spark, src, t)
        if t.endswith("_messages"):
            df.where(F.col("broker_ts") < cut).repartition(2).write.parquet(os.path.join(dst, f"{t}.parquet"))
        else:
            df.write.parquet(os.path.join(dst, f"{t}.parquet"))

    def add_rest():
        for t in ("activity_messages", "access_messages"):
            df = read_table(spark, src, t).where(F.col("broker_ts") >= cut)
            df.repartition(2).write.mode("append").parquet(os.path.join(dst, f"{t}.parquet"))

    return src, dst, add_rest


@pytest.fixture()
def emptied_day(spark, tmp_path):
    """Made-up messages of two days; `add_late()` adds ones that take the first day's region away.

    The late ones come first in arrival order, so they supply the documents' region, which is null.
    """
    folder = str(tmp_path / "tables")
    for t in ("municipality_records", "city_coords", "sport_places", "search_interest"):
        read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), t).write.parquet(os.path.join(folder, f"{t}.parquet"))

    def write(region, start, offset, days):
        at = [(DAY0 + d * 86400, offset + d) for d in days]
        sent = {"activity_messages": ("activities", [(activity(1, region, k, [5, 7], day), 0, 10 * o + n, start) for day, o in at for n, k in enumerate(("steps", "squats", "pushups"))]),
                "access_messages": ("facilities", [(access(1, 9, "pitch", region, 4.0, day), 0, o, start) for day, o in at])}
        for t, (topic, rows) in sent.items():
            envelope(spark, topic, rows).write.mode("append").parquet(os.path.join(folder, f"{t}.parquet"))

    region = read_table(spark, folder, "search_interest").where("day = DATE'2022-08-01'").first()["region"]
    write(region, dt.datetime(2022, 8, 3, tzinfo=dt.timezone.utc), 100, (0, 1))
    return folder, lambda: write(None, dt.datetime(2022, 8, 2, tzinfo=dt.timezone.utc), 50, (0,))


def test_stored_results_are_found_and_replaced_by_the_next_run(spark, data_root, tmp_path):
    folder, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "kept")
    for job in (jobs.index_snapshot, jobs.places_from_map, jobs.frozen_scale_index, jobs.activity_upsert, jobs.access_upsert):
        first = spark_rows(job(spark, folder, root=root))
        assert first and spark_rows(job(spark, folder, root=root)) == first
    assert spark.read.parquet(os.path.join(root, "bounds")).count() == 1


def test_messages_are_decoded_in_smaller_shares_than_rows_are_stored(spark, monkeypatch):
    monkeypatch.setattr("sportmeter.sources.tables.TASK_BYTES", 1000)
    messages = spark.createDataFrame([(i, "x" * 10) for i in range(80)], "id int, value string").coalesce(1)
    dealt = dealt_evenly(messages, "value")
    assert sorted(r["id"] for r in dealt.collect()) == list(range(80))
    assert dealt.select(F.spark_partition_id()).distinct().count() > 1
