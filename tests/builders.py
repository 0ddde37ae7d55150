"""Small input tables built inside the tests. All names, codes and numbers are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from sportmeter.sources.schemas import MESSAGE_ENVELOPE, SEARCH_INTEREST, SPORT_PLACES

DAY0 = 1659312000.0  # 2022-08-01T00:00:00Z


def envelope(spark: SparkSession, topic: str, bodies: list, start: dt.datetime | None = None) -> DataFrame:
    """Message envelope rows, one per body, at increasing offsets and broker times.

    A body is a dict (encoded as JSON), a string (used as the raw text) or a tuple
    (body, partition, offset, broker_ts) to place it explicitly.
    """
    start = start or dt.datetime(2022, 8, 1, 1, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i, b in enumerate(bodies):
        if isinstance(b, tuple):
            body, partition, offset, ts = b
        else:
            body, partition, offset, ts = b, 0, i, start + dt.timedelta(minutes=i)
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append((topic, partition, offset, ts, text))
    return spark.createDataFrame(rows, MESSAGE_ENVELOPE)


def activity(city: int, region: str | None, kind: str, quantities: list[int], day: float = DAY0) -> dict:
    return {
        "timestamp": day, "city_code": city, "region": region, "type": kind,
        "activity": [{"device": f"D_{i}_{city}", "quantity": q} for i, q in enumerate(quantities)],
    }


def access(city: int, facility: int, typology: str, region: str | None, accesses, day: float = DAY0) -> dict:
    return {"timestamp": day, "city_code": city, "id": facility, "typology": typology, "region": region,
            "accesses": accesses}


def municipalities(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(istat, municipality, province, region, population) rows, no coordinates."""
    full = [(i, m, p, r, pop, None, None) for i, m, p, r, pop in rows]
    return spark.createDataFrame(
        full, "istat bigint, municipality string, province string, region string, population bigint, "
              "lat double, lng double")


def places(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(id, name, typology, municipality) rows."""
    return spark.createDataFrame(rows, SPORT_PLACES)


def interest(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(day, region, sport) rows; the other keywords are left empty."""
    return spark.createDataFrame([(d, r, s, None, None) for d, r, s in rows], SEARCH_INTEREST)
