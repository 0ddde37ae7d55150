"""Current documents built from the message logs, and the document-level reports.

The ingest store keeps one document per key and upserts every message into it: the last message
in arrival order supplies the measure (the readings or the accesses), the first supplies every
other field. Here that is one keyed aggregation over the append-only log with `max_by`/`min_by`
on the arrival order `(broker_ts, kafka_partition, kafka_offset)`. Spark computes it as a partial
aggregate on the map side, so however many redeliveries one key receives, each map task ships at
most one candidate per key; and a replayed message changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportmeter.functions.time import SECONDS_PER_DAY, epoch_text, midnight_seconds
from sportmeter.sources.messages import ACCESS_TOPIC, ACTIVITY_TOPIC

ACTIVITY_KEY = ("city_code", "day", "type")
ACCESS_KEY = ("city_code", "id", "day")
ACTIVITY_TYPES = ("steps", "squats", "pushups")


def arrival_order() -> Column:
    """Arrival order of a message: broker time, then partition and offset to break ties."""
    return F.struct("broker_ts", "kafka_partition", "kafka_offset")


def reading_summary(activity: Column | str = "activity") -> Column:
    """Per-document summary of the readings array, computed in place without exploding it.

    A total beyond the range of a bigint is NULL; it never stops the job.
    """
    arr = F.col(activity) if isinstance(activity, str) else activity
    quantities = F.transform(arr, lambda e: e["quantity"])
    n = F.size(arr)
    total = F.when(n > 0, F.aggregate(quantities, F.lit(0).cast("bigint"), lambda acc, q: F.try_add(acc, q)))
    return F.struct(
        n.cast("bigint").alias("n"),
        total.alias("total"),
        F.array_min(quantities).alias("min_q"),
        F.array_max(quantities).alias("max_q"),
    )


def current_activity_documents(log: DataFrame) -> DataFrame:
    """One current document per (city_code, day, type) with its full readings array.

    Columns: city_code, day, type, region, activity, n_readings. The three types of a city and day
    stay three documents; unknown types are kept as their own keys.
    """
    seq = arrival_order()
    docs = log.groupBy(*ACTIVITY_KEY).agg(
        F.min_by("region", seq).alias("region"),
        F.max_by("activity", seq).alias("activity"),
    )
    return docs.select(*ACTIVITY_KEY, "region", "activity", F.size("activity").alias("n_readings"))


def current_activity_summaries(log: DataFrame, summary: str | None = None) -> DataFrame:
    """Current activity documents reduced to reading count, total, min and max quantity.

    The summary of each message is computed before the shuffle, so the keyed upsert moves a few
    numbers per message instead of the readings array. A log that already stores each message's
    summary names that column in `summary`, and the arrays are not read at all. Columns:
    city_code, day, type, region, n, total, min_q, max_q, last_arrival (broker time of the message
    supplying the readings).
    """
    seq = arrival_order()
    s = F.col(summary) if summary else reading_summary("activity")
    summarised = log.select(*ACTIVITY_KEY, "region", "broker_ts", "kafka_partition", "kafka_offset", s.alias("s"))
    docs = summarised.groupBy(*ACTIVITY_KEY).agg(
        F.min_by("region", seq).alias("region"),
        F.max_by("s", seq).alias("s"),
        F.max("broker_ts").alias("last_arrival"),
    )
    return docs.select(*ACTIVITY_KEY, "region", "s.n", "s.total", "s.min_q", "s.max_q", "last_arrival")


def current_access_documents(log: DataFrame) -> DataFrame:
    """One current access document per (city_code, id, day).

    accesses comes from the last message even when it is null; typology and region from the first.
    Columns: city_code, id, day, typology, region, accesses, last_arrival.
    """
    seq = arrival_order()
    docs = log.groupBy(*ACCESS_KEY).agg(
        F.min_by(F.struct("typology", "region"), seq).alias("first"),
        F.max_by("accesses", seq).alias("accesses"),
        F.max("broker_ts").alias("last_arrival"),
    )
    return docs.select(*ACCESS_KEY, "first.typology", "first.region", "accesses", "last_arrival")


def in_time(arrival: str = "broker_ts") -> Column:
    """True for what arrived before the midnight (UTC) two days after its own day."""
    return F.unix_seconds(arrival) < (F.unix_date("day").cast("bigint") + 2) * F.lit(SECONDS_PER_DAY)


def _two_versions(log: DataFrame, key: tuple[str, ...], first: tuple[str, ...], last: Column) -> DataFrame:
    """Each document from all messages (`now`) and from those in time (`then`, NULL without any), in one pass."""
    seq = arrival_order()
    rows = log.select(*key, F.struct(*first).alias("first"), last.alias("last"), seq.alias("seq"), F.when(in_time(), seq).alias("early"))

    def version(order: str) -> Column:
        return F.struct(F.min_by("first", order).alias("first"), F.max_by("last", order).alias("last"))

    return rows.groupBy(*key).agg(version("seq").alias("now"), F.when(F.count("early") > 0, version("early")).alias("then"))


def activity_versions(log: DataFrame) -> DataFrame:
    """Activity summaries as they are (`now`) and as the messages that arrived in time make them (`then`)."""
    return _two_versions(log, ACTIVITY_KEY, ("region",), reading_summary("activity"))


def access_versions(log: DataFrame) -> DataFrame:
    """Access documents as they are (`now`) and as the messages that arrived in time make them (`then`)."""
    return _two_versions(log, ACCESS_KEY, ("typology", "region"), F.struct("accesses"))


def version_of(documents: DataFrame, version: str) -> DataFrame:
    """The documents of one version ('now' or 'then'), with the columns of current documents."""
    key = [c for c in documents.columns if c not in ("now", "then")]
    return documents.where(F.col(version).isNotNull()).select(*key, f"{version}.first.*", f"{version}.last.*")


def activity_documents_of_type(docs: DataFrame, activity_type: str | None = None) -> DataFrame:
    """Stored current activity documents, all of them or one activity type (exact text)."""
    return docs if activity_type is None else docs.where(F.col("type") == F.lit(activity_type))


def flatten_readings(docs: DataFrame) -> DataFrame:
    """One row per reading of each document, with its 0-based position; empty arrays give no rows."""
    return docs.select(
        *ACTIVITY_KEY, "region", F.posexplode("activity").alias("pos", "r")
    ).select(*ACTIVITY_KEY, F.col("pos").cast("int").alias("pos"), "region", "r.device", "r.quantity")


def nest_readings(readings: DataFrame) -> DataFrame:
    """Pack flat readings into one activity message per (city_code, day, type).

    The readings are sorted by device text (binary order), then quantity, so the output does not
    depend on the order rows arrive in. This is the inverse of `flatten_readings`. Each group is
    one output message, so its size is bounded by what one message may hold.
    """
    grouped = readings.groupBy(*ACTIVITY_KEY).agg(
        F.any_value("region").alias("region"),
        F.sort_array(F.collect_list(F.struct("device", "quantity"))).alias("activity"),
    )
    return grouped.select(*ACTIVITY_KEY, "region", "activity")


def municipality_activity_daily(summaries: DataFrame) -> DataFrame:
    """Reading count and total, mean, min and max quantity of every current document."""
    return summaries.select(
        "city_code", "day", "type",
        F.col("n").alias("readings"),
        F.col("total").alias("total_quantity"),
        F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("mean_quantity"),
        F.col("min_q").alias("min_quantity"),
        F.col("max_q").alias("max_quantity"),
    )


def activity_document_key() -> Column:
    """Store key of an activity document: city, midnight, type and the topic suffix."""
    return F.concat(
        F.col("city_code").cast("string"), F.lit("_"), epoch_text("day"), F.lit("_"), F.col("type"),
        F.lit("_activities"),
    )


def access_document_key() -> Column:
    """Store key of an access document: city, facility, midnight and the topic suffix."""
    return F.concat(
        F.col("city_code").cast("string"), F.lit("_"), F.col("id").cast("string"), F.lit("_"), epoch_text("day"),
        F.lit("_facilities"),
    )


def event_keys(activity_docs: DataFrame, access_docs: DataFrame) -> DataFrame:
    """The store key of every current activity and access document."""
    a = activity_docs.select(F.lit(ACTIVITY_TOPIC).alias("topic"), activity_document_key().alias("doc_key"))
    f = access_docs.select(F.lit(ACCESS_TOPIC).alias("topic"), access_document_key().alias("doc_key"))
    return a.unionByName(f)


def republish_messages(activity_docs: DataFrame, access_docs: DataFrame) -> DataFrame:
    """Current documents as keyed JSON messages: topic, msg_key and value; nulls are written as JSON null."""
    opts = {"ignoreNullFields": "false"}
    a = activity_docs.select(
        F.lit(ACTIVITY_TOPIC).alias("topic"),
        activity_document_key().alias("msg_key"),
        F.to_json(
            F.struct(
                midnight_seconds("day").alias("timestamp"), "city_code", "region", "activity", "type"
            ),
            opts,
        ).alias("value"),
    )
    f = access_docs.select(
        F.lit(ACCESS_TOPIC).alias("topic"),
        access_document_key().alias("msg_key"),
        F.to_json(
            F.struct(
                midnight_seconds("day").alias("timestamp"), "city_code", "id", "typology", "region", "accesses"
            ),
            opts,
        ).alias("value"),
    )
    return a.unionByName(f)


def _delivery(log: DataFrame, topic: str, key: tuple[str, ...]) -> DataFrame:
    # First drop stored copies of a log row (same partition and offset), keeping only small columns.
    messages = log.groupBy("kafka_partition", "kafka_offset").agg(
        *[F.any_value(k).alias(k) for k in key], F.max("broker_ts").alias("broker_ts")
    )
    per_doc = messages.groupBy(*key).agg(F.count("*").alias("n"), F.max("broker_ts").alias("last"))
    per_day = per_doc.groupBy("day").agg(
        F.sum("n").alias("messages"),
        F.count("*").alias("documents"),
        F.max("last").alias("last"),
    )
    return per_day.select(
        F.lit(topic).alias("topic"),
        "day",
        "messages",
        "documents",
        (F.col("messages") - F.col("documents")).alias("extra_versions"),
        (F.unix_seconds("last") - F.unix_date("day").cast("bigint") * F.lit(SECONDS_PER_DAY)).alias(
            "max_delay_seconds"
        ),
    )


def delivery_report(activity_log: DataFrame, access_log: DataFrame) -> DataFrame:
    """Per topic and event day: distinct messages, distinct documents, extra versions, worst delay."""
    return _delivery(activity_log, ACTIVITY_TOPIC, ACTIVITY_KEY).unionByName(
        _delivery(access_log, ACCESS_TOPIC, ACCESS_KEY)
    )


def _late(docs: DataFrame, topic: str) -> DataFrame:
    late = ~in_time("last_arrival")
    return docs.groupBy("day").agg(
        F.count("*").alias("documents"),
        F.count_if(late).alias("late_documents"),
        F.max("last_arrival").alias("last_arrival"),
    ).select(F.lit(topic).alias("topic"), "day", "documents", "late_documents", "last_arrival")


def late_arrivals(activity_summaries: DataFrame, access_docs: DataFrame) -> DataFrame:
    """Per topic and day: current documents, how many got their current value two days late or more.

    The message supplying a document's current value is the last one in arrival order, so its
    broker time is the latest broker time of the key, which the upsert already carries.
    """
    return _late(activity_summaries, ACTIVITY_TOPIC).unionByName(_late(access_docs, ACCESS_TOPIC))


def coverage_gaps(municipalities: DataFrame, activity_docs: DataFrame, first_day: str, last_day: str,
                  types: tuple[str, ...] = ACTIVITY_TYPES) -> DataFrame:
    """Every (istat, day, type) of the period for which no current activity document exists.

    The expected grid is generated per municipality with `explode(sequence(...))`, a narrow
    operation, and matched against the document keys with an anti join on the full key.
    """
    days = F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))
    grid = municipalities.select(
        "istat",
        F.explode(days).alias("day"),
    ).select("istat", "day", F.explode(F.array(*[F.lit(t) for t in types])).alias("type"))
    present = activity_docs.select(F.col("city_code").alias("istat"), "day", "type")
    return grid.join(present, ["istat", "day", "type"], "left_anti")
