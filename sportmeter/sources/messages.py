"""Decoding of activity and facility-access messages, with a validity rule per topic.

A message is valid when its text is one JSON object whose required fields are present, not
null and of the declared JSON type, and its day lies in the years 1 to 9999. Anything else is malformed and belongs in the rejects table;
it never stops ingestion.

Spark's JSON reader records a type mismatch of a numeric field in the corrupt-record column, but
it silently prints a non-string value into a string field (`{"type": 5}` gives type '5'). Rows
whose string fields look like such a printed token get a second, exact check that parses the
fields as VARIANT and asks for their JSON type; `CASE WHEN` evaluates that check only for those
rare rows, so the common path parses each message once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sportmeter.functions.time import day_from_epoch
from sportmeter.sources.schemas import ACCESS_BODY, ACTIVITY_BODY, CORRUPT_FIELD

ACTIVITY_TOPIC = "activities"
ACCESS_TOPIC = "facilities"

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _printed_token(c: Column) -> Column:
    """True when a string field may hold a printed non-string JSON token (number, bool, object, array)."""
    first = F.substring(c, 1, 1)
    return c.isin("true", "false") | first.isin("-", "0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "{", "[")


def _is_json_string(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("STRING")


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _parse(value: Column, body: StructType) -> Column:
    """The message as the only element of `m` in an enclosing object, which ends in `end`.

    The enclosing object is sound only if the text is one whole JSON value: whatever follows or
    precedes it, other than white space, breaks the object or adds an element.
    """
    fields = StructType([f for f in body.fields if f.name != CORRUPT_FIELD])
    enclosing = StructType().add("m", ArrayType(fields)).add("end", "integer").add(CORRUPT_FIELD, "string")
    return F.from_json(F.concat(F.lit('{"m":['), value, F.lit('],"end":1}')), enclosing, _JSON_OPTIONS)


def _parsed_ok(parsed: Column) -> Column:
    return parsed[CORRUPT_FIELD].isNull() & (parsed["end"] == 1) & (F.size(parsed["m"]) == 1) & F.get(parsed["m"], F.lit(0)).isNotNull()


def _envelope(keep_text: bool) -> list[str]:
    cols = ["kafka_partition", "kafka_offset", "broker_ts"]
    return cols + ["value"] if keep_text else cols


def _materialised(df: DataFrame) -> DataFrame:
    """Pass rows through a generator so later filters cannot be pushed into the parse.

    A filter above a projection is normally rewritten to reference the projected expressions
    directly. For the parsed message that would copy `from_json` into every reference of the
    validity predicate, and filters do not share common subexpressions, so each message would be
    parsed a dozen times. A generator's output cannot be substituted, so the parse runs once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def decode_activity_messages(messages: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse activity messages into the envelope position, the body fields, `day` and `valid`.

    The raw `value` is carried on only with `keep_text`, for the rejects table.

    Required: numeric timestamp, integer city_code, string type and an array `activity` whose
    elements each have a string device and an integer quantity. `region` may be a string, null or
    absent. Extra fields are ignored. An unknown activity type is still valid.
    """
    parsed = messages.withColumn("_p", _parse(F.col("value"), ACTIVITY_BODY))
    b = F.get(F.col("_p")["m"], F.lit(0))
    day = day_from_epoch(b["timestamp"])
    elements_ok = F.forall(
        b["activity"], lambda e: e.isNotNull() & e["device"].isNotNull() & e["quantity"].isNotNull()
    )
    structural = (
        _parsed_ok(F.col("_p"))
        & b["timestamp"].isNotNull()
        & _finite(b["timestamp"])
        & day.isNotNull()
        & b["city_code"].isNotNull()
        & b["type"].isNotNull()
        & b["activity"].isNotNull()
        & elements_ok
    )
    suspicious = (
        _printed_token(b["type"])
        | F.coalesce(_printed_token(b["region"]), F.lit(False))
        | F.exists(b["activity"], lambda e: _printed_token(e["device"]))
    )
    typed = F.from_json(
        F.col("value"), "struct<type variant, region variant, activity array<struct<device variant>>>"
    )
    strings_ok = (
        _is_json_string(typed["type"])
        & (typed["region"].isNull() | _is_json_string(typed["region"]) | (F.schema_of_variant(typed["region"]) == "VOID"))
        & F.forall(typed["activity"], lambda e: _is_json_string(e["device"]))
    )
    valid = structural & F.when(suspicious, strings_ok).otherwise(F.lit(True))
    return _materialised(parsed.select(
        *_envelope(keep_text),
        b["timestamp"].alias("timestamp"),
        b["city_code"].alias("city_code"),
        b["type"].alias("type"),
        b["region"].alias("region"),
        b["activity"].alias("activity"),
        day.alias("day"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    ))


def decode_access_messages(messages: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse facility-access messages into the envelope position, the body fields, `day` and `valid`.

    The raw `value` is carried on only with `keep_text`, for the rejects table.

    Required: numeric timestamp, integer city_code, integer id and string typology. `region` may be
    a string, null or absent; `accesses` a number (12 and 12.0 both mean 12.0), null or absent.
    """
    parsed = messages.withColumn("_p", _parse(F.col("value"), ACCESS_BODY))
    b = F.get(F.col("_p")["m"], F.lit(0))
    day = day_from_epoch(b["timestamp"])
    structural = (
        _parsed_ok(F.col("_p"))
        & b["timestamp"].isNotNull()
        & _finite(b["timestamp"])
        & day.isNotNull()
        & b["city_code"].isNotNull()
        & b["id"].isNotNull()
        & b["typology"].isNotNull()
        & (b["accesses"].isNull() | _finite(b["accesses"]))
    )
    suspicious = _printed_token(b["typology"]) | F.coalesce(_printed_token(b["region"]), F.lit(False))
    typed = F.from_json(F.col("value"), "struct<typology variant, region variant>")
    strings_ok = _is_json_string(typed["typology"]) & (
        typed["region"].isNull() | _is_json_string(typed["region"]) | (F.schema_of_variant(typed["region"]) == "VOID")
    )
    valid = structural & F.when(suspicious, strings_ok).otherwise(F.lit(True))
    return _materialised(parsed.select(
        *_envelope(keep_text),
        b["timestamp"].alias("timestamp"),
        b["city_code"].alias("city_code"),
        b["id"].alias("id"),
        b["typology"].alias("typology"),
        b["region"].alias("region"),
        b["accesses"].alias("accesses"),
        day.alias("day"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    ))


def valid_activity_messages(messages: DataFrame) -> DataFrame:
    """Valid activity messages with the log columns (copies of one log row are not removed here)."""
    d = decode_activity_messages(messages)
    return d.where("valid").select(
        "kafka_partition", "kafka_offset", "broker_ts", "timestamp", "day", "city_code", "type", "region", "activity"
    )


def valid_access_messages(messages: DataFrame) -> DataFrame:
    """Valid access messages with the log columns (copies of one log row are not removed here)."""
    d = decode_access_messages(messages)
    return d.where("valid").select(
        "kafka_partition", "kafka_offset", "broker_ts", "timestamp", "day", "city_code", "id", "typology", "region",
        "accesses",
    )


def rejected_messages(decoded: DataFrame, topic: str) -> DataFrame:
    """Malformed messages of a topic decoded with `keep_text`, with their original text."""
    return decoded.where(~F.col("valid")).select(
        F.lit(topic).alias("topic"), "kafka_partition", "kafka_offset", "broker_ts", "value"
    )


def message_rejects(activity_messages: DataFrame, access_messages: DataFrame) -> DataFrame:
    """Every malformed message of both topics once per (topic, partition, offset).

    Malformed messages are rare, so removing stored copies shuffles only a handful of rows.
    """
    rejects = rejected_messages(decode_activity_messages(activity_messages, keep_text=True), ACTIVITY_TOPIC).unionByName(
        rejected_messages(decode_access_messages(access_messages, keep_text=True), ACCESS_TOPIC)
    )
    return rejects.dropDuplicates(["topic", "kafka_partition", "kafka_offset"])
