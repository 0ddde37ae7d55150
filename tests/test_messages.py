"""Message validity, rejects, document keys and republished messages."""

from __future__ import annotations

import json

import builders as b
import pytest

from sportmeter.operators.documents import (
    current_access_documents,
    current_activity_documents,
    current_activity_summaries,
    event_keys,
    republish_messages,
)
from sportmeter.sources.messages import (
    decode_access_messages,
    decode_activity_messages,
    message_rejects,
    valid_access_messages,
    valid_activity_messages,
)

GOOD = b.activity(1, "A", "steps", [5, 6])

# Made-up broken message texts, each invalid for a different reason.
BAD_ACTIVITY = [
    '{"timestamp": 1659312000.0, "city_code": 1, "region": "A", "activity": [{"device": "D_0',
    'not json: {"timestamp": 1659312000.0}',
    json.dumps({**GOOD, "type": 5}),
    json.dumps({**GOOD, "city_code": 1.5}),
    json.dumps({**GOOD, "city_code": None}),
    json.dumps({k: v for k, v in GOOD.items() if k != "type"}),
    json.dumps({**GOOD, "timestamp": "1659312000"}),
    json.dumps({**GOOD, "activity": [{"device": "D_0", "quantity": 1.5}]}),
    json.dumps({**GOOD, "activity": [{"device": 7, "quantity": 1}]}),
    json.dumps({**GOOD, "activity": [{"quantity": 1}]}),
    json.dumps({**GOOD, "activity": [None]}),
    json.dumps({**GOOD, "activity": "none"}),
    json.dumps({**GOOD, "region": 12}),
    json.dumps({**GOOD, "timestamp": 1659312000000000000}),
    json.dumps(GOOD) * 2,
    json.dumps(GOOD) + ",{}",
    json.dumps(GOOD) + " junk}",
    json.dumps(GOOD) + ',"a":{}',
    json.dumps([GOOD]),
    json.dumps(GOOD) + " trailing",
    "",
    "null",
]

GOOD_ACTIVITY = [
    GOOD,
    {**GOOD, "region": None},
    {k: v for k, v in GOOD.items() if k != "region"},
    {**GOOD, "activity": []},
    {**GOOD, "type": "yoga"},
    {**GOOD, "timestamp": 1659312000, "extra": {"x": 1}},
    {**GOOD, "region": "7 Colli", "type": "steps", "activity": [{"device": "[x", "quantity": -3}]},
]


def test_activity_validity(spark):
    decoded = decode_activity_messages(b.envelope(spark, "activities", BAD_ACTIVITY + GOOD_ACTIVITY))
    flags = [r["valid"] for r in decoded.orderBy("kafka_offset").collect()]
    assert flags == [False] * len(BAD_ACTIVITY) + [True] * len(GOOD_ACTIVITY)


def test_access_validity(spark):
    good = b.access(1, 7, "stadium", "A", 12)
    bodies = [
        good, {**good, "accesses": 12.0}, {**good, "accesses": None}, {k: v for k, v in good.items() if k != "accesses"},
        {**good, "region": None},
        {**good, "id": None}, {**good, "typology": 3}, {**good, "accesses": "12"}, {**good, "city_code": "1"},
        '{"timestamp": 1659312000.0, "city_code": 10',
    ]
    decoded = decode_access_messages(b.envelope(spark, "facilities", bodies))
    rows = decoded.orderBy("kafka_offset").collect()
    assert [r["valid"] for r in rows] == [True] * 5 + [False] * 5
    assert rows[0]["accesses"] == 12.0


def test_rejects_and_log_partition_the_messages(spark):
    acts = b.envelope(spark, "activities", BAD_ACTIVITY + GOOD_ACTIVITY)
    accs = b.envelope(spark, "facilities", [b.access(1, 7, "stadium", "A", 1.0), "broken"])
    stored_twice = acts.unionByName(acts.limit(3))
    rejects = message_rejects(stored_twice, accs).collect()
    assert len(rejects) == len(BAD_ACTIVITY) + 1
    assert {r["value"] for r in rejects if r["topic"] == "facilities"} == {"broken"}
    valid = valid_activity_messages(acts).count()
    assert valid + len(BAD_ACTIVITY) == acts.count()


def test_redelivery_changes_nothing_and_correction_replaces(spark):
    first = b.access(1, 7, "stadium", "A", 5.0)
    msgs = b.envelope(spark, "facilities", [first, first, {**first, "accesses": 8.0, "typology": "ice_rink"}])
    docs = current_access_documents(valid_access_messages(msgs)).collect()
    assert [(d["typology"], d["accesses"]) for d in docs] == [("stadium", 8.0)]
    replay = current_access_documents(valid_access_messages(msgs.unionByName(msgs))).collect()
    assert [(d["typology"], d["accesses"]) for d in replay] == [("stadium", 8.0)]


def test_event_keys_and_republished_values(spark):
    acts = current_activity_documents(valid_activity_messages(b.envelope(spark, "activities", [GOOD])))
    accs = current_access_documents(valid_access_messages(
        b.envelope(spark, "facilities", [b.access(999001, 12, "stadium", None, None)])))
    keys = {r["doc_key"] for r in event_keys(acts, accs).collect()}
    assert keys == {"1_1659312000.0_steps_activities", "999001_12_1659312000.0_facilities"}
    msgs = {r["msg_key"]: json.loads(r["value"]) for r in republish_messages(acts, accs).collect()}
    assert msgs["999001_12_1659312000.0_facilities"] == {
        "timestamp": 1659312000.0, "city_code": 999001, "id": 12, "typology": "stadium", "region": None,
        "accesses": None,
    }
    a = msgs["1_1659312000.0_steps_activities"]
    assert a["activity"] == GOOD["activity"] and a["type"] == "steps" and a["timestamp"] == 1659312000.0


@pytest.mark.parametrize("ts", [1659312000.0, 1659398399.9])
def test_day_is_the_utc_date(spark, ts):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        msgs = b.envelope(spark, "activities", [{**GOOD, "timestamp": ts}])
        assert str(valid_activity_messages(msgs).first()["day"]) == "2022-08-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_space_around_a_message_is_no_fault(spark):
    texts = [json.dumps(GOOD) + "\n", "\t" + json.dumps(GOOD), " \r\n" + json.dumps(GOOD) + " "]
    rows = b.envelope(spark, "activities", texts)
    assert valid_activity_messages(rows).count() == len(texts)


def test_a_total_beyond_bigint_is_null(spark):
    big = b.activity(1, "A", "steps", [2**63 - 1, 5])
    summary = current_activity_summaries(valid_activity_messages(b.envelope(spark, "activities", [big]))).first()
    assert summary["n"] == 2 and summary["total"] is None
