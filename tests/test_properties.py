"""Properties over generated inputs."""

from __future__ import annotations

import builders as b
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sportmeter.operators import facilities as fac
from sportmeter.operators.documents import current_activity_documents, flatten_readings, nest_readings
from sportmeter.operators.scaling import minmax_scale
from sportmeter.sources.messages import valid_activity_messages

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=12))
def test_minmax_stays_in_unit_interval(spark, xs):
    df = spark.createDataFrame([(str(i), x) for i, x in enumerate(xs)], "region string, x double")
    got = [r["x"] for r in minmax_scale(df, ["x"], constant=0.5).collect()]
    assert all(0.0 <= v <= 1.0 for v in got)
    if max(xs) > min(xs):
        assert min(got) == 0.0 and max(got) == 1.0


@SETTINGS
@given(st.sets(st.sampled_from([t for t, _ in fac.ALLOCATION_RATES]), min_size=1))
def test_allocation_shares_sum_to_one(spark, present):
    big = 10.0 ** 6
    m = b.municipalities(spark, [(1, "t", "TT", "R", 1)]).withColumn("sporty_pop", F.lit(2 * big * big))
    p = b.places(spark, [(i, None, t, 1) for i, t in enumerate(sorted(present))])
    total = sum(r["demand"] for r in fac.allocate_demand(p, m).collect())
    assert big - len(present) <= total <= big


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["steps", "squats", "yoga"]),
                          st.lists(st.integers(-5, 50), max_size=4)), min_size=1, max_size=6))
def test_nesting_undoes_flattening(spark, messages):
    bodies = [b.activity(city, "R", kind, qs) for city, kind, qs in messages]
    docs = current_activity_documents(valid_activity_messages(b.envelope(spark, "activities", bodies)))
    flat = flatten_readings(docs)
    again = flatten_readings(nest_readings(flat))
    cols = ["city_code", "day", "type", "region", "device", "quantity"]
    assert sorted(flat.select(cols).collect()) == sorted(again.select(cols).collect())
