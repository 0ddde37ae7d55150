"""Cases worked by hand from the formulas."""

from __future__ import annotations

import datetime as dt

import builders as b
import pytest
from pyspark.sql import functions as F

from sportmeter.operators import facilities as fac
from sportmeter.operators import spatial
from sportmeter.operators import survey as srv
from sportmeter.operators.documents import current_access_documents, current_activity_summaries
from sportmeter.plans import indexes as idx
from sportmeter.sources.messages import valid_access_messages, valid_activity_messages
from sportmeter.sources.schemas import SURVEY_RECORDS

DAY = dt.date(2022, 8, 1)


@pytest.fixture()
def three_regions(spark):
    """Region A: two towns of 100,000, 2 facilities in one. B: 50,000 with 2. C: 200,000 with 4."""
    m = b.municipalities(spark, [(1, "a1", "AA", "A", 100000), (2, "a2", "AA", "A", 100000),
                                 (3, "b1", "BB", "B", 50000), (4, "c1", "CC", "C", 200000)])
    p = b.places(spark, [(10, None, "stadium", 1), (11, None, "stadium", 1), (12, None, "stadium", 3),
                         (13, None, "stadium", 3), (14, None, "ice_rink", 4), (15, None, "ice_rink", 4),
                         (16, None, "ice_rink", 4), (17, None, "ice_rink", 4)])
    exports = b.interest(spark, [(DAY, "A", 100), (DAY, "B", 50), (DAY, "C", 75)])
    acts = []
    for city, region, steps, squats, pushups in [(1, "A", 9000, 40, 10), (3, "B", 5000, 20, 30), (4, "C", 6000, 60, 20)]:
        acts += [b.activity(city, region, "steps", [steps]), b.activity(city, region, "squats", [squats]),
                 b.activity(city, region, "pushups", [pushups])]
    accs = [b.access(1, 10, "stadium", "A", 10.0), b.access(3, 12, "stadium", "B", 30.0),
            b.access(4, 14, "ice_rink", "C", 20.0)]
    summaries = current_activity_summaries(valid_activity_messages(b.envelope(spark, "activities", acts)))
    access_docs = current_access_documents(valid_access_messages(b.envelope(spark, "facilities", accs)))
    return p, m, exports, access_docs, summaries


def _by_region(df, col="activity_index"):
    return {r["region"]: r[col] for r in df.collect()}


def test_facility_ratios(spark, three_regions):
    p, m, *_ = three_regions
    assert _by_region(idx.facility_ratio(p, m), "ratio") == {"a": 1.0, "b": 4.0, "c": 2.0}
    assert _by_region(idx.facility_ratio(p, m, joined=True), "ratio") == {"a": 1.0, "b": 2.0, "c": 0.5}


def test_flagship_index(spark, three_regions):
    got = _by_region(idx.activity_index(*three_regions))
    assert got == pytest.approx({"a": 0.416667, "b": 0.5, "c": 0.513889}, abs=1e-6)


def test_flagship_index_with_joined_ratio(spark, three_regions):
    got = _by_region(idx.activity_index(*three_regions, joined_ratio=True))
    assert got == pytest.approx({"a": 0.472222, "b": 0.5, "c": 0.458333}, abs=1e-6)


def test_means_and_zscore_indexes(spark, three_regions):
    p, m, exports, access_docs, summaries = three_regions
    means = idx.activity_index_means(idx.means_indicators(p, m, exports, access_docs, summaries))
    assert _by_region(means) == {"a": 0.42, "b": 0.5, "c": 0.51}
    z = idx.activity_index_zscore(exports, summaries)
    assert _by_region(z) == {"a": 0.28, "b": -0.45, "c": 0.17}


def test_daily_index_single_day_equals_overall(spark, three_regions):
    daily = idx.activity_index_daily(*three_regions)
    assert {r["day"] for r in daily.collect()} == {DAY}
    assert _by_region(daily) == pytest.approx({"a": 0.416667, "b": 0.5, "c": 0.513889}, abs=1e-6)


def test_constant_totals_scale_to_half(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 5.0)], "region string, x double")
    from sportmeter.operators.scaling import minmax_scale

    assert {r["x"] for r in minmax_scale(df, ["x"], constant=0.5).collect()} == {0.5}
    assert {r["x"] for r in minmax_scale(df, ["x"]).collect()} == {None}


def _survey(spark, rows):
    labels = ["non praticano sport, né attività fisica", "solo qualche attività fisica", "in modo saltuario",
              "in modo continuativo"]
    out = []
    for territory, year, values in rows:
        for label, v in zip(labels, values):
            out.append(("T", territory, "L", label, "HSC", "per 100", year, float(v), None))
    return spark.createDataFrame(out, SURVEY_RECORDS)


def test_survey_baseline(spark):
    survey = _survey(spark, [("Xland", 2020, [30, 30, 10, 30]), ("Xland", 2021, [34, 30, 10, 26]),
                             ("Yland", 2020, [40, 30, 10, 20]), ("Yland", 2021, [40, 30, 10, 20])])
    scores = {(r["territory"], r["year"]): r["score"] for r in srv.yearly_score(srv.percent_rows(survey)).collect()}
    assert scores == {("Xland", 2020): 0.467, ("Xland", 2021): 0.427, ("Yland", 2020): 0.367, ("Yland", 2021): 0.367}
    stats = {r["territory"]: (r["score"], r["score_sd"]) for r in srv.score_stats(srv.yearly_score(srv.percent_rows(survey))).collect()}
    assert stats["Xland"] == pytest.approx((0.447, 0.020))
    assert stats["Yland"] == pytest.approx((0.367, 0.0))
    base = {r["region"]: r for r in srv.regional_baseline(survey).collect()}
    x, y = base["xland"], base["yland"]
    assert (x["daily_steps"], x["steps_stdev"], x["daily_pushups"], x["pushups_stdev"], x["daily_squats"],
            x["squats_stdev"], x["daily_gym"], x["gym_std"]) == (4735, 212, 19, 2, 35, 3, 0.38, 0.16)
    # w = 0.020 / 0.447 rounded up to 0.05, so Yland's deviation is 0.05 * 0.367 = 0.018.
    assert y["activity_stdev"] == pytest.approx(0.018)
    assert (y["daily_steps"], y["steps_stdev"], y["daily_pushups"], y["pushups_stdev"], y["daily_squats"],
            y["squats_stdev"], y["daily_gym"], y["gym_std"]) == (3887, 191, 15, 2, 29, 2, 0.31, 0.16)


def test_unknown_survey_label_fails(spark):
    survey = spark.createDataFrame([("T", "Zland", "L", "sometimes", "HSC", "m", 2020, 50.0, None)], SURVEY_RECORDS)
    with pytest.raises(Exception, match="unknown survey answer label"):
        srv.percent_rows(survey).collect()


def test_upsert_keeps_first_fields_and_last_measure(spark):
    msgs = b.envelope(spark, "facilities", [b.access(1, 7, "swimming_pool", "A", 5.0),
                                            b.access(1, 7, "stadium", "A", 9.0)])
    docs = current_access_documents(valid_access_messages(msgs)).collect()
    assert [(d["typology"], d["accesses"]) for d in docs] == [("swimming_pool", 9.0)]


def test_upsert_keeps_a_null_last_measure(spark):
    msgs = b.envelope(spark, "facilities", [b.access(1, 7, "stadium", "A", 5.0), b.access(1, 7, "stadium", "A", None)])
    assert [d["accesses"] for d in current_access_documents(valid_access_messages(msgs)).collect()] == [None]


def test_three_types_of_one_city_day_stay_three_documents(spark):
    msgs = b.envelope(spark, "activities", [b.activity(1, "A", t, [1, 2]) for t in ("steps", "squats", "pushups")])
    s = current_activity_summaries(valid_activity_messages(msgs))
    assert sorted(r["type"] for r in s.collect()) == ["pushups", "squats", "steps"]


def test_allocation_shares(spark):
    m = b.municipalities(spark, [(1, "t", "TT", "R", 1)]).withColumn("sporty_pop", F.lit(20000.0))
    # total = sqrt(1 * 20000 / 2) = 100
    p = b.places(spark, [(1, None, "fitness_centre", 1), (2, None, "fitness_centre", 1),
                         (3, None, "swimming_pool", 1), (4, None, "sport_centre", 1)])
    got = {r["id"]: r["demand"] for r in fac.allocate_demand(p, m).collect()}
    assert got == {1: 29, 2: 29, 3: 40, 4: 0}


def test_allocation_shares_of_all_five_types(spark):
    m = b.municipalities(spark, [(1, "t", "TT", "R", 1)]).withColumn("sporty_pop", F.lit(2 * 675.0 ** 2))
    types = ["fitness_centre", "swimming_pool", "stadium", "swimming_area", "ice_rink"]
    p = b.places(spark, [(i, None, t, 1) for i, t in enumerate(types)])
    got = {r["typology"]: r["demand"] for r in fac.allocate_demand(p, m).collect()}
    # total 675 split 233, 158, 108, 158, 18 out of 675
    assert got == {"fitness_centre": 233, "swimming_pool": 158, "stadium": 108, "swimming_area": 158, "ice_rink": 18}


def test_triangle_containment(spark):
    areas = spark.createDataFrame([(1, [[[[0.0, 0.0], [4.0, 0.0], [0.0, 4.0], [0.0, 0.0]]]])],
                                  "istat bigint, polygons array<array<array<array<double>>>>")
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 3.0, 3.0), (3, 2.0, 2.0), (4, 0.0, 2.0)],
                                "feature_id bigint, lng double, lat double")
    got = {r["feature_id"]: r["istat"] for r in spatial.assign_features(pts, areas, cell=1.0).collect()}
    # (2, 2) lies on the hypotenuse and (0, 2) on a leg: points on the ring count as inside.
    assert got == {1: 1, 2: None, 3: 1, 4: 1}


def test_hole_belongs_to_the_area_filling_it(spark):
    outer = [[0.0, 0.0], [3.0, 0.0], [3.0, 3.0], [0.0, 3.0], [0.0, 0.0]]
    hole = [[1.0, 1.0], [1.0, 2.0], [2.0, 2.0], [2.0, 1.0], [1.0, 1.0]]
    areas = spark.createDataFrame([(5, [[outer, hole]]), (9, [[hole]])],
                                  "istat bigint, polygons array<array<array<array<double>>>>")
    pts = spark.createDataFrame([(1, 1.5, 1.5), (2, 0.5, 0.5), (3, 1.0, 1.5)], "feature_id bigint, lng double, lat double")
    got = {r["feature_id"]: r["istat"] for r in spatial.assign_features(pts, areas, cell=0.5).collect()}
    # On the hole's ring a point is in both areas; the lowest code wins.
    assert got == {1: 9, 2: 5, 3: 5}


def test_region_with_only_empty_documents_has_no_totals_row(spark):
    from sportmeter.operators import activity as act

    msgs = b.envelope(spark, "activities", [b.activity(1, "A", "steps", [3, 4]), b.activity(2, "E", "steps", []),
                                            b.activity(2, "E", "squats", [])])
    s = current_activity_summaries(valid_activity_messages(msgs))
    totals = act.activity_totals(s, with_readings=True).collect()
    assert [(r["region"], r["total_steps"], r["total_squats"]) for r in totals] == [("A", 7, None)]
    means = act.activity_means(s, with_readings=True).collect()
    assert [(r["region"], r["mean_steps"]) for r in means] == [("A", 3.5)]
