"""Queries without reference SQL, checked against brute-force computations in plain Python."""

from __future__ import annotations

import csv
import glob
import json
import os
from collections import defaultdict

import pytest

from sportmeter.plans import jobs
from sportmeter.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _readings(spark, folder):
    docs = jobs.activity_upsert(spark, folder).collect()
    out = []
    for d in docs:
        if d["type"] in ("steps", "squats", "pushups") and d["region"] is not None:
            for e in d["activity"]:
                out.append((d["day"], d["region"], d["type"], e["device"], e["quantity"]))
    return out


def test_distinct_devices_within_bounds(spark, folder):
    exact = defaultdict(set)
    for day, region, _, device, _ in _readings(spark, folder):
        exact[(day, region)].add(device)
    got = {(r["day"], r["region"]): r["devices"] for r in jobs.device_distinct_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, devices in exact.items():
        n = len(devices)
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n
        assert got[k] == int(got[k])


def test_steps_quantiles_within_rank_bounds(spark, folder):
    by_region = defaultdict(list)
    for _, region, kind, _, q in _readings(spark, folder):
        if kind == "steps":
            by_region[region].append(q)
    got = {r["region"]: r for r in jobs.steps_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(by_region)
    for region, values in by_region.items():
        values.sort()
        n = len(values)
        assert got[region]["readings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[region][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{col} of {region} is not a reading"
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def _inside_ring(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def _on_ring(ring, x, y):
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
    return False


def _contains(polygons, x, y):
    for rings in polygons:
        outer, holes = rings[0], rings[1:]
        if not (_on_ring(outer, x, y) or _inside_ring(outer, x, y)):
            continue
        if any(_inside_ring(h, x, y) and not _on_ring(h, x, y) for h in holes):
            continue
        return True
    return False


def test_feature_assignment_matches_brute_force(spark, folder):
    areas = [(r["istat"], r["polygons"]) for r in read_table(spark, folder, "area_shapes").collect()]
    features = read_table(spark, folder, "map_features").collect()
    want = {}
    for f in features:
        hits = [istat for istat, polys in areas if _contains(polys, f["lng"], f["lat"])]
        want[f["feature_id"]] = min(hits) if hits else None
    got = {r["feature_id"]: r["istat"] for r in jobs.feature_area_assignment(spark, folder).collect()}
    assert got == want
    places = {r["feature_id"]: r for r in jobs.places_from_map(spark, folder).collect()}
    kinds = {"fitness_centre", "sport_centre", "ice_rink", "stadium", "swimming_area", "swimming_pool"}
    expected = {f["feature_id"] for f in features
                if (f["tags"] or {}).get("leisure") in kinds and want[f["feature_id"]] is not None}
    assert set(places) == expected
    for fid, p in places.items():
        assert p["municipality"] == want[fid]


def test_republished_messages_parse_back_to_documents(spark, folder):
    msgs = jobs.event_republish(spark, folder).collect()
    docs = jobs.access_upsert(spark, folder).collect()
    by_key = {m["msg_key"]: json.loads(m["value"]) for m in msgs if m["topic"] == "facilities"}
    assert len(by_key) == len(docs)
    for d in docs:
        v = by_key[f"{d['city_code']}_{d['id']}_{int(d['day'].toordinal() - 719163) * 86400}.0_facilities"]
        assert (v["city_code"], v["id"], v["typology"], v["region"], v["accesses"]) == (
            d["city_code"], d["id"], d["typology"], d["region"], d["accesses"])
    assert sum(1 for m in msgs if m["topic"] == "activities") == jobs.activity_upsert(spark, folder).count()


def test_regional_means_csv_has_header_and_rows(spark, folder):
    df = jobs.regional_means_export(spark, folder)
    files = glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), "export-*", "regional_means", "*.csv"))
    rows = []
    for path in files:
        with open(path, newline="") as fh:
            r = list(csv.reader(fh))
            if r:
                assert r[0] == ["region", "steps", "squats", "pushups"]
                rows += r[1:]
    assert len(rows) == df.count() > 0


def test_index_snapshot_holds_each_days_index_sorted_by_region(spark, folder):
    daily = defaultdict(list)
    for r in jobs.activity_index_daily(spark, folder).collect():
        daily[r["day"]].append((r["region"], r["activity_index"]))
    snap = {r["day"]: r for r in jobs.index_snapshot(spark, folder).collect()}
    assert set(snap) == set(daily)
    for day, entries in daily.items():
        doc = snap[day]
        assert doc["timestamp"] == (day.toordinal() - 719163) * 86400.0
        got = [next(iter(m.items())) for m in doc["result"]]
        assert all(len(m) == 1 for m in doc["result"])
        assert [k for k, _ in got] == sorted(k for k, _ in entries)
        assert dict(got) == pytest.approx(dict(entries))
