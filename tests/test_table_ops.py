"""General table operators, readers of stored documents and boundary files, point columns."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sportmeter.functions.text import point, point_text
from sportmeter.operators import tables as ops
from sportmeter.sources.documents import scan_documents
from sportmeter.sources.files import scan_region_boundaries


def test_conform_columns_applies_overlapping_renames_at_once(spark):
    df = spark.createDataFrame([("MI", "Milano", "x")], "sigla string, provincia string, other string")
    out = ops.conform_columns(df, {"sigla": "provincia", "provincia": "nome"})
    assert out.columns == ["provincia", "nome"] and out.first() == ("MI", "Milano")


def test_update_by_key_can_set_null_and_ignores_unmatched(spark):
    target = spark.createDataFrame([(1, "a", 0.5), (2, "b", 0.6), (3, "c", 0.7)], "k long, name string, v double")
    updates = spark.createDataFrame([(1, None), (2, 0.9), (9, 0.1)], "k long, v double")
    got = {r["k"]: (r["name"], r["v"]) for r in ops.update_by_key(target, updates, ["k"], ["v"]).collect()}
    assert got == {1: ("a", None), 2: ("b", 0.9), 3: ("c", 0.7)}


def test_keyword_filters_keep_accents(spark):
    df = spark.createDataFrame([("Valle Alta / Südtal",), ("Sud",), ("Nord-est",), ("Lagomare",)], "t string")
    kept = {r["t"] for r in ops.exclude_by_keywords(df, "t", ["sud", "nord"]).collect()}
    assert kept == {"Valle Alta / Südtal", "Lagomare"}
    assert {r["t"] for r in ops.filter_by_keywords(df, "t", ["lago"]).collect()} == {"Lagomare"}


def test_rank_by_score_top_and_bottom(spark):
    df = spark.createDataFrame([("a", 0.5), ("b", 0.9), ("c", None), ("d", 0.5)], "k string, s double")
    top = [(r["rank"], r["k"]) for r in ops.rank_by_score(df, "s", "k", n=3).collect()]
    assert top == [(1, "b"), (2, "a"), (3, "d")]
    bottom = [r["k"] for r in ops.rank_by_score(df, "s", "k", n=2, ascending=True).collect()]
    assert bottom == ["a", "d"]
    assert [r["region"] for r in ops.sort_by_region(df.withColumnRenamed("k", "region")).collect()] == ["a", "b", "c", "d"]


def test_scan_documents_filters_one_type(spark, tmp_path):
    docs = spark.createDataFrame([(1, "steps"), (1, "squats"), (2, "squats")], "city_code long, type string")
    docs.write.parquet(str(tmp_path / "docs"))
    df = scan_documents(spark, str(tmp_path / "docs"), activity_type="squats")
    assert df.count() == 2
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,squats)]" in df._jdf.queryExecution().executedPlan().toString()
    assert scan_documents(spark, str(tmp_path / "docs")).count() == 3


def test_region_boundaries_keep_geometry_text(spark, tmp_path):
    # Made-up boundary file with one square region.
    geometry = {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]]]}
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"reg_name": "Valle-Alta/Südtal"}, "geometry": geometry}]}
    (tmp_path / "regions.geojson").write_text(json.dumps(fc))
    rows = scan_region_boundaries(spark, str(tmp_path / "regions.geojson")).collect()
    assert [r["reg_name"] for r in rows] == ["Valle-Alta/Südtal"]
    assert json.loads(rows[0]["geometry"]) == geometry


def test_point_columns(spark):
    df = spark.createDataFrame([("38.0375", "8.1125"), ("", "8.0")], "lat string, lng string")
    rows = df.select(point("lat", "lng").alias("p"), point_text("lat", "lng").alias("t")).collect()
    assert rows[0]["p"]["lat"] == 38.0375 and rows[0]["t"] == "(38.0375, 8.1125)"
    assert rows[1]["p"]["lat"] is None and rows[1]["t"] is None
    assert df.select(F.lit(1)).count() == 2
