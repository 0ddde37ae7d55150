"""Geography dimensions: clean municipalities and provinces, region keys, participation updates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sportmeter.functions.text import address, point, region_key
from sportmeter.operators.tables import update_by_key

# Known bad cell of the cities export: the municipality whose region field is blank.
REGION_FIXES: dict[int, str] = {1000002: "Piana Verde"}

MUNICIPALITY_COLUMNS = ("istat", "municipality", "province", "region", "population", "lat", "lng")


def drop_trailer_records(records: DataFrame, code: str = "istat") -> DataFrame:
    """Keep records whose code is all digits; the export ends with a total and a blank record."""
    return records.where(F.col(code).rlike("^[0-9]+$"))


def patch_values(df: DataFrame, fixes: Mapping[int, str], key: str, column: str) -> DataFrame:
    """Replace `column` for the listed keys; other rows are unchanged.

    The corrections are a handful of constants, so they are inlined as a CASE expression rather
    than joined.
    """
    if not fixes:
        return df
    expr = None
    for k, v in fixes.items():
        cond = F.col(key) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return df.withColumn(column, expr.otherwise(F.col(column)))


def clean_coordinates(coords: DataFrame) -> DataFrame:
    """One (istat, lat, lng) row per numeric code; blank or non-numeric coordinates become NULL."""
    parsed = coords.select(
        F.col("istat").try_cast("bigint").alias("istat"),
        F.col("istat").alias("raw_istat"),
        F.struct(F.col("lat").try_cast("double").alias("lat"), F.col("lng").try_cast("double").alias("lng")).alias("p"),
    ).where(F.col("istat").isNotNull())
    one = parsed.groupBy("istat").agg(F.min_by("p", "raw_istat").alias("p"))
    return one.select("istat", "p.lat", "p.lng")


def municipalities(records: DataFrame, coords: DataFrame, fixes: Mapping[int, str] | None = None) -> DataFrame:
    """Clean municipalities table from the raw cities and coordinates exports.

    istat is the numeric code (leading zeros dropped); population is `residenti` as a number, NULL
    when blank; lat and lng come from the coordinates export, NULL when missing. Both inputs are
    shuffled once on istat and joined there.
    """
    fixes = REGION_FIXES if fixes is None else fixes
    kept = drop_trailer_records(records).select(
        F.col("istat").cast("bigint").alias("istat"),
        F.col("comune").alias("municipality"),
        F.col("provincia").alias("province"),
        F.col("regione").alias("region"),
        F.col("residenti").try_cast("bigint").alias("population"),
    )
    kept = patch_values(kept, fixes, "istat", "region")
    return kept.join(clean_coordinates(coords), "istat", "left").select(*MUNICIPALITY_COLUMNS)


def delivered_municipalities(records: DataFrame, fixes: Mapping[int, str] | None = None) -> DataFrame:
    """Municipalities from the `records` of delivered files (file_name, received_at, records).

    Of records with one code the last delivered counts: by time, then file name, then place in the
    file. Missing text is empty. Coordinates are the record's own.
    """
    fixes = REGION_FIXES if fixes is None else fixes
    rows = drop_trailer_records(records.select("file_name", "received_at", F.posexplode("records").alias("place", "r")).select("*", "r.*"))
    text = {name: F.coalesce(F.col(raw), F.lit("")) for name, raw in (("municipality", "comune"), ("province", "provincia"), ("region", "regione"))}
    kept = rows.withColumn("istat", F.col("istat").try_cast("bigint")).where("istat is not null").select(
        "istat", F.struct(*(c.alias(name) for name, c in text.items()), F.col("residenti").try_cast("bigint").alias("population"), point("lat", "lng").alias("p")).alias("m"),
        F.struct("received_at", "file_name", "place").alias("at"))
    latest = kept.groupBy("istat").agg(F.max_by("m", "at").alias("m")).select("istat", "m.*").select("*", "p.*")
    return patch_values(latest, fixes, "istat", "region").select(*MUNICIPALITY_COLUMNS)


def municipality_changes(before: DataFrame, delivered: DataFrame) -> DataFrame:
    """The delivered municipalities that `before` lacks ('added') or holds with other values ('changed')."""
    values = F.struct(*MUNICIPALITY_COLUMNS[1:5], coordinates())
    old = before.select("istat", values.alias("old"))
    both = delivered.select("istat", values.alias("new")).join(old, "istat", "left")
    change = F.when(F.col("old").isNull(), "added").when(~F.col("new").eqNullSafe(F.col("old")), "changed")
    return both.withColumn("change", change).where("change is not null").select("istat", "change", "new.*")


def coordinates() -> Column:
    """(lat, lng) as one value, NULL if either is missing."""
    return F.when(F.col("lat").isNotNull() & F.col("lng").isNotNull(), point("lat", "lng")).alias("coords")


def refreshed_municipalities(before: DataFrame, delivered: DataFrame) -> DataFrame:
    """`before` with the delivered values in place of its own, and the municipalities it lacked."""
    updated = update_by_key(before, delivered, ["istat"], MUNICIPALITY_COLUMNS[1:])
    return updated.unionByName(delivered.join(before, "istat", "left_anti"))


def provinces(records: DataFrame) -> DataFrame:
    """Clean provinces table: two-letter codes only ('NA' is a code), renamed in one projection."""
    kept = records.where(F.col("sigla").rlike("^[A-Z]{2}$"))
    return kept.select(F.col("sigla").alias("province"), F.col("provincia").alias("name"))


def latest_participation(updates: DataFrame) -> DataFrame:
    """Latest sporty_pop per istat; among updates at the same latest time the largest non-null wins."""
    order = F.struct("updated_at", F.col("sporty_pop").isNotNull(), "sporty_pop")
    return updates.groupBy("istat").agg(F.max_by("sporty_pop", order).alias("sporty_pop"))


def update_participation(municipalities_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Municipalities with sporty_pop set from the latest update; none gives NULL, unknown codes are ignored."""
    return municipalities_df.join(latest_participation(updates), "istat", "left")


def with_known_province(municipalities_df: DataFrame, provinces_df: DataFrame) -> DataFrame:
    """Municipalities whose province code is a known province, with the province's name."""
    p = provinces_df.select("province", F.col("name").alias("province_name"))
    return municipalities_df.join(p, "province").select("istat", "municipality", "province", "province_name", "region")


def municipality_addresses(municipalities_df: DataFrame, country: str = "Italy") -> DataFrame:
    """Postal-style lookup address of every municipality."""
    return municipalities_df.select(
        "istat", address("municipality", "province", "region", country=country).alias("address")
    )


def population_by_region(municipalities_df: DataFrame, by_key: bool = False) -> DataFrame:
    """Total population and number of municipalities per region (exact text, or region key)."""
    region = region_key("region") if by_key else F.col("region")
    return municipalities_df.groupBy(region.alias("region")).agg(
        F.sum("population").alias("population"),
        F.count("*").alias("municipalities"),
    )


def region_spellings(spark: SparkSession, *columns: DataFrame) -> DataFrame:
    """Every distinct spelling in the given one-column frames, with its canonical region key, empty text if none is left."""
    spellings = None
    for c in columns:
        one = c.select(F.col(c.columns[0]).alias("spelling"))
        spellings = one if spellings is None else spellings.unionByName(one)
    if spellings is None:
        return spark.createDataFrame([], "spelling string, region_key string")
    return spellings.where(F.col("spelling").isNotNull()).distinct().select(
        "spelling", F.coalesce(region_key("spelling"), F.lit("")).alias("region_key")
    )
