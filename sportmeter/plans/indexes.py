"""Regional activity indexes built from the indicator tables.

Every indicator is first aggregated to one row per region (or region-day); only these small
tables are scaled and joined, so the cost of an index is the cost of its aggregations. All
regions are matched on the canonical region key, which is also the output region.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportmeter.functions.numeric import round_half_even
from sportmeter.functions.text import region_key
from sportmeter.functions.time import midnight_seconds
from sportmeter.operators.activity import activity_means, activity_totals
from sportmeter.operators.facilities import (
    facilities_per_100k,
    facilities_per_100k_joined,
    facility_count_by_region,
    total_accesses_by_region,
)
from sportmeter.operators.geography import population_by_region
from sportmeter.operators.interest import daily_interest, last_day_interest
from sportmeter.operators.scaling import apply_bounds, fit_bounds, minmax_scale, zscore
from sportmeter.session import materialized

TOTALS = ("accesses", "steps", "squats", "pushups")


def _sum_in_order(cols: Sequence[str]) -> Column:
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total


def facility_ratio(places: DataFrame, municipalities: DataFrame, joined: bool = False) -> DataFrame:
    """Facilities per 100,000 residents per region key, rounded to 2 decimals; (region, ratio).

    By default every municipality's population counts once; with `joined` the population is
    summed over facility rows, as the original job did.
    """
    if joined:
        r = facilities_per_100k_joined(places, municipalities, by_key=True)
    else:
        pop = population_by_region(municipalities, by_key=True)
        counts = facility_count_by_region(places, municipalities, by_key=True)
        r = facilities_per_100k(pop, counts)
    return r.where(F.col("region").isNotNull() & F.col("ratio").isNotNull()).select("region", "ratio")


def daily_totals(access_docs: DataFrame, activity_summaries: DataFrame) -> DataFrame:
    """(day, region, accesses, steps, squats, pushups) for region-days having all four totals."""
    acc = total_accesses_by_day(access_docs)
    act = activity_totals(activity_summaries, by=("day",), by_key=True)
    four = acc.join(act, ["day", "region"]).select(
        "day", "region", "accesses",
        F.col("total_steps").alias("steps"), F.col("total_squats").alias("squats"),
        F.col("total_pushups").alias("pushups"),
    )
    return four.where(" AND ".join(f"{c} IS NOT NULL" for c in TOTALS))


def total_accesses_by_day(access_docs: DataFrame) -> DataFrame:
    """Sum of current accesses per (day, region key)."""
    keyed = access_docs.select("day", region_key("region").alias("region"), "accesses")
    return keyed.where(F.col("region").isNotNull()).groupBy("day", "region").agg(F.sum("accesses").alias("accesses"))


def overall_totals(access_docs: DataFrame, activity_summaries: DataFrame) -> DataFrame:
    """(region, accesses, steps, squats, pushups) over all days for regions having all four."""
    acc = total_accesses_by_region(access_docs, by_key=True).withColumnRenamed("total_accesses", "accesses")
    act = activity_totals(activity_summaries, by_key=True)
    four = acc.join(act, "region").select(
        "region", "accesses",
        F.col("total_steps").alias("steps"), F.col("total_squats").alias("squats"),
        F.col("total_pushups").alias("pushups"),
    )
    return four.where(" AND ".join(f"{c} IS NOT NULL" for c in TOTALS))


INDICATORS = ("ratio", "interest", *TOTALS)


def scaled_indicators(ratio: DataFrame, interest: DataFrame, totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The six min-max scaled indicators of every region (and `by`) that has them all.

    ratio and interest are scaled over their own tables (interest per `by` group and rounded to 2
    decimals; a constant column gives NULL); the four totals are scaled per `by` group over the
    regions having all four, a constant column giving 0.5.
    """
    ratio_s = minmax_scale(materialized(ratio), ["ratio"])
    interest_s = minmax_scale(interest, ["interest"], by=by, digits=2)
    totals_s = minmax_scale(totals if by else materialized(totals), list(TOTALS), by=by, constant=0.5)
    return totals_s.join(interest_s, [*by, "region"]).join(ratio_s, "region").select(*by, "region", *INDICATORS)


def six_indicator_index(ratio: DataFrame, interest: DataFrame, totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean of the six scaled indicators, added in the order of INDICATORS."""
    index = _sum_in_order(INDICATORS) / F.lit(float(len(INDICATORS)))
    return scaled_indicators(ratio, interest, totals, by).select(*by, "region", index.alias("activity_index"))


def index_sensitivity(scaled: DataFrame) -> DataFrame:
    """Every region's place in the index without each indicator in turn.

    Columns: region, left_out, index_without (mean of the other five scaled indicators), rank (by the whole
    index), rank_without and shift, positive where the region rises without the indicator. Equal
    values share the better place; a NULL mean has none.
    """
    index = _sum_in_order(INDICATORS) / F.lit(float(len(INDICATORS)))
    without = [F.struct(F.lit(c).alias("left_out"), (_sum_in_order([o for o in INDICATORS if o != c]) / F.lit(float(len(INDICATORS) - 1))).alias("index_without")) for c in INDICATORS]
    rows = scaled.select("region", index.alias("index"), F.inline(F.array(*without)))

    def place(score: str) -> Column:
        order = Window.partitionBy("left_out").orderBy(F.col(score).desc_nulls_last())
        return F.when(F.col(score).isNotNull(), F.rank().over(order)).cast("int")

    ranked = rows.withColumns({"rank": place("index"), "rank_without": place("index_without")})
    return ranked.select("region", "left_out", "index_without", "rank", "rank_without", (F.col("rank") - F.col("rank_without")).alias("shift"))


def index_revisions(first: DataFrame, current: DataFrame) -> DataFrame:
    """How far each region's daily index moved from its first version, NULL where a version lacks it."""
    both = first.withColumnRenamed("activity_index", "first_index").join(current.withColumnRenamed("activity_index", "current_index"), ["day", "region"], "full")
    return both.select("day", "region", "first_index", "current_index", round_half_even(F.col("current_index") - F.col("first_index"), 6).alias("revision"))


def activity_index(places: DataFrame, municipalities: DataFrame, exports: DataFrame, access_docs: DataFrame,
                   activity_summaries: DataFrame, joined_ratio: bool = False) -> DataFrame:
    """Index of every region over all history: (region, activity_index)."""
    return six_indicator_index(
        facility_ratio(places, municipalities, joined=joined_ratio),
        last_day_interest(exports),
        overall_totals(access_docs, activity_summaries),
    )


def activity_index_daily(places: DataFrame, municipalities: DataFrame, exports: DataFrame, access_docs: DataFrame,
                         activity_summaries: DataFrame) -> DataFrame:
    """Index of every region and day: (day, region, activity_index).

    The four totals and interest are scaled within each day; the facility ratio has no day and is
    scaled once over all regions.
    """
    return six_indicator_index(
        facility_ratio(places, municipalities),
        daily_interest(exports),
        daily_totals(access_docs, activity_summaries),
        by=("day",),
    )


def means_indicators(places: DataFrame, municipalities: DataFrame, exports: DataFrame, access_docs: DataFrame,
                     activity_summaries: DataFrame) -> DataFrame:
    """Raw indicators of the means-based index for regions having all six.

    Columns: region, squats, steps, pushups (mean quantity per reading), interest, ratio, accesses.
    """
    means = activity_means(activity_summaries, by_key=True).select(
        "region", F.col("mean_squats").alias("squats"), F.col("mean_steps").alias("steps"),
        F.col("mean_pushups").alias("pushups"),
    )
    acc = total_accesses_by_region(access_docs, by_key=True).withColumnRenamed("total_accesses", "accesses")
    joined = (
        means.join(last_day_interest(exports), "region")
        .join(facility_ratio(places, municipalities), "region")
        .join(acc, "region")
    )
    cols = ["squats", "steps", "pushups", "interest", "ratio", "accesses"]
    return materialized(joined.where(" AND ".join(f"{c} IS NOT NULL" for c in cols)).select("region", *cols))


def activity_index_means(indicators: DataFrame) -> DataFrame:
    """Means-based index: each indicator min-max scaled and rounded, the mean rounded; (region, activity_index)."""
    cols = ["squats", "steps", "pushups", "interest", "ratio", "accesses"]
    scaled = minmax_scale(indicators, cols, digits=2)
    index = round_half_even(_sum_in_order(cols) / F.lit(6.0), 2)
    return scaled.select("region", index.alias("activity_index"))


def indicator_report(indicators: DataFrame) -> DataFrame:
    """The means-based index next to the six raw indicators."""
    index = activity_index_means(indicators)
    return index.join(indicators, "region").select(
        "region",
        F.col("activity_index").alias("sportiness_index"),
        "steps", "squats", "pushups",
        F.col("accesses").alias("gym_accesses"),
        F.col("interest").alias("google_research"),
        F.col("ratio").alias("sport_facilities_per100k"),
    )


def activity_index_zscore(exports: DataFrame, activity_summaries: DataFrame) -> DataFrame:
    """Mean of four z-scores (mean steps, squats, push-ups per reading and interest), rounded."""
    means = activity_means(activity_summaries, by_key=True).select(
        "region", F.col("mean_steps").alias("steps"), F.col("mean_squats").alias("squats"),
        F.col("mean_pushups").alias("pushups"),
    )
    cols = ["steps", "squats", "pushups", "interest"]
    joined = means.join(last_day_interest(exports), "region")
    joined = materialized(joined.where(" AND ".join(f"{c} IS NOT NULL" for c in cols)))
    z = zscore(joined, cols, digits=2)
    index = round_half_even(_sum_in_order(cols) / F.lit(4.0), 2)
    return z.select("region", index.alias("activity_index"))


def frozen_scale_index(totals: DataFrame, bounds: DataFrame) -> DataFrame:
    """Four-total index of every region-day scaled with previously fitted bounds."""
    scaled = apply_bounds(totals, bounds, list(TOTALS))
    return scaled.select("day", "region", (_sum_in_order(list(TOTALS)) / F.lit(4.0)).alias("index4"))


def fit_reference_bounds(totals: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Min and max of the four totals over the region-days of a reference period."""
    ref = totals.where(F.col("day").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))))
    return fit_bounds(ref, list(TOTALS))


def index_snapshot(daily: DataFrame) -> DataFrame:
    """One result document per day: its UTC midnight and [{region: index}, ...] ordered by region.

    A day holds one entry per region, so collecting a day's entries is bounded by the regions.
    """
    entries = daily.groupBy("day").agg(
        F.sort_array(F.collect_list(F.struct("region", "activity_index"))).alias("e")
    )
    return entries.select(
        "day",
        midnight_seconds("day").alias("timestamp"),
        F.transform("e", lambda x: F.create_map(x["region"], x["activity_index"])).alias("result"),
    )


def index_map_table(index: DataFrame, shapes: DataFrame) -> DataFrame:
    """Each region's index with its boundary geometry (GeoJSON text unchanged)."""
    s = shapes.select(region_key("reg_name").alias("region"), "geometry")
    return index.join(s, "region").select("region", "activity_index", "geometry")
