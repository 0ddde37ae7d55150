"""Batch jobs over one data folder; each takes (spark, folder) and returns its result DataFrame.

Jobs that store a table write it under a new run folder of the session's shared root and return
the stored rows read back, so the returned frame is what a later job would read. Jobs that keep a
table over several runs also take `root`, the folder that holds it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportmeter.functions.text import region_key
from sportmeter.operators import activity as act
from sportmeter.operators import coverage
from sportmeter.operators import documents as docs
from sportmeter.operators import facilities as fac
from sportmeter.operators import geography as geo
from sportmeter.operators import ranking
from sportmeter.operators import spatial
from sportmeter.operators import survey as srv
from sportmeter.operators.interest import search_interest_long as interest_long
from sportmeter.plans import indexes as idx
from sportmeter.plans.inputs import Inputs
from sportmeter.session import materialized, run_folder
from sportmeter.sources import sinks
from sportmeter.sources.files import csv_rows
from sportmeter.sources.messages import message_rejects as rejects_of
from sportmeter.sources.tables import read_table_or_empty
from sportmeter.sources.versions import add_version

EVENT_FIRST_DAY = "2022-08-01"
EVENT_LAST_DAY = "2022-09-01"
REFERENCE_WEEK = ("2022-08-01", "2022-08-07")
RUN_DAY = "2022-09-01"


# Dimensions -------------------------------------------------------------------------------------

def geography_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean municipalities and provinces; both are stored, the municipalities returned."""
    i = Inputs(spark, folder)
    out = run_folder(spark, "geography")
    sinks.write_table(i.municipalities(), os.path.join(out, "municipalities"))
    sinks.write_table(i.provinces(), os.path.join(out, "provinces"))
    return spark.read.parquet(os.path.join(out, "municipalities"))


def province_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Clean provinces table, stored and read back."""
    out = os.path.join(run_folder(spark, "provinces"), "provinces")
    sinks.write_table(Inputs(spark, folder).provinces(), out)
    return spark.read.parquet(out)


def participation_update(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities with sporty_pop from the latest updates, stored as a new table version."""
    out = os.path.join(run_folder(spark, "municipalities"), "version=participation")
    sinks.write_table(Inputs(spark, folder).municipalities_with_participation(), out)
    return spark.read.parquet(out)


def municipalities_known_province(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities whose province code is a known province, with the province name."""
    i = Inputs(spark, folder)
    return geo.with_known_province(i.municipalities(), i.provinces())


def municipality_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup address of every municipality: name, province, region, country."""
    return geo.municipality_addresses(Inputs(spark, folder).municipalities())


def region_name_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Every region spelling found in the sources with its canonical region key."""
    t = Inputs(spark, folder).tables
    records = t.municipality_records.where(F.trim("regione") != "").select("regione")
    return geo.region_spellings(
        spark, records, t.survey_records.select("territorio"), t.search_interest.select("region"),
        t.region_shapes.select("reg_name"),
    )


def population_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Total population and number of municipalities per region (exact text)."""
    return geo.population_by_region(Inputs(spark, folder).municipalities())


# Facilities -------------------------------------------------------------------------------------

def places_with_region(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities of known municipalities with the municipality's region and population."""
    i = Inputs(spark, folder)
    return fac.places_with_region(i.tables.sport_places, i.municipalities())


def facility_count_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Number of facilities of all types per region."""
    i = Inputs(spark, folder)
    return fac.facility_count_by_region(i.tables.sport_places, i.municipalities())


def facilities_per_100k(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities per 100,000 residents per region, each municipality's population once."""
    i = Inputs(spark, folder)
    m = i.municipalities()
    return fac.facilities_per_100k(geo.population_by_region(m), fac.facility_count_by_region(i.tables.sport_places, m))


def facilities_per_100k_joined(spark: SparkSession, folder: str) -> DataFrame:
    """The original ratio: population summed over facility rows."""
    i = Inputs(spark, folder)
    return fac.facilities_per_100k_joined(i.tables.sport_places, i.municipalities())


def facility_count_by_typology(spark: SparkSession, folder: str) -> DataFrame:
    """Facilities per municipality and type, unknown municipalities included."""
    return fac.facility_count_by_typology(Inputs(spark, folder).tables.sport_places)


def distinct_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """One row per facility with its municipality and type."""
    return fac.distinct_facilities(Inputs(spark, folder).tables.sport_places)


def facility_demand_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Expected daily demand of each municipality split over its facilities."""
    i = Inputs(spark, folder)
    return fac.allocate_demand(i.tables.sport_places, i.municipalities_with_participation())


def facility_demand_vs_accesses(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated daily demand of every facility against its reported accesses."""
    i = Inputs(spark, folder)
    demand = fac.allocate_demand(i.tables.sport_places, i.municipalities_with_participation())
    return fac.demand_vs_accesses(demand, i.access_documents())


def typology_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Current access documents whose facility type disagrees with the register."""
    i = Inputs(spark, folder)
    return fac.typology_conflicts(i.access_documents(), i.tables.sport_places)


def facility_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Facility-days, total and mean accesses per region and facility type."""
    return fac.facility_utilisation(Inputs(spark, folder).access_documents())


def total_accesses_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Total current accesses per region (exact text), each facility-day once."""
    return fac.total_accesses_by_region(Inputs(spark, folder).access_documents())


def accesses_per_100k(spark: SparkSession, folder: str) -> DataFrame:
    """Accesses per 100,000 residents per region key over the whole period."""
    i = Inputs(spark, folder)
    totals = fac.total_accesses_by_region(i.access_documents(), by_key=True)
    pop = geo.population_by_region(i.municipalities(), by_key=True).where(F.col("region").isNotNull())
    return fac.accesses_per_100k(totals, pop)


# Map data ---------------------------------------------------------------------------------------

def places_from_map(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Facility rows from map features, appended to the places table `<root>/places` and read back.

    Features that the table already holds are not appended again.
    """
    t = Inputs(spark, folder).tables
    out = os.path.join(root or run_folder(spark, "places"), "places")
    places = spatial.places_from_map(t.map_features, t.area_shapes)
    stored = read_table_or_empty(spark, out, places.schema)
    sinks.append_table(places.join(stored, "feature_id", "left_anti"), out)
    return spark.read.schema(places.schema).parquet(out)


def feature_area_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The municipality containing every map feature, NULL when none does."""
    t = Inputs(spark, folder).tables
    return spatial.assign_features(t.map_features, t.area_shapes)


# Documents --------------------------------------------------------------------------------------

def activity_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current activity documents, stored as the next version of `<root>/activities` and read back.

    One document is kept for each key, so messages that arrive again change nothing.
    """
    return add_version(Inputs(spark, folder).activity_documents(), os.path.join(root or run_folder(spark, "current"), "activities"))


def access_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current access documents, stored as the next version of `<root>/facilities` and read back."""
    current = Inputs(spark, folder).access_documents().drop("last_arrival")
    return add_version(current, os.path.join(root or run_folder(spark, "current"), "facilities"))


def stored_activities_by_type(spark: SparkSession, folder: str, activity_type: str | None = "squats") -> DataFrame:
    """Stored current activity documents of one type (all types with None)."""
    return docs.activity_documents_of_type(Inputs(spark, folder).activity_documents(), activity_type)


def readings_flat(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reading of every current activity document, with its position."""
    return docs.flatten_readings(Inputs(spark, folder).activity_documents())


def nest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Flat readings packed back into one sorted activity array per document key."""
    return docs.nest_readings(docs.flatten_readings(Inputs(spark, folder).activity_documents()))


def municipality_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Reading count and quantity statistics of every current activity document."""
    return docs.municipality_activity_daily(Inputs(spark, folder).activity_summaries())


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality, day and type combinations of the event period with no document."""
    i = Inputs(spark, folder)
    return docs.coverage_gaps(i.municipalities(), i.activity_summaries(), EVENT_FIRST_DAY, EVENT_LAST_DAY)


def event_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Store key of every current activity and access document."""
    i = Inputs(spark, folder)
    return docs.event_keys(i.activity_summaries(), i.access_documents())


def event_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Current documents as keyed JSON messages, published to a folder sink and returned."""
    i = Inputs(spark, folder)
    messages = docs.republish_messages(i.activity_documents(), i.access_documents())
    out = os.path.join(run_folder(spark, "republish"), "messages")
    sinks.publish_events(messages, out, fmt="parquet")
    return spark.read.parquet(out).select("topic", F.col("key").alias("msg_key"), "value")


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed messages of both topics, stored in the rejects table and read back."""
    t = Inputs(spark, folder).tables
    out = os.path.join(run_folder(spark, "rejects"), "rejects")
    sinks.write_table(rejects_of(t.activity_messages, t.access_messages), out)
    return spark.read.parquet(out)


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, documents, extra versions and worst delay per topic and event day."""
    i = Inputs(spark, folder)
    return docs.delivery_report(i.activity_log(), i.access_log())


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Current documents per topic and day, and how many got their value two days late."""
    i = Inputs(spark, folder)
    return docs.late_arrivals(i.activity_summaries(), i.access_documents())


# Activity indicators ----------------------------------------------------------------------------

def total_activity_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Total steps, squats and push-ups per region (exact text), regions with any reading."""
    return act.activity_totals(Inputs(spark, folder).activity_summaries(), with_readings=True)


def mean_activity_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Mean quantity per reading of each activity type per region (exact text)."""
    return act.activity_means(Inputs(spark, folder).activity_summaries(), with_readings=True)


def regional_means_export(spark: SparkSession, folder: str) -> DataFrame:
    """Mean steps, squats and push-ups per reading per region, exported as headed CSV."""
    means = act.activity_means(Inputs(spark, folder).activity_summaries(), with_readings=True).select(
        "region", F.col("mean_steps").alias("steps"), F.col("mean_squats").alias("squats"),
        F.col("mean_pushups").alias("pushups"),
    )
    out = os.path.join(run_folder(spark, "export"), "regional_means")
    sinks.export_csv(means, out)
    return spark.read.schema("region string, steps double, squats double, pushups double").option(
        "header", "true"
    ).csv(out)


def activity_totals_completed(spark: SparkSession, folder: str) -> DataFrame:
    """Daily activity totals per region as if every municipality had reported."""
    i = Inputs(spark, folder)
    return coverage.completed_totals(i.municipalities(), i.activity_summaries(), EVENT_FIRST_DAY, EVENT_LAST_DAY)


def region_participation_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each region's expected active residents who sent no steps reading, per day."""
    i = Inputs(spark, folder)
    expected = expected_activity(i.municipalities_with_participation(), i.baseline())
    return coverage.participation_gap(expected, coverage.reporting_devices(i.activity_log()), EVENT_FIRST_DAY, EVENT_LAST_DAY)


def device_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices per day and region, exact for small counts."""
    return act.distinct_devices(Inputs(spark, folder).activity_documents())


def steps_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Reading count and approximate median and 90th percentile of steps per region."""
    return act.steps_quantiles(Inputs(spark, folder).activity_documents())


def municipality_expected_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected active residents of each municipality with its region's targets."""
    i = Inputs(spark, folder)
    return expected_activity(i.municipalities_with_participation(), i.baseline())


def expected_activity(municipalities_df: DataFrame, baseline: DataFrame) -> DataFrame:
    """Expected active residents of each municipality and its region's daily targets."""
    participants = F.round(F.col("population") * F.col("sporty_pop") / F.lit(2.0)).cast("bigint")
    m = municipalities_df.select(
        "istat", region_key("region").alias("region"), participants.alias("participants")
    )
    b = baseline.select(
        "region", "daily_steps", "steps_stdev", "daily_pushups", "pushups_stdev", "daily_squats", "squats_stdev"
    )
    joined = m.join(b, "region")
    return joined.select(
        "istat", "region", "participants",
        F.rint(F.col("participants") * F.lit(0.078)).cast("bigint").alias("strength_participants"),
        "daily_steps", "steps_stdev", "daily_pushups", "pushups_stdev", "daily_squats", "squats_stdev",
    )


def participation_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily steps readings per region against its expected active residents."""
    i = Inputs(spark, folder)
    expected = expected_activity(i.municipalities_with_participation(), i.baseline())
    return act.participation_rate_daily(i.activity_summaries(), expected)


def observed_vs_expected_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Observed mean steps per reading per region against the survey baseline."""
    i = Inputs(spark, folder)
    return act.observed_vs_expected(i.activity_summaries(), i.baseline())


# Survey -----------------------------------------------------------------------------------------

def survey_percent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage rows of the baseline waves with each answer's weight."""
    return srv.percent_rows(Inputs(spark, folder).tables.survey_records)


def survey_yearly_score(spark: SparkSession, folder: str) -> DataFrame:
    """Activity score per survey territory and year on a 0-1 scale."""
    return srv.yearly_score(srv.percent_rows(Inputs(spark, folder).tables.survey_records))


def _score_stats(spark: SparkSession, folder: str) -> DataFrame:
    return srv.score_stats(srv.yearly_score(srv.percent_rows(Inputs(spark, folder).tables.survey_records)))


def survey_score_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and rounded-up population deviation per territory over the waves."""
    return _score_stats(spark, folder)


def survey_deviation_imputed(spark: SparkSession, folder: str) -> DataFrame:
    """Score deviations with zeros replaced by the mean relative deviation times the score."""
    return srv.impute_zero_deviation(_score_stats(spark, folder))


def survey_top_territories(spark: SparkSession, folder: str) -> DataFrame:
    """The five survey territories with the highest mean score."""
    return srv.top_territories(_score_stats(spark, folder))


def northern_survey_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Northern territories of each wave by activity score, from the raw survey files."""
    raw = csv_rows(Inputs(spark, folder).tables.survey_files, srv.RAW_COLUMNS)
    return srv.northern_ranking(srv.yearly_score(srv.percent_rows(srv.survey_rows(raw))))


def survey_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per territory and year: answer labels, missing values, percentage total and a check."""
    return srv.survey_validation(Inputs(spark, folder).tables.survey_records)


def regional_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The 13-column baseline table, written in one pass and read back."""
    out = os.path.join(run_folder(spark, "baseline"), "sport_activity")
    sinks.write_table(Inputs(spark, folder).baseline(), out)
    return spark.read.parquet(out)


def search_interest_long(spark: SparkSession, folder: str) -> DataFrame:
    """Search interest as one row per day, region and keyword, low volume as 0."""
    return interest_long(Inputs(spark, folder).tables.search_interest)


# Indexes ----------------------------------------------------------------------------------------

def _index_inputs(spark: SparkSession, folder: str) -> tuple[Inputs, DataFrame]:
    i = Inputs(spark, folder)
    return i, i.municipalities()


def activity_index(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: every region's index over all history, stored as the index result and returned."""
    out = os.path.join(run_folder(spark, "index"), "overall")
    sinks.write_table(activity_index_frame(spark, folder), out)
    return spark.read.parquet(out)


def activity_index_frame(spark: SparkSession, folder: str, joined_ratio: bool = False) -> DataFrame:
    """The flagship index as a lazy frame (not stored)."""
    i, m = _index_inputs(spark, folder)
    return idx.activity_index(
        i.tables.sport_places, m, i.tables.search_interest, i.access_documents(), i.activity_summaries(),
        joined_ratio=joined_ratio,
    )


def activity_index_joined_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship index with the original per-facility population ratio."""
    return activity_index_frame(spark, folder, joined_ratio=True)


def activity_index_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The activity index of every region and day."""
    i, m = _index_inputs(spark, folder)
    return idx.activity_index_daily(
        i.tables.sport_places, m, i.tables.search_interest, i.access_documents(), i.activity_summaries()
    )


def index_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """First published and current daily index of every region, and how far late messages moved it.

    The first version counts only messages that arrived within two days.
    """
    i, m = _index_inputs(spark, folder)
    activity, access = materialized(docs.activity_versions(i.activity_log())), materialized(docs.access_versions(i.access_log()))
    first, current = (
        idx.activity_index_daily(i.tables.sport_places, m, i.tables.search_interest, docs.version_of(access, v), docs.version_of(activity, v))
        for v in ("then", "now")
    )
    return idx.index_revisions(first, current)


def index_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """How each region's place in the flagship index depends on any one indicator."""
    i, m = _index_inputs(spark, folder)
    scaled = idx.scaled_indicators(
        idx.facility_ratio(i.tables.sport_places, m), idx.last_day_interest(i.tables.search_interest),
        idx.overall_totals(i.access_documents(), i.activity_summaries()),
    )
    return idx.index_sensitivity(materialized(scaled))


def _means_indicators(spark: SparkSession, folder: str) -> DataFrame:
    i, m = _index_inputs(spark, folder)
    return idx.means_indicators(
        i.tables.sport_places, m, i.tables.search_interest, i.access_documents(), i.activity_summaries()
    )


def activity_index_means(spark: SparkSession, folder: str) -> DataFrame:
    """The means-based index with every term rounded."""
    return idx.activity_index_means(_means_indicators(spark, folder))


def indicator_report(spark: SparkSession, folder: str) -> DataFrame:
    """Means-based index with its raw indicators, written as the report table and read back."""
    out = os.path.join(run_folder(spark, "report"), "indicator_report")
    sinks.write_table(idx.indicator_report(_means_indicators(spark, folder)), out)
    return spark.read.parquet(out)


def activity_index_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of four z-scores: mean steps, squats, push-ups per reading and interest."""
    i = Inputs(spark, folder)
    return idx.activity_index_zscore(i.tables.search_interest, i.activity_summaries())


def index_snapshot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One result document per day, stored in `<root>/results` (a rerun replaces the day) and read back."""
    out = os.path.join(root or run_folder(spark, "results"), "results")
    sinks.write_index_snapshot(idx.index_snapshot(activity_index_daily(spark, folder)), out)
    return spark.read.parquet(out).select("day", "timestamp", "result")


def index_map_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's flagship index with its boundary geometry."""
    t = Inputs(spark, folder).tables
    return idx.index_map_table(activity_index_frame(spark, folder), t.region_shapes)


def index_rank_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The five most active regions of each day by daily index."""
    return ranking.top_per_day(activity_index_daily(spark, folder), 5)


def index_rank_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's daily rank and its change from the previous calendar day."""
    return ranking.rank_movement(activity_index_daily(spark, folder))


def index_rolling_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's daily index averaged over the trailing seven calendar days."""
    return ranking.rolling_mean(activity_index_daily(spark, folder), 7)


def frozen_scale_index(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Score every day with the four total scalers fitted on the reference week.

    The bounds are stored in `<root>/bounds`; a later run with the same root scores with these.
    """
    i = Inputs(spark, folder)
    totals = materialized(idx.daily_totals(i.access_documents(), i.activity_summaries()))
    out = os.path.join(root or run_folder(spark, "scalers"), "bounds")
    fitted = idx.fit_reference_bounds(totals, *REFERENCE_WEEK)
    if read_table_or_empty(spark, out, fitted.schema).isEmpty():
        sinks.append_table(fitted, out)
    return idx.frozen_scale_index(totals, spark.read.schema(fitted.schema).parquet(out))
