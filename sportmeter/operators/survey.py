"""National activity survey: percentage rows, yearly scores, deviation and the regional baseline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sportmeter.functions.numeric import ceil_guarded, round_half_even
from sportmeter.functions.text import NON_REGION_FRAGMENTS, NORTHERN_FRAGMENTS, label_weight, region_key
from sportmeter.operators.scaling import fixed_range_scale
from sportmeter.operators.tables import conform_columns, exclude_by_keywords, filter_by_keywords
from sportmeter.sources.files import NUMBER

BASELINE_YEARS = (2020, 2021)
PERCENT_MEASURE = "HSC"
# Upper bound of a weighted score: 100 percent of people at the top weight 3.
SCORE_BOUND = 300.0

# Calibration of a 0-1 activity score into daily amounts: twice the reference amount of a fully
# active person, for steps (5296), push-ups (21) and squats (39).
STEPS_ANCHOR = 5296
PUSHUPS_ANCHOR = 21
SQUATS_ANCHOR = 39
# Three gym or pool visits per week, spread over the days of a week.
VISITS_PER_WEEK = 3

# Columns of the raw export and the names they have in the survey records.
RAW_COLUMNS = {"Territorio": "territorio", "Tipo dato": "tipo_dato", "MISURA_AVQ": "cod_misura", "TIME": "anno", "Value": "valore"}

BASELINE_COLUMNS = (
    "region", "activity_score", "activity_stdev", "daily_steps", "steps_stdev", "daily_pushups", "pushups_stdev",
    "daily_squats", "squats_stdev", "daily_gym", "gym_std", "daily_swim", "swim_std",
)


def percent_rows(survey: DataFrame, years: Sequence[int] = BASELINE_YEARS, measure: str = PERCENT_MEASURE,
                 weights: Mapping[str, int] | None = None) -> DataFrame:
    """Percentage rows of the chosen years with each answer label's weight; unknown labels raise."""
    kept = survey.where(F.col("anno").isin(*years) & (F.col("cod_misura") == F.lit(measure)))
    return kept.select(
        F.col("territorio").alias("territory"),
        F.col("anno").alias("year"),
        F.col("tipo_dato").alias("label"),
        F.col("valore").alias("value"),
        label_weight("tipo_dato", weights).alias("weight"),
    )


def yearly_score(rows: DataFrame, digits: int = 3) -> DataFrame:
    """Score per territory and year: sum(value * weight) / 300, NULL values skipped, rounded half-even."""
    agg = rows.groupBy("territory", "year").agg(
        F.coalesce(F.sum(F.col("value") * F.col("weight")), F.lit(0.0)).alias("weighted")
    )
    return agg.select("territory", "year", round_half_even(fixed_range_scale("weighted", 0, SCORE_BOUND), digits).alias("score"))


def score_stats(scores: DataFrame, years: Sequence[int] = BASELINE_YEARS) -> DataFrame:
    """Mean score over the years and the population deviation, rounded up to 3 decimals.

    A territory lacking one of the years gets NULL for both.
    """
    agg = scores.where(F.col("year").isin(*years)).groupBy("territory").agg(
        F.count_distinct("year").alias("n_years"),
        F.avg("score").alias("mean"),
        F.stddev_pop("score").alias("sd"),
    )
    complete = F.col("n_years") == F.lit(len(set(years)))
    return agg.select(
        "territory",
        F.when(complete, F.col("mean")).alias("score"),
        F.when(complete, ceil_guarded("sd", 3)).alias("score_sd"),
    )


def impute_zero_deviation(stats: DataFrame) -> DataFrame:
    """Replace a zero deviation with w * score, w the mean relative deviation of the others.

    w = mean(score_sd / score) over territories with a non-zero deviation and score, rounded up to
    2 decimals. Every deviation is then rounded half-even to 3 decimals; NULL stays NULL.
    """
    rel = F.when((F.col("score_sd") != 0) & (F.col("score") != 0), F.col("score_sd") / F.col("score"))
    w = stats.agg(ceil_guarded(F.avg(rel), 2).alias("w"))
    joined = stats.join(F.broadcast(w))
    sd = F.when(F.col("score_sd") == 0, F.col("w") * F.col("score")).otherwise(F.col("score_sd"))
    return joined.select("territory", "score", round_half_even(sd, 3).alias("score_sd"))


def top_territories(stats: DataFrame, n: int = 5) -> DataFrame:
    """The n territories with the highest mean score (NULL last, ties by name), with their rank.

    The ordering is a top-k (`orderBy` + `limit`), so only n rows per task are kept; the rank is
    then numbered over those n rows.
    """
    order = [F.col("score").desc_nulls_last(), F.col("territory").asc()]
    top = stats.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "territory", "score")


def survey_validation(survey: DataFrame, measure: str = PERCENT_MEASURE, low: float = 99.5,
                      high: float = 100.5) -> DataFrame:
    """Per territory and year: answer labels, NULL values and the percentage total, with an ok flag."""
    rows = survey.where(F.col("cod_misura") == F.lit(measure))
    agg = rows.groupBy(F.col("territorio").alias("territory"), F.col("anno").alias("year")).agg(
        F.count_distinct("tipo_dato").alias("labels"),
        F.count_if(F.col("valore").isNull()).alias("nulls"),
        F.sum("valore").alias("total"),
    )
    ok = (F.col("labels") == 4) & (F.col("nulls") == 0) & F.col("total").between(low, high)
    return agg.select("territory", "year", "labels", "nulls", "total", F.coalesce(ok, F.lit(False)).alias("ok"))


def survey_rows(raw: DataFrame) -> DataFrame:
    """Survey records from the text columns of the raw export; repeated rows count once, a value that is no number is NULL."""
    renamed = conform_columns(raw.distinct(), RAW_COLUMNS)
    return renamed.withColumns({"anno": F.col("anno").try_cast("int"), "valore": F.when(F.col("valore").rlike(NUMBER), F.col("valore").try_cast("double"))})


def northern_ranking(scores: DataFrame, fragments: Sequence[str] = NORTHERN_FRAGMENTS) -> DataFrame:
    """The northern territories of each year by score, highest first, equal scores by name."""
    order = Window.partitionBy("year").orderBy(F.desc("score"), "territory")
    northern = filter_by_keywords(scores, "territory", fragments)
    return northern.select("year", F.row_number().over(order).cast("int").alias("rank"), "territory", "score")


def regions_only(df: DataFrame, column: str = "territory", fragments: Sequence[str] = NON_REGION_FRAGMENTS) -> DataFrame:
    """Drop territories whose lower-cased name contains a non-region fragment (accents kept)."""
    return exclude_by_keywords(df, column, fragments)


def calibrate(imputed: DataFrame) -> DataFrame:
    """The 13-column baseline from score s and deviation d, keyed by region key.

    Daily steps, push-ups and squats are rint(s * 2a) with the anchors above, deviations rint(d * 2a)
    with +1 for push-ups and squats. Gym and pool visits per day are round2(s * 6 / 7), deviations
    round2(round4(d * 6 / 7) + 1/7).
    """
    s, d = F.col("score"), F.col("score_sd")
    # A score of 1 stands for twice the weekly visits, spread over the 7 days of a week.
    weekly = 2 * VISITS_PER_WEEK
    visits = round_half_even(s * F.lit(weekly) / F.lit(7), 2)
    visits_sd = round_half_even(round_half_even(d * F.lit(weekly) / F.lit(7), 4) + F.lit(1 / 7), 2)
    return imputed.select(
        region_key("territory").alias("region"),
        s.alias("activity_score"),
        d.alias("activity_stdev"),
        round_half_even(s * F.lit(2 * STEPS_ANCHOR)).alias("daily_steps"),
        round_half_even(d * F.lit(2 * STEPS_ANCHOR)).alias("steps_stdev"),
        round_half_even(s * F.lit(2 * PUSHUPS_ANCHOR)).alias("daily_pushups"),
        (round_half_even(d * F.lit(2 * PUSHUPS_ANCHOR)) + 1).alias("pushups_stdev"),
        round_half_even(s * F.lit(2 * SQUATS_ANCHOR)).alias("daily_squats"),
        (round_half_even(d * F.lit(2 * SQUATS_ANCHOR)) + 1).alias("squats_stdev"),
        visits.alias("daily_gym"),
        visits_sd.alias("gym_std"),
        visits.alias("daily_swim"),
        visits_sd.alias("swim_std"),
    )


def regional_baseline(survey: DataFrame, years: Sequence[int] = BASELINE_YEARS) -> DataFrame:
    """Expected daily activity per region from the survey waves.

    Imputation runs over all territories, macro-areas included, before non-regions are dropped.
    """
    stats = score_stats(yearly_score(percent_rows(survey, years)), years)
    imputed = impute_zero_deviation(stats)
    return calibrate(regions_only(imputed)).select(*BASELINE_COLUMNS)
