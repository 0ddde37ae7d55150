"""Sports facilities: regional counts and ratios, demand allocation, access usage."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportmeter.functions.numeric import floor_guarded, round_half_even
from sportmeter.functions.text import region_key

FACILITY_TYPES = ("fitness_centre", "sport_centre", "ice_rink", "stadium", "swimming_area", "swimming_pool")

# Fraction of the remaining demand handed to each facility type present, in this order; a type
# not listed (sport_centre) gets no demand.
ALLOCATION_RATES: tuple[tuple[str, float], ...] = (
    ("fitness_centre", 1 / 3),
    ("swimming_pool", 1 / 3),
    ("stadium", 1 / 3),
    ("swimming_area", 3 / 4),
    ("ice_rink", 1 / 5),
)
# Allocation passes repeat until at most this share of the demand is left.
ALLOCATION_REMAINDER = 0.1


def places_with_region(places: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Facilities of known municipalities, with the municipality's region and population."""
    m = municipalities.select(F.col("istat").alias("municipality"), "region", "population")
    return places.join(m, "municipality").select("id", "name", "typology", "municipality", "region", "population")


def facility_count_by_region(places: DataFrame, municipalities: DataFrame, by_key: bool = False) -> DataFrame:
    """Number of facilities of all types per region (exact text, or region key)."""
    joined = places_with_region(places, municipalities)
    region = region_key("region") if by_key else F.col("region")
    return joined.groupBy(region.alias("region")).agg(F.count("*").alias("facilities"))


def per_100k(count: Column, population: Column) -> Column:
    """count / population * 100000, NULL when population is NULL or 0."""
    return F.when(population != 0, count / population * F.lit(100000.0))


def facilities_per_100k(population: DataFrame, counts: DataFrame, digits: int = 2) -> DataFrame:
    """Facilities per 100,000 residents, every municipality's population counted once."""
    joined = population.select("region", "population").join(counts, "region")
    return joined.select(
        "region", "population", "facilities",
        round_half_even(per_100k(F.col("facilities"), F.col("population")), digits).alias("ratio"),
    )


def facilities_per_100k_joined(places: DataFrame, municipalities: DataFrame, by_key: bool = False,
                               digits: int = 2) -> DataFrame:
    """The original ratio: population summed over facility rows, so once per facility.

    Municipalities without facilities add nothing to the population.
    """
    joined = places_with_region(places, municipalities)
    region = region_key("region") if by_key else F.col("region")
    agg = joined.groupBy(region.alias("region")).agg(
        F.sum("population").alias("population"), F.count("*").alias("facilities")
    )
    return agg.select(
        "region", "population", "facilities",
        round_half_even(per_100k(F.col("facilities"), F.col("population")), digits).alias("ratio"),
    )


def facility_count_by_typology(places: DataFrame) -> DataFrame:
    """Facilities per (municipality, typology), every row counted, unknown municipalities included."""
    return places.groupBy("municipality", "typology").agg(F.count("*").alias("facilities"))


def distinct_facilities(places: DataFrame) -> DataFrame:
    """One row per distinct (municipality, id, typology)."""
    return places.select("municipality", "id", "typology").distinct()


def _allocation_shares(present: dict[str, Column]) -> dict[str, Column]:
    """Closed form of the repeated allocation passes for the present rated types.

    For k present types with rates r in the fixed order: q = prod(1 - r), n = ceil(ln 0.1 / ln q),
    w_i = r_i * prod over earlier present types of (1 - r_j), and
    share_i = w_i * (1 - q^n) / (1 - q) + q^n / k.
    """
    one = F.lit(1.0)
    keep = {t: F.when(present[t], F.lit(1.0 - r)).otherwise(one) for t, r in ALLOCATION_RATES}
    q = one
    prefix: dict[str, Column] = {}
    for t, _ in ALLOCATION_RATES:
        prefix[t] = q
        q = q * keep[t]
    k = sum((F.when(present[t], 1).otherwise(0) for t, _ in ALLOCATION_RATES), F.lit(0))
    n = F.ceil(F.try_divide(F.lit(math.log(ALLOCATION_REMAINDER)), F.log(q)))
    qn = F.pow(q, n)
    spread = F.try_divide(one - qn, one - q)
    shares = {}
    for t, r in ALLOCATION_RATES:
        shares[t] = F.when(present[t], F.lit(r) * prefix[t] * spread + F.try_divide(qn, k))
    return shares


def allocate_demand(places: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Split each municipality's expected daily facility demand over its facilities.

    total = sqrt(population * sporty_pop / 2) is split across the rated facility types present by
    the share rule, then evenly across the facilities of each type, rounding down. Unrated types
    and municipalities without a total get 0. The per-municipality type flags are a partial
    aggregate joined back on municipality; a municipality holding a large share of the facilities
    is one skewed join key, which adaptive execution splits.
    """
    rated = [t for t, _ in ALLOCATION_RATES]
    counts = places.groupBy("municipality").agg(
        *[F.count_if(F.col("typology") == F.lit(t)).alias(f"n_{t}") for t in rated]
    )
    present = {t: F.col(f"n_{t}") > 0 for t in rated}
    shares = _allocation_shares(present)
    m = municipalities.select(
        F.col("istat").alias("municipality"),
        F.sqrt(F.col("population") * F.col("sporty_pop") / F.lit(2.0)).alias("total"),
    )
    per_type = counts.join(m, "municipality").select(
        "municipality", "total",
        *[shares[t].alias(f"share_{t}") for t in rated],
        *[F.col(f"n_{t}") for t in rated],
    )
    joined = places.select("id", "municipality", "typology").join(per_type, "municipality")
    share = F.lit(None).cast("double")
    count = F.lit(None).cast("bigint")
    for t in rated:
        share = F.when(F.col("typology") == F.lit(t), F.col(f"share_{t}")).otherwise(share)
        count = F.when(F.col("typology") == F.lit(t), F.col(f"n_{t}")).otherwise(count)
    demand = floor_guarded(F.col("total") * share / count)
    return joined.select(
        "id", "municipality", "typology", F.coalesce(demand, F.lit(0)).cast("bigint").alias("demand")
    )


def typology_conflicts(access_docs: DataFrame, places: DataFrame) -> DataFrame:
    """Current access documents whose typology differs from the facility register's."""
    p = places.select("id", F.col("typology").alias("place_typology"))
    joined = access_docs.select("city_code", "id", "day", F.col("typology").alias("message_typology")).join(p, "id")
    return joined.where(F.col("message_typology") != F.col("place_typology")).select(
        "city_code", "id", "day", "message_typology", "place_typology"
    )


def total_accesses_by_region(access_docs: DataFrame, by_key: bool = False) -> DataFrame:
    """Sum of current accesses per region, each facility-day once; NULL region ignored."""
    region = region_key("region") if by_key else F.col("region")
    return access_docs.where(region.isNotNull()).groupBy(region.alias("region")).agg(
        F.sum("accesses").alias("total_accesses")
    )


def facility_utilisation(access_docs: DataFrame) -> DataFrame:
    """Per (region, typology): distinct facilities, facility-days, total and mean accesses.

    Distinct facilities come from a first aggregation on the facility itself, so no
    count-distinct expansion is needed and both steps combine on the map side.
    """
    per_facility = access_docs.where(F.col("region").isNotNull()).groupBy(
        "region", "typology", "city_code", "id"
    ).agg(
        F.count("*").alias("days"),
        F.sum("accesses").alias("total"),
        F.count("accesses").alias("n_acc"),
    )
    agg = per_facility.groupBy("region", "typology").agg(
        F.count("*").alias("facilities"),
        F.sum("days").alias("facility_days"),
        F.sum("total").alias("total_accesses"),
        F.sum("n_acc").alias("n_acc"),
    )
    return agg.select(
        "region", "typology", "facilities", "facility_days", "total_accesses",
        F.when(F.col("n_acc") > 0, F.col("total_accesses") / F.col("n_acc")).alias("mean_accesses"),
    )


def accesses_per_100k(total_accesses: DataFrame, population: DataFrame) -> DataFrame:
    """Accesses per 100,000 residents per region key; regions missing from either side dropped."""
    joined = total_accesses.join(population.select("region", "population"), "region")
    return joined.select(
        "region", "total_accesses", "population",
        per_100k(F.col("total_accesses"), F.col("population")).alias("rate"),
    )


def demand_vs_accesses(demand: DataFrame, access_docs: DataFrame) -> DataFrame:
    """Each facility's allocated daily demand against the accesses it reports per day.

    days_reported counts current access documents with a value; mean_accesses is their mean;
    utilisation = mean_accesses / demand, NULL when the demand is 0 or nothing was reported.
    Facilities with no documents are kept with NULL figures.
    """
    per_facility = access_docs.groupBy("id").agg(
        F.count("accesses").alias("days_reported"),
        F.avg("accesses").alias("mean_accesses"),
    )
    joined = demand.join(per_facility, "id", "left")
    return joined.select(
        "id", "municipality", "typology", "demand",
        F.coalesce(F.col("days_reported"), F.lit(0)).alias("days_reported"),
        "mean_accesses",
        F.when(F.col("demand") != 0, F.col("mean_accesses") / F.col("demand")).alias("utilisation"),
    )
