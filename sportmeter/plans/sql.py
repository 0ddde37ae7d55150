"""Reference SQL (DuckDB dialect) stating what the jobs return, over the raw input tables.

Each query is the shared building blocks it needs, as common table expressions, followed by its
own SELECT. The statements re-derive everything from the raw tables, message validity included
(with DuckDB's JSON functions rather than Spark's parser), so they are an independent check of
the jobs. Queries whose result is approximate or free-form (sketch estimates, published JSON
text, streaming runs checked against their batch results) have no statement here.
"""

from __future__ import annotations


def region_key(c: str) -> str:
    """SQL text of the canonical region key of column `c`."""
    return (
        f"nullif(lower(trim(regexp_replace(replace(split_part({c}, '/', 1), '-', ' '), ' +', ' ', 'g'))), '')"
    )


def round_even(x: str, digits: int) -> str:
    scale = 10**digits
    return f"(round_even(({x}) * {scale}, 0) / {scale} + 0.0)"


def ceil_up(x: str, digits: int) -> str:
    scale = 10**digits
    return f"(ceil(round(({x}) * {scale}, 6)) / {scale})"


def day_of(epoch: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(({epoch}) / 86400) AS INTEGER))"


def unix_date(day: str) -> str:
    return f"(({day}) - DATE '1970-01-01')"


# Building blocks: name -> (dependencies, body).
BLOCKS: dict[str, tuple[tuple[str, ...], str]] = {}


def block(name: str, deps: tuple[str, ...], body: str) -> None:
    BLOCKS[name] = (deps, body)


block("coords", (), """
    SELECT TRY_CAST(istat AS BIGINT) AS istat,
           arg_min(TRY_CAST(lat AS DOUBLE), istat) AS lat,
           arg_min(TRY_CAST(lng AS DOUBLE), istat) AS lng
    FROM city_coords
    WHERE TRY_CAST(istat AS BIGINT) IS NOT NULL
    GROUP BY 1
""")

block("municipalities", ("coords",), """
    SELECT CAST(r.istat AS BIGINT) AS istat, r.comune AS municipality, r.provincia AS province,
           CASE WHEN CAST(r.istat AS BIGINT) = 1000002 THEN 'Piana Verde' ELSE r.regione END AS region,
           TRY_CAST(r.residenti AS BIGINT) AS population, c.lat, c.lng
    FROM municipality_records r
    LEFT JOIN coords c ON c.istat = CAST(r.istat AS BIGINT)
    WHERE regexp_full_match(r.istat, '[0-9]+')
""")

block("provinces", (), """
    SELECT sigla AS province, provincia AS name
    FROM province_records
    WHERE regexp_full_match(sigla, '[A-Z]{2}')
""")

block("latest_participation", (), """
    SELECT istat,
           arg_max_null(sporty_pop, (updated_at, sporty_pop IS NOT NULL, coalesce(sporty_pop, -1e308))) AS sporty_pop
    FROM participation_updates
    GROUP BY istat
""")

block("municipalities_participation", ("municipalities", "latest_participation"), """
    SELECT m.*, p.sporty_pop
    FROM municipalities m LEFT JOIN latest_participation p USING (istat)
""")

block("activity_parsed", (), """
    SELECT kafka_partition, kafka_offset, broker_ts, value,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
    FROM activity_messages
""")

block("activity_valid", ("activity_parsed",), f"""
    SELECT DISTINCT kafka_partition, kafka_offset, broker_ts,
           CAST(json_extract(j, '$.timestamp') AS DOUBLE) AS "timestamp",
           {day_of("CAST(json_extract(j, '$.timestamp') AS DOUBLE)")} AS day,
           CAST(json_extract(j, '$.city_code') AS BIGINT) AS city_code,
           json_extract_string(j, '$.type') AS type,
           json_extract_string(j, '$.region') AS region,
           from_json(json_extract(j, '$.activity'), '[{{"device": "VARCHAR", "quantity": "BIGINT"}}]') AS activity
    FROM activity_parsed
    WHERE j IS NOT NULL
      AND json_type(j, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND json_type(j, '$.city_code') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract(j, '$.city_code') AS BIGINT) IS NOT NULL
      AND json_type(j, '$.type') = 'VARCHAR'
      AND coalesce(json_type(j, '$.region'), 'NULL') IN ('NULL', 'VARCHAR')
      AND json_type(j, '$.activity') = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(j, '$.activity[*]'),
              lambda e: json_type(e) = 'OBJECT' AND json_type(e, '$.device') = 'VARCHAR'
                   AND json_type(e, '$.quantity') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract(e, '$.quantity') AS BIGINT) IS NOT NULL)), true)
""")

block("access_parsed", (), """
    SELECT kafka_partition, kafka_offset, broker_ts, value,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
    FROM access_messages
""")

block("access_valid", ("access_parsed",), f"""
    SELECT DISTINCT kafka_partition, kafka_offset, broker_ts,
           CAST(json_extract(j, '$.timestamp') AS DOUBLE) AS "timestamp",
           {day_of("CAST(json_extract(j, '$.timestamp') AS DOUBLE)")} AS day,
           CAST(json_extract(j, '$.city_code') AS BIGINT) AS city_code,
           CAST(json_extract(j, '$.id') AS BIGINT) AS id,
           json_extract_string(j, '$.typology') AS typology,
           json_extract_string(j, '$.region') AS region,
           CAST(json_extract(j, '$.accesses') AS DOUBLE) AS accesses
    FROM access_parsed
    WHERE j IS NOT NULL
      AND json_type(j, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND json_type(j, '$.city_code') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract(j, '$.city_code') AS BIGINT) IS NOT NULL
      AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract(j, '$.id') AS BIGINT) IS NOT NULL
      AND json_type(j, '$.typology') = 'VARCHAR'
      AND coalesce(json_type(j, '$.region'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(j, '$.accesses'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
""")

block("activity_docs", ("activity_valid",), """
    SELECT city_code, day, type,
           arg_min_null(region, (broker_ts, kafka_partition, kafka_offset)) AS region,
           arg_max_null(activity, (broker_ts, kafka_partition, kafka_offset)) AS activity,
           max(broker_ts) AS last_arrival
    FROM activity_valid
    GROUP BY city_code, day, type
""")

block("doc_sums", ("activity_docs",), """
    SELECT city_code, day, type, region, len(activity) AS n,
           CASE WHEN len(activity) > 0 THEN list_sum(list_transform(activity, lambda x: x.quantity)) END AS total,
           list_min(list_transform(activity, lambda x: x.quantity)) AS min_q,
           list_max(list_transform(activity, lambda x: x.quantity)) AS max_q,
           last_arrival
    FROM activity_docs
""")

block("access_docs", ("access_valid",), """
    SELECT city_code, id, day,
           arg_min_null(typology, (broker_ts, kafka_partition, kafka_offset)) AS typology,
           arg_min_null(region, (broker_ts, kafka_partition, kafka_offset)) AS region,
           arg_max_null(accesses, (broker_ts, kafka_partition, kafka_offset)) AS accesses,
           max(broker_ts) AS last_arrival
    FROM access_valid
    GROUP BY city_code, id, day
""")

block("readings", ("activity_docs",), """
    SELECT city_code, day, type, region, CAST(generate_subscripts(activity, 1) - 1 AS INTEGER) AS pos,
           unnest(activity, recursive := true)
    FROM activity_docs
""")

block("keyed_sums", ("doc_sums",), f"""
    SELECT day, {region_key("region")} AS region, type, n, total
    FROM doc_sums
    WHERE type IN ('steps', 'squats', 'pushups') AND {region_key("region")} IS NOT NULL
""")

block("population_key", ("municipalities",), f"""
    SELECT {region_key("region")} AS region, sum(population) AS population
    FROM municipalities GROUP BY 1
""")

block("ratio", ("municipalities", "population_key"), f"""
    SELECT c.region, {round_even("CASE WHEN p.population <> 0 THEN c.facilities / p.population * 100000 END", 2)} AS ratio
    FROM (SELECT {region_key("m.region")} AS region, count(*) AS facilities
          FROM sport_places s JOIN municipalities m ON s.municipality = m.istat GROUP BY 1) c
    JOIN population_key p USING (region)
    WHERE c.region IS NOT NULL
""")

block("ratio_joined", ("municipalities",), f"""
    SELECT region, {round_even("CASE WHEN population <> 0 THEN facilities / population * 100000 END", 2)} AS ratio
    FROM (SELECT {region_key("m.region")} AS region, count(*) AS facilities, sum(m.population) AS population
          FROM sport_places s JOIN municipalities m ON s.municipality = m.istat GROUP BY 1)
    WHERE region IS NOT NULL
""")

block("interest_daily", (), f"""
    SELECT day, {region_key("region")} AS region, CAST(max(coalesce(sport, 0)) AS DOUBLE) AS interest
    FROM search_interest
    WHERE {region_key("region")} IS NOT NULL
    GROUP BY 1, 2
""")

block("interest_last", ("interest_daily",), """
    SELECT region, interest FROM interest_daily WHERE day = (SELECT max(day) FROM search_interest)
""")

block("totals_all", ("keyed_sums", "access_docs"), f"""
    SELECT a.region, a.accesses, t.steps, t.squats, t.pushups
    FROM (SELECT {region_key("region")} AS region, sum(accesses) AS accesses FROM access_docs
          WHERE {region_key("region")} IS NOT NULL GROUP BY 1) a
    JOIN (SELECT region,
                 sum(total) FILTER (WHERE type = 'steps') AS steps,
                 sum(total) FILTER (WHERE type = 'squats') AS squats,
                 sum(total) FILTER (WHERE type = 'pushups') AS pushups
          FROM keyed_sums GROUP BY region) t USING (region)
    WHERE a.accesses IS NOT NULL AND t.steps IS NOT NULL AND t.squats IS NOT NULL AND t.pushups IS NOT NULL
""")

block("totals_daily", ("keyed_sums", "access_docs"), f"""
    SELECT a.day, a.region, a.accesses, t.steps, t.squats, t.pushups
    FROM (SELECT day, {region_key("region")} AS region, sum(accesses) AS accesses FROM access_docs
          WHERE {region_key("region")} IS NOT NULL GROUP BY 1, 2) a
    JOIN (SELECT day, region,
                 sum(total) FILTER (WHERE type = 'steps') AS steps,
                 sum(total) FILTER (WHERE type = 'squats') AS squats,
                 sum(total) FILTER (WHERE type = 'pushups') AS pushups
          FROM keyed_sums GROUP BY day, region) t USING (day, region)
    WHERE a.accesses IS NOT NULL AND t.steps IS NOT NULL AND t.squats IS NOT NULL AND t.pushups IS NOT NULL
""")


def _minmax(x: str, part: str, constant: str = "NULL") -> str:
    over = f"OVER ({part})" if part else "OVER ()"
    lo, hi = f"min({x}) {over}", f"max({x}) {over}"
    return f"CASE WHEN {hi} = {lo} THEN {constant} ELSE ({x} - {lo}) / ({hi} - {lo}) END"


_MEAN_OF_SIX = """((((((r.ratio_s + i.interest_s) + t.accesses_s) + t.steps_s) + t.squats_s) + t.pushups_s) / 6.0)
           AS activity_index"""


def _six_index(ratio_block: str, interest_block: str, totals_block: str, daily: bool, columns: str = _MEAN_OF_SIX) -> str:
    part = "PARTITION BY day" if daily else ""
    day_col = "t.day, " if daily else ""
    interest_join = "USING (day, region)" if daily else "USING (region)"
    return f"""
    SELECT {day_col}t.region, {columns}
    FROM (SELECT *, {_minmax("CAST(accesses AS DOUBLE)", part, "0.5")} AS accesses_s,
                 {_minmax("CAST(steps AS DOUBLE)", part, "0.5")} AS steps_s,
                 {_minmax("CAST(squats AS DOUBLE)", part, "0.5")} AS squats_s,
                 {_minmax("CAST(pushups AS DOUBLE)", part, "0.5")} AS pushups_s
          FROM {totals_block}) t
    JOIN (SELECT *, {round_even(_minmax("interest", part), 2)} AS interest_s FROM {interest_block}) i {interest_join}
    JOIN (SELECT region, {_minmax("ratio", "")} AS ratio_s FROM {ratio_block} WHERE ratio IS NOT NULL) r
      ON r.region = t.region
"""


def _in_time(valid: str) -> str:
    return f"SELECT * FROM {valid} WHERE epoch(broker_ts) < ({unix_date('day')} + 2) * 86400"


# The same blocks over the messages that arrived within two days.
_FIRST = ("activity_docs", "doc_sums", "access_docs", "keyed_sums", "totals_daily")
block("activity_first", ("activity_valid",), _in_time("activity_valid"))
block("access_first", ("access_valid",), _in_time("access_valid"))


def _first_version(text: str) -> str:
    for name in _FIRST:
        text = text.replace(name, f"first_{name}")
    return text.replace("activity_valid", "activity_first").replace("access_valid", "access_first")


for _name in _FIRST:
    block(f"first_{_name}", tuple(map(_first_version, BLOCKS[_name][0])), _first_version(BLOCKS[_name][1]))
block("first_index_daily", ("ratio", "interest_daily", "first_totals_daily"),
      _six_index("ratio", "interest_daily", "first_totals_daily", True))

block("index_all", ("ratio", "interest_last", "totals_all"), _six_index("ratio", "interest_last", "totals_all", False))
block("index_all_joined", ("ratio_joined", "interest_last", "totals_all"),
      _six_index("ratio_joined", "interest_last", "totals_all", False))
block("index_daily", ("ratio", "interest_daily", "totals_daily"),
      _six_index("ratio", "interest_daily", "totals_daily", True))

block("scaled_all", ("ratio", "interest_last", "totals_all"), _six_index(
    "ratio", "interest_last", "totals_all", False, "r.ratio_s AS ratio, i.interest_s AS interest, t.accesses_s AS accesses, t.steps_s AS steps, t.squats_s AS squats, t.pushups_s AS pushups"))

block("means_key", ("keyed_sums",), """
    SELECT region,
           sum(total) FILTER (WHERE type = 'steps') / nullif(sum(n) FILTER (WHERE type = 'steps'), 0) AS steps,
           sum(total) FILTER (WHERE type = 'squats') / nullif(sum(n) FILTER (WHERE type = 'squats'), 0) AS squats,
           sum(total) FILTER (WHERE type = 'pushups') / nullif(sum(n) FILTER (WHERE type = 'pushups'), 0) AS pushups
    FROM keyed_sums GROUP BY region
""")

block("means_indicators", ("means_key", "interest_last", "ratio", "access_docs"), f"""
    SELECT m.region, m.squats, m.steps, m.pushups, i.interest, r.ratio, a.accesses
    FROM means_key m
    JOIN interest_last i USING (region)
    JOIN ratio r USING (region)
    JOIN (SELECT {region_key("region")} AS region, sum(accesses) AS accesses FROM access_docs
          WHERE {region_key("region")} IS NOT NULL GROUP BY 1) a USING (region)
    WHERE m.squats IS NOT NULL AND m.steps IS NOT NULL AND m.pushups IS NOT NULL AND i.interest IS NOT NULL
      AND r.ratio IS NOT NULL AND a.accesses IS NOT NULL
""")

block("index_means", ("means_indicators",), f"""
    SELECT region,
           {round_even("((((( sq + st) + pu) + it) + ra) + ac) / 6.0", 2)} AS activity_index
    FROM (SELECT region,
                 {round_even(_minmax("squats", ""), 2)} AS sq, {round_even(_minmax("steps", ""), 2)} AS st,
                 {round_even(_minmax("pushups", ""), 2)} AS pu, {round_even(_minmax("interest", ""), 2)} AS it,
                 {round_even(_minmax("ratio", ""), 2)} AS ra, {round_even(_minmax("accesses", ""), 2)} AS ac
          FROM means_indicators)
""")

block("survey_pct", (), """
    SELECT territorio AS territory, anno AS year, tipo_dato AS label, valore AS value,
           CASE tipo_dato
               WHEN 'non praticano sport, né attività fisica' THEN 0
               WHEN 'solo qualche attività fisica' THEN 1
               WHEN 'in modo saltuario' THEN 2
               WHEN 'in modo continuativo' THEN 3
               ELSE error('unknown survey answer label: ' || tipo_dato) END AS weight
    FROM survey_records
    WHERE anno IN (2020, 2021) AND cod_misura = 'HSC'
""")

block("survey_yearly", ("survey_pct",), f"""
    SELECT territory, year, {round_even("coalesce(sum(value * weight), 0) / 300.0", 3)} AS score
    FROM survey_pct GROUP BY territory, year
""")

block("survey_stats", ("survey_yearly",), f"""
    SELECT territory,
           CASE WHEN count(DISTINCT year) = 2 THEN avg(score) END AS score,
           CASE WHEN count(DISTINCT year) = 2 THEN {ceil_up("stddev_pop(score)", 3)} END AS score_sd
    FROM survey_yearly GROUP BY territory
""")

block("survey_imputed", ("survey_stats",), f"""
    SELECT territory, score,
           {round_even("CASE WHEN score_sd = 0 THEN w * score ELSE score_sd END", 3)} AS score_sd
    FROM survey_stats,
         (SELECT {ceil_up("avg(CASE WHEN score_sd <> 0 AND score <> 0 THEN score_sd / score END)", 2)} AS w
          FROM survey_stats) wt
""")

_NON_REGION = ("trento", "bolzano", "0", "area", "mezzogiorno", "nord", "sud", "isole", "centro", "italia")
_NON_REGION_TEST = " OR ".join(f"contains(lower(territory), '{k}')" for k in _NON_REGION)

block("baseline", ("survey_imputed",), f"""
    SELECT {region_key("territory")} AS region,
           score AS activity_score, score_sd AS activity_stdev,
           round_even(score * 10592, 0) + 0.0 AS daily_steps, round_even(score_sd * 10592, 0) + 0.0 AS steps_stdev,
           round_even(score * 42, 0) + 0.0 AS daily_pushups, round_even(score_sd * 42, 0) + 1.0 AS pushups_stdev,
           round_even(score * 78, 0) + 0.0 AS daily_squats, round_even(score_sd * 78, 0) + 1.0 AS squats_stdev,
           {round_even("score * 6 / 7", 2)} AS daily_gym,
           {round_even(round_even("score_sd * 6 / 7", 4) + " + 1.0 / 7", 2)} AS gym_std,
           {round_even("score * 6 / 7", 2)} AS daily_swim,
           {round_even(round_even("score_sd * 6 / 7", 4) + " + 1.0 / 7", 2)} AS swim_std
    FROM survey_imputed
    WHERE NOT ({_NON_REGION_TEST})
""")

block("expected", ("municipalities_participation", "baseline"), f"""
    SELECT m.istat, b.region,
           CAST(round(m.population * m.sporty_pop / 2.0) AS BIGINT) AS participants,
           CAST(round_even(CAST(round(m.population * m.sporty_pop / 2.0) AS BIGINT) * 0.078, 0) AS BIGINT)
               AS strength_participants,
           b.daily_steps, b.steps_stdev, b.daily_pushups, b.pushups_stdev, b.daily_squats, b.squats_stdev
    FROM municipalities_participation m
    JOIN baseline b ON b.region = {region_key("m.region")}
""")


_RATED = (("fitness_centre", "1.0 / 3"), ("swimming_pool", "1.0 / 3"), ("stadium", "1.0 / 3"),
          ("swimming_area", "3.0 / 4"), ("ice_rink", "1.0 / 5"))


def _allocation_sql() -> str:
    keep = {t: f"CASE WHEN n_{t} > 0 THEN 1 - {r} ELSE 1.0 END" for t, r in _RATED}
    prefix, q = {}, "1.0"
    for t, _ in _RATED:
        prefix[t] = q
        q = f"({q} * ({keep[t]}))"
    k = " + ".join(f"(CASE WHEN n_{t} > 0 THEN 1 ELSE 0 END)" for t, _ in _RATED)
    shares = ",\n".join(
        f"CASE WHEN n_{t} > 0 THEN {r} * {prefix[t]} * spread + qn / ({k}) END AS share_{t}" for t, r in _RATED
    )
    counts = ", ".join(f"count(*) FILTER (WHERE typology = '{t}') AS n_{t}" for t, _ in _RATED)
    pick_share = " ".join(f"WHEN '{t}' THEN share_{t}" for t, _ in _RATED)
    pick_count = " ".join(f"WHEN '{t}' THEN n_{t}" for t, _ in _RATED)
    return f"""
        SELECT p.id, p.municipality, p.typology,
               CAST(coalesce(floor(round(s.total * (CASE p.typology {pick_share} END)
                                          / (CASE p.typology {pick_count} END), 6)), 0) AS BIGINT) AS demand
        FROM sport_places p
        JOIN (SELECT *, {shares}
              FROM (SELECT *, pow(q, n) AS qn, (1 - pow(q, n)) / (1 - q) AS spread
                    FROM (SELECT c.*, m.total, {q} AS q, ceil(ln(0.1) / ln({q})) AS n
                          FROM (SELECT municipality, {counts} FROM sport_places GROUP BY municipality) c
                          JOIN (SELECT istat AS municipality, sqrt(population * sporty_pop / 2.0) AS total
                                FROM municipalities_participation) m USING (municipality)))) s
          USING (municipality)"""


def _on_ring(r: str) -> str:
    seg = f"range(1, len({r}))"
    cross = (f"(({r}[i + 1][1] - {r}[i][1]) * (y - {r}[i][2]) - ({r}[i + 1][2] - {r}[i][2]) * (x - {r}[i][1]))")
    inside_box = (f"x >= least({r}[i][1], {r}[i + 1][1]) AND x <= greatest({r}[i][1], {r}[i + 1][1]) "
                  f"AND y >= least({r}[i][2], {r}[i + 1][2]) AND y <= greatest({r}[i][2], {r}[i + 1][2])")
    return f"(len(list_filter({seg}, lambda i: {cross} = 0 AND {inside_box})) > 0)"


def _strictly_inside(r: str) -> str:
    seg = f"range(1, len({r}))"
    crossing = (f"(({r}[i][2] > y) <> ({r}[i + 1][2] > y)) AND x < ({r}[i + 1][1] - {r}[i][1]) * (y - {r}[i][2]) "
                f"/ ({r}[i + 1][2] - {r}[i][2]) + {r}[i][1]")
    return f"(len(list_filter({seg}, lambda i: {crossing})) % 2 = 1 AND NOT {_on_ring(r)})"


block("polygon_boxes", (), """
    SELECT istat, rings,
           list_min(list_transform(rings[1], lambda q: q[1])) AS min_x,
           list_max(list_transform(rings[1], lambda q: q[1])) AS max_x,
           list_min(list_transform(rings[1], lambda q: q[2])) AS min_y,
           list_max(list_transform(rings[1], lambda q: q[2])) AS max_y
    FROM (SELECT istat, unnest(polygons) AS rings FROM area_shapes)
""")

block("feature_area", ("polygon_boxes",), f"""
    SELECT feature_id, min(istat) AS istat
    FROM (SELECT f.feature_id, p.istat, p.rings, f.lng AS x, f.lat AS y
          FROM map_features f
          JOIN polygon_boxes p ON f.lng BETWEEN p.min_x AND p.max_x AND f.lat BETWEEN p.min_y AND p.max_y)
    WHERE ({_on_ring("rings[1]")} OR {_strictly_inside("rings[1]")})
      AND NOT len(list_filter(rings[2:], lambda h: {_strictly_inside("h")})) > 0
    GROUP BY feature_id
""")


# Queries: name -> (blocks needed, final SELECT).
QUERIES: dict[str, tuple[tuple[str, ...], str]] = {
    "geography_dimensions": (("municipalities",), "SELECT * FROM municipalities"),
    "province_dimension": (("provinces",), "SELECT * FROM provinces"),
    "participation_update": (("municipalities_participation",), "SELECT * FROM municipalities_participation"),
    "municipalities_known_province": (("municipalities", "provinces"), """
        SELECT m.istat, m.municipality, m.province, p.name AS province_name, m.region
        FROM municipalities m JOIN provinces p ON p.province = m.province"""),
    "municipality_addresses": (("municipalities",), """
        SELECT istat, concat_ws(', ', municipality, province, region, 'Italy') AS address FROM municipalities"""),
    "region_name_canonical": ((), f"""
        SELECT spelling, {region_key("spelling")} AS region_key FROM (
            SELECT regione AS spelling FROM municipality_records WHERE trim(regione) <> ''
            UNION SELECT territorio FROM survey_records
            UNION SELECT region FROM search_interest
            UNION SELECT reg_name FROM region_shapes) WHERE spelling IS NOT NULL"""),
    "population_by_region": (("municipalities",), """
        SELECT region, sum(population) AS population, count(*) AS municipalities FROM municipalities GROUP BY region"""),
    "places_with_region": (("municipalities",), """
        SELECT s.id, s.name, s.typology, s.municipality, m.region, m.population
        FROM sport_places s JOIN municipalities m ON s.municipality = m.istat"""),
    "facility_count_by_region": (("municipalities",), """
        SELECT m.region, count(*) AS facilities
        FROM sport_places s JOIN municipalities m ON s.municipality = m.istat GROUP BY m.region"""),
    "facilities_per_100k": (("municipalities",), f"""
        SELECT p.region, p.population, c.facilities,
               {round_even("CASE WHEN p.population <> 0 THEN c.facilities / p.population * 100000 END", 2)} AS ratio
        FROM (SELECT region, sum(population) AS population FROM municipalities GROUP BY region) p
        JOIN (SELECT m.region, count(*) AS facilities FROM sport_places s JOIN municipalities m
              ON s.municipality = m.istat GROUP BY m.region) c ON c.region IS NOT DISTINCT FROM p.region"""),
    "facilities_per_100k_joined": (("municipalities",), f"""
        SELECT region, population, facilities,
               {round_even("CASE WHEN population <> 0 THEN facilities / population * 100000 END", 2)} AS ratio
        FROM (SELECT m.region, sum(m.population) AS population, count(*) AS facilities
              FROM sport_places s JOIN municipalities m ON s.municipality = m.istat GROUP BY m.region)"""),
    "facility_demand_allocation": (("municipalities_participation",), _allocation_sql()),
    "facility_demand_vs_accesses": (("municipalities_participation", "access_docs"), f"""
        SELECT d.id, d.municipality, d.typology, d.demand, coalesce(a.days_reported, 0) AS days_reported,
               a.mean_accesses, CASE WHEN d.demand <> 0 THEN a.mean_accesses / d.demand END AS utilisation
        FROM ({_allocation_sql()}) d
        LEFT JOIN (SELECT id, count(accesses) AS days_reported, avg(accesses) AS mean_accesses
                   FROM access_docs GROUP BY id) a USING (id)"""),
    "facility_count_by_typology": ((), """
        SELECT municipality, typology, count(*) AS facilities FROM sport_places GROUP BY ALL"""),
    "distinct_facilities": ((), "SELECT DISTINCT municipality, id, typology FROM sport_places"),
    "typology_conflicts": (("access_docs",), """
        SELECT d.city_code, d.id, d.day, d.typology AS message_typology, s.typology AS place_typology
        FROM access_docs d JOIN sport_places s ON s.id = d.id WHERE d.typology <> s.typology"""),
    "facility_utilisation": (("access_docs",), """
        SELECT region, typology, count(DISTINCT (city_code, id)) AS facilities, count(*) AS facility_days,
               sum(accesses) AS total_accesses, avg(accesses) AS mean_accesses
        FROM access_docs WHERE region IS NOT NULL GROUP BY region, typology"""),
    "total_accesses_by_region": (("access_docs",), """
        SELECT region, sum(accesses) AS total_accesses FROM access_docs WHERE region IS NOT NULL GROUP BY region"""),
    "accesses_per_100k": (("access_docs", "population_key"), f"""
        SELECT a.region, a.total_accesses, p.population,
               CASE WHEN p.population <> 0 THEN a.total_accesses / p.population * 100000 END AS rate
        FROM (SELECT {region_key("region")} AS region, sum(accesses) AS total_accesses FROM access_docs
              WHERE {region_key("region")} IS NOT NULL GROUP BY 1) a
        JOIN population_key p USING (region)"""),
    "feature_area_assignment": (("feature_area",), """
        SELECT f.feature_id, a.istat FROM map_features f LEFT JOIN feature_area a USING (feature_id)"""),
    "places_from_map": (("feature_area",), """
        SELECT f.feature_id, f.tags['name'] AS name, f.tags['leisure'] AS typology, a.istat AS municipality
        FROM map_features f JOIN feature_area a USING (feature_id)
        WHERE f.tags['leisure'] IN ('fitness_centre', 'sport_centre', 'ice_rink', 'stadium', 'swimming_area',
                                    'swimming_pool')"""),
    "activity_upsert": (("activity_docs",), """
        SELECT city_code, day, type, region, activity, CAST(len(activity) AS INTEGER) AS n_readings FROM activity_docs"""),
    "access_upsert": (("access_docs",), """
        SELECT city_code, id, day, typology, region, accesses FROM access_docs"""),
    "stored_activities_by_type": (("activity_docs",), """
        SELECT city_code, day, type, region, activity, CAST(len(activity) AS INTEGER) AS n_readings
        FROM activity_docs WHERE type = 'squats'"""),
    "readings_flat": (("readings",), """
        SELECT city_code, day, type, pos, region, device, quantity FROM readings"""),
    "nest_readings": (("readings",), """
        SELECT city_code, day, type, any_value(region) AS region,
               list_sort(list({'device': device, 'quantity': quantity})) AS activity
        FROM readings GROUP BY city_code, day, type"""),
    "municipality_activity_daily": (("doc_sums",), """
        SELECT city_code, day, type, n AS readings, total AS total_quantity,
               CASE WHEN n > 0 THEN total / n END AS mean_quantity, min_q AS min_quantity, max_q AS max_quantity
        FROM doc_sums"""),
    "coverage_gaps": (("municipalities", "activity_docs"), """
        SELECT g.istat, g.day, g.type
        FROM (SELECT istat, day, unnest(['steps', 'squats', 'pushups']) AS type
              FROM (SELECT istat,
                           CAST(unnest(generate_series(DATE '2022-08-01', DATE '2022-09-01', INTERVAL 1 DAY)) AS DATE)
                               AS day
                    FROM municipalities)) g
        WHERE NOT EXISTS (SELECT 1 FROM activity_docs a
                          WHERE a.city_code = g.istat AND a.day = g.day AND a.type = g.type)"""),
    "event_keys": (("activity_docs", "access_docs"), f"""
        SELECT 'activities' AS topic,
               CAST(city_code AS VARCHAR) || '_' || CAST({unix_date("day")} * 86400 AS VARCHAR) || '.0_' || type
                   || '_activities' AS doc_key
        FROM activity_docs
        UNION ALL
        SELECT 'facilities', CAST(city_code AS VARCHAR) || '_' || CAST(id AS VARCHAR) || '_'
                   || CAST({unix_date("day")} * 86400 AS VARCHAR) || '.0_facilities'
        FROM access_docs"""),
    "message_rejects": (("activity_parsed", "access_parsed", "activity_valid", "access_valid"), """
        SELECT DISTINCT 'activities' AS topic, p.kafka_partition, p.kafka_offset, p.broker_ts, p.value
        FROM activity_parsed p
        WHERE NOT EXISTS (SELECT 1 FROM activity_valid v
                          WHERE v.kafka_partition = p.kafka_partition AND v.kafka_offset = p.kafka_offset)
        UNION
        SELECT DISTINCT 'facilities', p.kafka_partition, p.kafka_offset, p.broker_ts, p.value
        FROM access_parsed p
        WHERE NOT EXISTS (SELECT 1 FROM access_valid v
                          WHERE v.kafka_partition = p.kafka_partition AND v.kafka_offset = p.kafka_offset)"""),
    "delivery_report": (("activity_valid", "access_valid"), f"""
        SELECT topic, day, count(*) AS messages, count(DISTINCT k) AS documents,
               count(*) - count(DISTINCT k) AS extra_versions,
               CAST(max(floor(epoch(broker_ts))) AS BIGINT) - {unix_date("day")} * 86400 AS max_delay_seconds
        FROM (SELECT DISTINCT 'activities' AS topic, kafka_partition, kafka_offset, day, broker_ts,
                     concat_ws('|', city_code, day, type) AS k FROM activity_valid
              UNION ALL
              SELECT DISTINCT 'facilities', kafka_partition, kafka_offset, day, broker_ts,
                     concat_ws('|', city_code, id, day) FROM access_valid)
        GROUP BY topic, day"""),
    "late_arrivals": (("activity_docs", "access_docs"), f"""
        SELECT topic, day, count(*) AS documents,
               count(*) FILTER (WHERE epoch(last_arrival) >= ({unix_date("day")} + 2) * 86400) AS late_documents,
               max(last_arrival) AS last_arrival
        FROM (SELECT 'activities' AS topic, day, last_arrival FROM activity_docs
              UNION ALL SELECT 'facilities', day, last_arrival FROM access_docs)
        GROUP BY topic, day"""),
    "total_activity_by_region": (("doc_sums",), """
        SELECT region,
               sum(total) FILTER (WHERE type = 'steps') AS total_steps,
               sum(total) FILTER (WHERE type = 'squats') AS total_squats,
               sum(total) FILTER (WHERE type = 'pushups') AS total_pushups
        FROM doc_sums WHERE region IS NOT NULL AND type IN ('steps', 'squats', 'pushups')
        GROUP BY region HAVING sum(n) > 0"""),
    "mean_activity_by_region": (("doc_sums",), """
        SELECT region,
               sum(total) FILTER (WHERE type = 'steps') / nullif(sum(n) FILTER (WHERE type = 'steps'), 0) AS mean_steps,
               sum(total) FILTER (WHERE type = 'squats') / nullif(sum(n) FILTER (WHERE type = 'squats'), 0)
                   AS mean_squats,
               sum(total) FILTER (WHERE type = 'pushups') / nullif(sum(n) FILTER (WHERE type = 'pushups'), 0)
                   AS mean_pushups
        FROM doc_sums WHERE region IS NOT NULL AND type IN ('steps', 'squats', 'pushups')
        GROUP BY region HAVING sum(n) > 0"""),
    "regional_means_export": (("doc_sums",), """
        SELECT region,
               sum(total) FILTER (WHERE type = 'steps') / nullif(sum(n) FILTER (WHERE type = 'steps'), 0) AS steps,
               sum(total) FILTER (WHERE type = 'squats') / nullif(sum(n) FILTER (WHERE type = 'squats'), 0) AS squats,
               sum(total) FILTER (WHERE type = 'pushups') / nullif(sum(n) FILTER (WHERE type = 'pushups'), 0)
                   AS pushups
        FROM doc_sums WHERE region IS NOT NULL AND type IN ('steps', 'squats', 'pushups')
        GROUP BY region HAVING sum(n) > 0"""),
    "municipality_expected_activity": (("expected",), "SELECT * FROM expected"),
    "participation_rate_daily": (("keyed_sums", "expected"), """
        SELECT r.day, r.region, r.readings, e.expected,
               CASE WHEN e.expected <> 0 THEN r.readings / e.expected END AS rate
        FROM (SELECT day, region, sum(n) AS readings FROM keyed_sums WHERE type = 'steps'
              GROUP BY day, region HAVING sum(n) > 0) r
        JOIN (SELECT region, sum(participants) AS expected FROM expected GROUP BY region) e USING (region)"""),
    "observed_vs_expected_activity": (("keyed_sums", "baseline"), """
        SELECT o.region, o.observed_steps, b.daily_steps AS expected_steps,
               CASE WHEN b.daily_steps <> 0 THEN o.observed_steps / b.daily_steps END AS steps_ratio,
               CASE WHEN b.steps_stdev <> 0 THEN (o.observed_steps - b.daily_steps) / b.steps_stdev END AS steps_z
        FROM (SELECT region, sum(total) / nullif(sum(n), 0) AS observed_steps FROM keyed_sums
              WHERE type = 'steps' GROUP BY region) o
        JOIN baseline b USING (region)"""),
    "survey_percent_rows": (("survey_pct",), "SELECT * FROM survey_pct"),
    "survey_yearly_score": (("survey_yearly",), "SELECT * FROM survey_yearly"),
    "survey_score_stats": (("survey_stats",), "SELECT * FROM survey_stats"),
    "survey_deviation_imputed": (("survey_imputed",), "SELECT * FROM survey_imputed"),
    "survey_top_territories": (("survey_stats",), """
        SELECT CAST(rank AS INTEGER) AS rank, territory, score FROM (
            SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, territory) AS rank, territory, score
            FROM survey_stats) WHERE rank <= 5"""),
    "survey_validation": ((), """
        SELECT territorio AS territory, anno AS year, count(DISTINCT tipo_dato) AS labels,
               count(*) FILTER (WHERE valore IS NULL) AS nulls, sum(valore) AS total,
               coalesce(count(DISTINCT tipo_dato) = 4 AND count(*) FILTER (WHERE valore IS NULL) = 0
                        AND sum(valore) BETWEEN 99.5 AND 100.5, false) AS ok
        FROM survey_records WHERE cod_misura = 'HSC' GROUP BY territorio, anno"""),
    "regional_baseline": (("baseline",), "SELECT * FROM baseline"),
    "search_interest_long": ((), """
        SELECT day, region, keyword, CAST(coalesce(interest, 0) AS INTEGER) AS interest FROM (
            SELECT DISTINCT * FROM search_interest)
        UNPIVOT INCLUDE NULLS (interest FOR keyword IN (sport, palestra, piscina))"""),
    "activity_index": (("index_all",), "SELECT * FROM index_all"),
    "activity_index_joined_ratio": (("index_all_joined",), "SELECT * FROM index_all_joined"),
    "activity_index_daily": (("index_daily",), "SELECT * FROM index_daily"),
    "activity_index_means": (("index_means",), "SELECT * FROM index_means"),
    "indicator_report": (("index_means", "means_indicators"), """
        SELECT i.region, i.activity_index AS sportiness_index, m.steps, m.squats, m.pushups,
               m.accesses AS gym_accesses, m.interest AS google_research, m.ratio AS sport_facilities_per100k
        FROM index_means i JOIN means_indicators m USING (region)"""),
    "activity_index_zscore": (("means_key", "interest_last"), f"""
        SELECT region, {round_even("(((st + sq) + pu) + it) / 4.0", 2)} AS activity_index
        FROM (SELECT region,
                     {round_even("CASE WHEN stddev_samp(steps) OVER () <> 0 THEN (steps - avg(steps) OVER ()) / stddev_samp(steps) OVER () END", 2)} AS st,
                     {round_even("CASE WHEN stddev_samp(squats) OVER () <> 0 THEN (squats - avg(squats) OVER ()) / stddev_samp(squats) OVER () END", 2)} AS sq,
                     {round_even("CASE WHEN stddev_samp(pushups) OVER () <> 0 THEN (pushups - avg(pushups) OVER ()) / stddev_samp(pushups) OVER () END", 2)} AS pu,
                     {round_even("CASE WHEN stddev_samp(interest) OVER () <> 0 THEN (interest - avg(interest) OVER ()) / stddev_samp(interest) OVER () END", 2)} AS it
              FROM means_key JOIN interest_last USING (region)
              WHERE steps IS NOT NULL AND squats IS NOT NULL AND pushups IS NOT NULL AND interest IS NOT NULL)"""),
    "index_snapshot": (("index_daily",), f"""
        SELECT day, CAST({unix_date("day")} * 86400 AS DOUBLE) AS "timestamp",
               list(map([region], [activity_index]) ORDER BY region) AS result
        FROM index_daily GROUP BY day"""),
    "index_map_table": (("index_all",), f"""
        SELECT i.region, i.activity_index, s.geometry
        FROM index_all i JOIN region_shapes s ON {region_key("s.reg_name")} = i.region"""),
    "index_rank_by_day": (("index_daily",), """
        SELECT day, CAST(rank AS INTEGER) AS rank, region, activity_index FROM (
            SELECT day, row_number() OVER (PARTITION BY day ORDER BY activity_index DESC NULLS LAST, region) AS rank,
                   region, activity_index FROM index_daily) WHERE rank <= 5"""),
    "index_rank_movement": (("index_daily",), """
        SELECT r.day, r.region, r.rank, p.rank AS prev_rank, p.rank - r.rank AS change
        FROM (SELECT day, region, CASE WHEN activity_index IS NOT NULL THEN CAST(rank() OVER (PARTITION BY day
                     ORDER BY activity_index DESC NULLS LAST) AS INTEGER) END AS rank FROM index_daily) r
        LEFT JOIN (SELECT day, region, CASE WHEN activity_index IS NOT NULL THEN CAST(rank() OVER (PARTITION BY day
                     ORDER BY activity_index DESC NULLS LAST) AS INTEGER) END AS rank FROM index_daily) p
          ON p.region = r.region AND p.day = r.day - 1"""),
    "index_rolling_week": (("index_daily",), """
        SELECT day, region,
               avg(activity_index) OVER w AS index_7d, CAST(count(activity_index) OVER w AS INTEGER) AS days_used
        FROM index_daily
        WINDOW w AS (PARTITION BY region ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""),
    "frozen_scale_index": (("totals_daily",), """
        SELECT day, region,
               ((((CASE WHEN a1 = a0 THEN 0.5 ELSE (accesses - a0) / (a1 - a0) END)
                 + (CASE WHEN s1 = s0 THEN 0.5 ELSE (steps - s0) / (s1 - s0) END))
                 + (CASE WHEN q1 = q0 THEN 0.5 ELSE (squats - q0) / (q1 - q0) END))
                 + (CASE WHEN p1 = p0 THEN 0.5 ELSE (pushups - p0) / (p1 - p0) END)) / 4.0 AS index4
        FROM totals_daily,
             (SELECT min(accesses) AS a0, max(accesses) AS a1, CAST(min(steps) AS DOUBLE) AS s0,
                     CAST(max(steps) AS DOUBLE) AS s1, CAST(min(squats) AS DOUBLE) AS q0,
                     CAST(max(squats) AS DOUBLE) AS q1, CAST(min(pushups) AS DOUBLE) AS p0,
                     CAST(max(pushups) AS DOUBLE) AS p1
              FROM totals_daily WHERE day BETWEEN DATE '2022-08-01' AND DATE '2022-08-07') b"""),
    "index_revisions": (("first_index_daily", "index_daily"), f"""
        SELECT day, region, f.activity_index AS first_index, c.activity_index AS current_index,
               {round_even("c.activity_index - f.activity_index", 6)} AS revision
        FROM first_index_daily f FULL JOIN index_daily c USING (day, region)"""),
    "index_sensitivity": (("scaled_all",), """
        SELECT *, rank - rank_without AS shift
        FROM (SELECT region, left_out, index_without,
                     CASE WHEN whole IS NOT NULL THEN CAST(rank() OVER (PARTITION BY left_out ORDER BY whole DESC NULLS LAST) AS INTEGER) END AS rank,
                     CASE WHEN index_without IS NOT NULL THEN CAST(rank() OVER (PARTITION BY left_out ORDER BY index_without DESC NULLS LAST) AS INTEGER) END AS rank_without
              FROM (SELECT region, (ratio + interest + accesses + steps + squats + pushups) / 6.0 AS whole,
                           unnest(['ratio', 'interest', 'accesses', 'steps', 'squats', 'pushups']) AS left_out,
                           unnest([(interest + accesses + steps + squats + pushups) / 5.0, (ratio + accesses + steps + squats + pushups) / 5.0,
                                   (ratio + interest + steps + squats + pushups) / 5.0, (ratio + interest + accesses + squats + pushups) / 5.0,
                                   (ratio + interest + accesses + steps + pushups) / 5.0, (ratio + interest + accesses + steps + squats) / 5.0]) AS index_without
                    FROM scaled_all))"""),
    "activity_totals_completed": (("municipalities", "doc_sums"), f"""
        SELECT g.day, g.region, g.type, CAST(coalesce(sum(d.total), 0) AS BIGINT) AS reported, count(*) - count(d.day) AS missing,
               count(*) FILTER (WHERE d.day IS NULL AND u.usual IS NULL) AS unestimated,
               coalesce(sum(d.total), 0) + coalesce(sum(u.usual) FILTER (WHERE d.day IS NULL), 0.0) AS completed
        FROM (SELECT istat, region, day, unnest(['steps', 'squats', 'pushups']) AS type
              FROM (SELECT istat, {region_key("region")} AS region,
                           CAST(unnest(generate_series(DATE '2022-08-01', DATE '2022-09-01', INTERVAL 1 DAY)) AS DATE) AS day
                    FROM municipalities) WHERE region IS NOT NULL) g
        LEFT JOIN doc_sums d ON d.city_code = g.istat AND d.day = g.day AND d.type = g.type
        LEFT JOIN (SELECT city_code, type, avg(coalesce(total, 0)) AS usual FROM doc_sums
                   WHERE day BETWEEN DATE '2022-08-01' AND DATE '2022-09-01' GROUP BY city_code, type) u
          ON u.city_code = g.istat AND u.type = g.type
        GROUP BY g.day, g.region, g.type"""),
    "region_participation_gap": (("expected", "activity_docs"), """
        SELECT day, region, CAST(sum(participants) AS BIGINT) AS expected, CAST(sum(silent) AS BIGINT) AS silent, sum(silent) / sum(participants) AS gap
        FROM (SELECT g.day, g.region, g.participants,
                     greatest(g.participants - coalesce(len(list_distinct(list_transform(a.activity, lambda r: r.device))), 0), 0) AS silent
              FROM (SELECT istat, region, participants,
                           CAST(unnest(generate_series(DATE '2022-08-01', DATE '2022-09-01', INTERVAL 1 DAY)) AS DATE) AS day
                    FROM expected WHERE participants > 0) g
              LEFT JOIN activity_docs a ON a.city_code = g.istat AND a.day = g.day AND a.type = 'steps')
        GROUP BY day, region"""),
}


def _resolve(needed: tuple[str, ...]) -> list[str]:
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order:
            return
        for dep in BLOCKS[name][0]:
            visit(dep)
        order.append(name)

    for n in needed:
        visit(n)
    return order


def statement(name: str) -> str:
    """The full DuckDB statement of query `name`."""
    needed, final = QUERIES[name]
    blocks = _resolve(needed)
    if not blocks:
        return final.strip()
    ctes = ",\n".join(f"{b} AS ({BLOCKS[b][1].rstrip()}\n)" for b in blocks)
    return f"WITH {ctes}\n{final.strip()}"


def reference_sql() -> dict[str, str]:
    """All reference statements by query name."""
    return {name: statement(name) for name in QUERIES}
