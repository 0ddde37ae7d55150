"""Declared schemas of the raw inputs, the decoded messages and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw exports, all text as delivered.
PROVINCE_RECORDS = _struct(
    ("sigla", S), ("provincia", S), ("superficie", S), ("residenti", S), ("num_comuni", S), ("id_regione", S)
)
MUNICIPALITY_RECORDS = _struct(
    ("istat", S), ("comune", S), ("regione", S), ("provincia", S), ("prefisso", S), ("cod_fisco", S),
    ("superficie", S), ("residenti", S),
)
CITY_COORDS = _struct(("istat", S), ("comune", S), ("lng", S), ("lat", S))
PARTICIPATION_UPDATES = _struct(("istat", L), ("sporty_pop", D), ("updated_at", T.TimestampType()))
SURVEY_RECORDS = _struct(
    ("cod_territorio", S), ("territorio", S), ("cod_tipo_dato", S), ("tipo_dato", S), ("cod_misura", S),
    ("misura", S), ("anno", I), ("valore", D), ("flag", S),
)
SEARCH_INTEREST = _struct(("day", T.DateType()), ("region", S), ("sport", I), ("palestra", I), ("piscina", I))
SPORT_PLACES = _struct(("id", L), ("name", S), ("typology", S), ("municipality", L))
MAP_FEATURES = _struct(("feature_id", L), ("tags", T.MapType(S, S)), ("lat", D), ("lng", D))
AREA_SHAPES = _struct(("istat", L), ("polygons", T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(D))))))
REGION_SHAPES = _struct(("reg_name", S), ("geometry", S))

# Message envelope as a topic delivers it.
MESSAGE_ENVELOPE = _struct(
    ("topic", S), ("kafka_partition", I), ("kafka_offset", L), ("broker_ts", T.TimestampType()), ("value", S)
)

READING = _struct(("device", S), ("quantity", L))
ACTIVITY_ARRAY = T.ArrayType(READING, True)

# Message bodies. The extra string column receives the text of a record that fails to parse.
CORRUPT_FIELD = "_corrupt"
ACTIVITY_BODY = _struct(
    ("timestamp", D), ("city_code", L), ("region", S), ("activity", ACTIVITY_ARRAY), ("type", S), (CORRUPT_FIELD, S)
)
ACCESS_BODY = _struct(
    ("timestamp", D), ("city_code", L), ("id", L), ("typology", S), ("region", S), ("accesses", D), (CORRUPT_FIELD, S)
)

CITY_FILES = _struct(("file_name", S), ("received_at", T.TimestampType()), ("content", S))
SURVEY_FILES = _struct(("file_name", S), ("content", S))

RAW_TABLES: dict[str, T.StructType] = {
    "province_records": PROVINCE_RECORDS,
    "municipality_records": MUNICIPALITY_RECORDS,
    "city_coords": CITY_COORDS,
    "city_files": CITY_FILES,
    "participation_updates": PARTICIPATION_UPDATES,
    "survey_records": SURVEY_RECORDS,
    "survey_files": SURVEY_FILES,
    "search_interest": SEARCH_INTEREST,
    "sport_places": SPORT_PLACES,
    "map_features": MAP_FEATURES,
    "area_shapes": AREA_SHAPES,
    "region_shapes": REGION_SHAPES,
    "activity_messages": MESSAGE_ENVELOPE,
    "access_messages": MESSAGE_ENVELOPE,
}

# Column order of the stored logs of valid messages.
ACTIVITY_LOG_COLUMNS = (
    "kafka_partition", "kafka_offset", "broker_ts", "timestamp", "day", "city_code", "type", "region", "activity",
)
ACCESS_LOG_COLUMNS = (
    "kafka_partition", "kafka_offset", "broker_ts", "timestamp", "day", "city_code", "id", "typology", "region",
    "accesses",
)
