"""File scans of the raw exports: headed CSV and files holding one JSON array of records.

Files can also arrive as rows of a table, each with the text of a whole file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with a declared schema (no inference pass over the data)."""
    return spark.read.schema(schema).option("header", "true").option("mode", "PERMISSIVE").csv(path)


def scan_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files that each hold one JSON array of records; every field is read as declared."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def numbers_from_text(df: DataFrame, columns: Sequence[str], to: str = "double") -> DataFrame:
    """Parse numbers stored as text; blank or non-numeric text gives NULL."""
    for c in columns:
        df = df.withColumn(c, F.col(c).try_cast(to))
    return df


#: A record of a CSV text: anything up to a line end outside quotes. A doubled quote closes and reopens them.
CSV_RECORD = r'(?:[^"\r\n]++|"[^"]*+")++'
#: A field with the comma before it.
CSV_FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
#: A plain decimal number, unlike the wider set of texts that a cast accepts.
NUMBER = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def _csv_fields(record: Column) -> Column:
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD), F.lit(0))

    def plain(field: Column) -> Column:
        quoted = F.replace(F.substring(field, F.lit(3), F.length(field) - 3), F.lit('""'), F.lit('"'))
        return F.when(F.startswith(field, F.lit(',"')), quoted).otherwise(F.substring(field, F.lit(2), F.length(field)))

    return F.transform(fields, plain)


def csv_rows(files: DataFrame, columns: Sequence[str], content: str = "content") -> DataFrame:
    """The rows of CSV texts (RFC 4180), with the named columns wherever each file's header has them.

    Quoted fields may hold commas, quotes and line breaks. Files that lack one of the columns are left
    out. All values are text; a field that a row lacks is NULL.
    """
    records = files.select(F.regexp_extract_all(content, F.lit(CSV_RECORD), F.lit(0)).alias("records"))
    headed = records.where(F.size("records") > 0).withColumn("header", _csv_fields(F.col("records")[0]))
    complete = headed.where(F.size(F.array_intersect("header", F.array(*map(F.lit, columns)))) == len(columns))
    rows = complete.select("header", F.explode(F.slice("records", F.lit(2), F.size("records"))).alias("record")).select("header", _csv_fields(F.col("record")).alias("fields"))
    return rows.select(*(F.get("fields", (F.array_position("header", F.lit(c)) - 1).cast("int")).alias(c) for c in columns))


def json_array_rows(files: DataFrame, columns: Sequence[str], content: str = "content") -> DataFrame:
    """`files` with the records of their JSON arrays as `records`, which is NULL where a file is unreadable.

    A file is readable only if it holds one whole JSON array of objects. The records are structs of the named
    columns, all text, numbers too; absent and null values are NULL.
    """
    record = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    enclosing = T.StructType().add("m", T.ArrayType(T.ArrayType(record))).add("end", "integer").add("_corrupt_record", "string")
    # Whatever stands before or after the array breaks the object around it or adds an element.
    parsed = F.from_json(F.concat(F.lit('{"m":['), F.col(content), F.lit('],"end":1}')), enclosing)
    read = F.get(F.col("_p.m"), F.lit(0))
    whole = F.col("_p._corrupt_record").isNull() & (F.col("_p.end") == 1) & (F.size("_p.m") == 1) & F.forall(read, lambda r: r.isNotNull())
    return files.withColumn("_p", parsed).withColumn("records", F.when(whole, read)).drop("_p")


def scan_search_interest(spark: SparkSession, path: str, keywords: Sequence[str]) -> DataFrame:
    """Read saved search-interest exports laid out as `<path>/day=YYYY-MM-DD/*.csv`.

    Each file has a `region` column and one integer column per keyword; the day comes from the
    folder name.
    """
    schema = T.StructType(
        [T.StructField("region", T.StringType())] + [T.StructField(k, T.IntegerType()) for k in keywords]
    )
    df = spark.read.schema(schema).option("header", "true").option("basePath", path).csv(path)
    return df.withColumn("day", F.to_date("day")).select("day", "region", *keywords)


REGION_BOUNDARIES = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("properties", T.StructType([T.StructField("reg_name", T.StringType())])),
        T.StructField("geometry", T.StringType()),
    ]))),
])


def scan_region_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """(reg_name, geometry) from GeoJSON feature collections; geometry stays GeoJSON text.

    Declaring `geometry` as a string makes Spark's JSON reader keep the geometry object as its
    original JSON text, so it is passed on unchanged.
    """
    collections = spark.read.schema(REGION_BOUNDARIES).option("multiLine", "true").json(path)
    features = collections.select(F.inline("features"))
    return features.select(F.col("properties.reg_name").alias("reg_name"), "geometry")
