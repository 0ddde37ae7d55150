"""General table operators used across the jobs: column conforming, keyed updates, keyword
filters, ordering and top-k ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sportmeter.functions.text import keyword_match


def conform_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep, rename and order columns in one projection: {source column: output name}.

    All renames apply at once, so overlapping renames (a to b while b to c) are safe.
    """
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def update_by_key(target: DataFrame, updates: DataFrame, key: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Overwrite `cols` of target rows whose key has an update; other rows are unchanged.

    `updates` holds at most one row per key. A matched update replaces the value even with NULL;
    updates without a target row are ignored. The result is a new table version; the target
    itself is not written.
    """
    u = updates.select(*key, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_matched"))
    joined = target.join(u, list(key), "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def filter_by_keywords(df: DataFrame, column: str, keywords: Sequence[str]) -> DataFrame:
    """Rows whose lower-cased `column` contains any keyword."""
    return df.where(keyword_match(column, keywords))


def exclude_by_keywords(df: DataFrame, column: str, keywords: Sequence[str]) -> DataFrame:
    """Rows whose lower-cased `column` contains none of the keywords."""
    return df.where(~keyword_match(column, keywords))


def sort_by_region(df: DataFrame, region: str = "region", then: Sequence[str] = ()) -> DataFrame:
    """Final output ordered by region text, and by further columns within a region."""
    return df.orderBy(F.col(region).asc_nulls_last(), *then)


def rank_by_score(df: DataFrame, score: str, key: str, n: int | None = None, ascending: bool = False) -> DataFrame:
    """Rows ordered by score (highest first unless `ascending`), NULL last, ties by key, with a rank.

    With `n` only the first n rows are kept: a top-k that keeps n rows per task before the merge,
    the head (or, ascending, the tail) of the sorted table.
    """
    order = [F.col(score).asc_nulls_last() if ascending else F.col(score).desc_nulls_last(), F.col(key).asc()]
    ranked = df.orderBy(*order)
    if n is not None:
        ranked = ranked.limit(n)
        return ranked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)
    return ranked.select(F.rank().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)
