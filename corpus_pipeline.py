"""A training corpus from raw documents: filtered, deduplicated, mixed and tokenised.

STAGES lists the stages in order. Each takes (spark, docs, folder) and works on all that the stage before
it kept; its result is stored and read again before the next one starts. All but the last return
the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sportmeter.llm import jobs, line_dedup, mixing, ngram_join, pieces, quality_rules
from sportmeter.llm.store import stored
from sportmeter.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that are too short, repeat themselves or look unlike text to a tokeniser."""
    return quality_rules.keep_good_documents(docs, jobs.default_model())


def drop_near_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that nearly equal an earlier one."""
    return line_dedup.without_near_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.first_of_groups(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or sample documents so that the sources meet their weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_documents(docs, jobs.default_model())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_near_lines),
    ("n-gram join", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of `folder` and return the last one's stored rows."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
