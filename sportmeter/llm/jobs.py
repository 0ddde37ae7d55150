"""Corpus jobs over a data folder: each takes (spark, folder) and returns one row for each input row.

Texts are tokenised with the SentencePiece model in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportmeter.llm import classifier, importance, licenses, line_dedup, metric_join, mixing, ngram_join, pieces, quality_rules, repeats, warc, word_graph
from sportmeter.sources.tables import read_table

MODEL = "piece_bpe_32k.model"


def default_model() -> bytes:
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.encode_documents(read_table(spark, folder, "documents"), default_model())


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels found in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes from every document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def line_dedup_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly equal an earlier one."""
    return line_dedup.dedup_lines(read_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What the WARC archives of all pages hold, read back after writing them."""
    return warc.read_warc(spark, warc.write_warc(read_table(spark, folder, "pages"))).drop("payload", "url")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text and tokeniser figures of every document and whether they keep it."""
    return quality_rules.judge_documents(read_table(spark, folder, "documents"), default_model())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 0.75 of their five-word shingles."""
    return ngram_join.similar_groups(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats an earlier passage of 100 bytes or more."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of at least 0.98."""
    return metric_join.near_vectors(read_table(spark, folder, "embeddings"))


def quality_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    scores = classifier.quality_scores(read_table(spark, folder, "documents"), known)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble the benchmark texts."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=10, longest=1)


def shared_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 13 words or more of an earlier one."""
    return word_graph.without_shared_passages(read_table(spark, folder, "documents")).drop("kept")
