"""Mixing sources of documents to target weights, with a limit on how often a source is repeated.

Every source gets a share of all words by its weight. A source too small for its share is clamped
at a maximum number of epochs, and the excess is dealt to the others by their weights, until no
source is above its limit. A source is then taken in whole repetitions, and the rest of its target
is a seeded sample of its documents.

The sample walks through a source's documents in a seeded random order until the rest is reached.
The order is cut into ranges of some ten thousand documents, whose sizes are summed first, so the
largest source is walked by many tasks at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportmeter.llm.store import sent_if_small, stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
RANGE_DOCUMENTS = 10_000


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def fill_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source of (source, size, weight): adds `target`.

    The words of all sources are shared by weight. No target is above `max_epochs` times its source.
    Each pass clamps the sources above their limit and shares what is left among the others; only
    two sums reach the driver. Sources without weight or size get nothing.
    """
    sources = sources.withColumn("limit", F.col("size") * float(max_epochs)).withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    total = sources.agg(F.sum("size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= F.col("limit")
        n, fixed, weight = sources.agg(F.count(F.when(full, 1)), F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        if n == clamped or not weight:
            return sources.withColumn("target", F.when(F.col("weight") > 0, F.least("limit", F.col("weight") * F.lit(level))).otherwise(0.0)).drop("limit")
        # A source that is full at one level is full at every higher one.
        level, clamped = (total - (fixed or 0.0)) / weight, n


def weigh_sources(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, by code point with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = 17,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often each document enters the mix: (doc_id, size, source_size, target, copies, taken).

    Sizes count words. `taken` is size times `copies`; over a source its sum comes within one document of
    the source's `target`. Documents without words are taken as often as the whole
    repetitions of their source. A null source is a source of its own. Reruns give the same mix;
    repeated rows are taken together or not at all, since their place in the order is the same.
    """
    sized = stored(docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{source}`").alias("source"), word_count(F.col(f"`{text}`")).alias("size"))
                   .withColumn("place", F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit(2**62 - 1))), "sizes")
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")), "sources")
    sources = fill_targets(weigh_sources(sources), max_epochs)
    sources = stored(sources.select(F.col("source").alias("s"), F.col("size").alias("source_size"), "target",
                                    F.floor(F.when(F.col("size") > 0, F.col("target") / F.col("size") + 1e-9).otherwise(0)).alias("whole"),
                                    F.ceil(F.col("n") / RANGE_DOCUMENTS).alias("ranges")), "targets")
    # The sources are few next to the documents; which join runs is left to their measured size.
    rows = sized.join(sources, F.col("source").eqNullSafe(F.col("s"))).withColumn("range", F.floor(F.col("place") / (2.0**62 / F.col("ranges"))))
    sums = rows.groupBy("s", "range").agg(F.sum("size").alias("sum"))
    earlier = Window.partitionBy("s").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("s").alias("s2"), F.col("range").alias("range2"), F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("s", "range").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    walked = rows.withColumn("upto", F.sum("size").over(within)).join(sums, F.col("s").eqNullSafe(F.col("s2")) & (F.col("range") == F.col("range2")))
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    extra = (F.col("size") > 0) & (middle < F.col("target") - F.col("whole") * F.col("source_size"))
    copies = F.col("whole") + extra.cast("long")
    return walked.select("doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs` as the mix takes them: left out, once, or repeated, with the same columns."""
    key = options.get("key", "doc_id")
    mix = stored(mix_sources(docs, **options).where("copies > 0").select(F.col("doc_id").alias("__key"), "copies").distinct(), "mix")
    taken = docs.join(sent_if_small(mix), docs[key] == F.col("__key"))
    return taken.select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1).cast("long"), mix["copies"])).alias("__copy")).drop("__copy")
