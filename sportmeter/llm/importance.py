"""Drawing documents so that the sample resembles a target text collection.

Word n-grams are hashed into a fixed number of buckets. A bucket's gain is the logarithm of how much
more frequent it is in the target than in the corpus, and a document's weight is the mean gain of its
n-grams. Adding Gumbel noise to the weights and taking the highest scores draws documents without
replacement, each with a chance in proportion to its importance.

Texts are cut and looked up by Arrow kernels: lower case, split, flatten and dictionary encoding
turn a batch into indices of distinct words. Indices shifted against each other form the n-grams,
so only distinct ones are ever hashed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportmeter.llm.store import stored, text_columns
from sportmeter.llm.textbytes import slices

#: What separates words: every ASCII character but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Gains are integers, in thousandths of a natural logarithm.
UNIT = 1000


def gram_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and bucket of every run of 1 to `longest` words, and the number of words of each text."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN)
    text, words = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).dictionary_encode()
    distinct, word = [w.encode() for w in words.dictionary.to_pylist()], words.indices.to_numpy()
    # A separator at either end of a text leaves an empty word there.
    filled = np.array([bool(w) for w in distinct], bool)[word]
    text, word = text[filled], word[filled]
    sums = np.array([crc32(w) for w in distinct], np.int64)
    at, gram = np.arange(len(word)), word.astype(np.int64)
    found = [(text, sums[gram])]
    for n in range(2, longest + 1):
        fits = np.flatnonzero(at + n <= len(word))
        fits = fits[text[at[fits]] == text[at[fits] + n - 1]]
        at = at[fits]
        pairs, gram = np.unique(gram[fits] * len(distinct) + word[at + n - 1], return_inverse=True)
        # The checksum of a longer n-gram goes on from that of the words before.
        sums = np.array([crc32(b" " + distinct[p % len(distinct)], int(sums[p // len(distinct)])) for p in pairs.tolist()], np.int64)
        found.append((text[at], sums[gram]))
    text_of, sum_of = (np.concatenate(x) for x in zip(*found, strict=True))
    return text_of, sum_of % buckets, np.bincount(text, minlength=len(texts))


def _counted(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for part in slices(batches):
        total += np.bincount(gram_buckets(part.column("text"), longest, buckets)[1], minlength=buckets)
    used = np.flatnonzero(total)
    yield pa.record_batch({"bucket": used, "n": total[used]})


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Number of n-grams of a table with a column `text` in each bucket; one number a bucket reaches the driver."""
    counts = np.zeros(buckets, np.int64)
    parts = texts.select(F.col("text")).mapInArrow(partial(_counted, longest=longest, buckets=buckets), "bucket long, n long")
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much each bucket speaks for the target, with one n-gram added to each bucket of both."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(UNIT * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _weighed(batches: Iterator[pa.RecordBatch], longest: int, gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        text, bucket, n_words = gram_buckets(part.column("text"), longest, len(gains))
        n, total = np.bincount(text, minlength=len(part)), np.zeros(len(part), np.int64)
        np.add.at(total, text, gains[bucket])
        yield pa.record_batch({"doc_id": part.column("doc_id").cast(pa.int64()), "n_features": n.astype(np.int64), "n_words": n_words.astype(np.int64), "weight": total // np.maximum(n, 1)})


def gumbel(key: Column, seed: int) -> Column:
    """Gumbel noise in the unit of the gains, fixed by the key and the seed."""
    head = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-UNIT * F.log(-F.log((head + 0.5) / 2.0**32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000, min_words: int = 20, seed: int = 2024,
             key: str = "doc_id", text: str = "text", target_text: str = "text") -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; `rank` is null for those not drawn.

    Words are runs of ASCII letters and digits and all characters beyond ASCII, A-Z in lower case. Of
    the documents with at least `min_words` words, `percent` of a hundred are drawn, rounded down, and
    ranked from 1 by score, equal scores by key. Null and empty texts have no features and a weight
    of 0; they count for neither side. Repeated rows are scored alike and ranked one after the other. An
    empty target favours documents of rare words; an empty table gives an empty result. Other
    columns are ignored.
    """
    docs = text_columns(docs, key, text)
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(text_columns(target, target_text, target_text), longest, buckets))
    weighed = docs.mapInArrow(partial(_weighed, longest=longest, gains=gains), "doc_id long, n_features long, n_words long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)), "scores")
    return _ranked(scored, F.col("n_words") >= min_words, percent).select("doc_id", "n_features", "weight", "score", "rank")


def _ranked(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Add `rank` to the rows with the highest scores, without bringing them together.

    Scores are integers of a limited range, so their histogram stays small at any number of rows. It
    tells how many rows precede each score, and rows are then ordered within their score alone.
    """
    levels = scored.where(eligible).groupBy("score").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = stored(levels.withColumn("before", before), "levels")
    wanted = (levels.agg(F.sum("count")).first()[0] or 0) * percent // 100
    drawn = levels.where(F.col("before") < wanted).select("score", "before")
    lowest = drawn.agg(F.min("score")).first()[0]
    high = eligible & (F.col("score") >= F.lit(lowest)) if lowest is not None else F.lit(False)
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    top = scored.where(high).join(F.broadcast(drawn), "score").withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return scored.where(~high).withColumn("rank", F.lit(None).cast("long")).unionByName(top.drop("before"))
