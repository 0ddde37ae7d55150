"""Document quality from a regularised quadratic discriminant.

Each class of labelled documents is a normal distribution over transformed text statistics. Its
covariance is shrunk towards its own diagonal and towards what both classes share, so that rare
classes and constant features stay invertible. A document's score comes from the difference of the
two log densities, whose Mahalanobis distances use Cholesky factors computed once when fitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportmeter.llm.store import stored, text_columns
from sportmeter.llm.textbytes import slices, sums_by
from sportmeter.llm.textstats import COMMA, DIGIT, LETTER, SHOUT, STOP, UPPER, TextStats


def features(texts: pa.Array) -> np.ndarray:
    """One row for each text: shares and sizes, by root or logarithm so that they spread evenly."""
    s = TextStats(texts)
    words, size = np.maximum(s.n_words, 1), np.maximum(np.diff(s.offsets), 1)
    stutter = np.append(False, s.hashes[1:] == s.hashes[:-1])[:len(s.hashes)]
    return np.column_stack([
        np.log1p(s.n_words), np.log(1 + s.word_chars / words), np.log1p(s.n_words / np.maximum(s.n_lines, 1)),
        np.sqrt(s.n_symbols / words), np.sqrt(s.count(UPPER) / size), np.sqrt(s.count(SHOUT) / words),
        np.sqrt(s.count(DIGIT) / size), np.sqrt(s.count(COMMA) / words), np.sqrt(s.count(STOP) / words),
        1 - s.count(LETTER) / size, np.sqrt(s.n_dup_lines / np.maximum(s.n_lines, 1)), np.sqrt(s.n_repeat_words / words),
        np.sqrt(sums_by(s.words.bounds, stutter) / words),
    ])


@dataclass
class QuadraticDiscriminant:
    """Mean, inverse Cholesky factor of the covariance and log normaliser of each class, with log odds."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray
    tempering: float

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrink: float, pool: float, tempering: float) -> QuadraticDiscriminant:
        """From each class's number of rows, sum of rows and sum of outer products."""
        n = np.maximum(counts, 1)[:, None]
        means = sums / n
        scatter = squares - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        shared = scatter.sum(0) / max(counts.sum() - len(counts), 1)
        whiten, offsets = [], []
        for k in range(len(counts)):
            own = (scatter[k] + pool * shared) / max(counts[k] + pool, 1)
            own = (1 - shrink) * own + shrink * np.diag(np.diag(own)) + np.diag(1e-6 + 0.01 * np.diag(shared))
            factor = np.linalg.cholesky(own)
            whiten.append(np.linalg.inv(factor))
            offsets.append(np.log(counts[k] + 1) - np.log(np.diag(factor)).sum())
        return cls(means, np.array(whiten), np.array(offsets), tempering)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [o - 0.5 * (((rows - m) @ w.T) ** 2).sum(1) for m, w, o in zip(self.means, self.whiten, self.offsets, strict=True)]
        return 1 / (1 + np.exp(-np.clip((density[1] - density[0]) * self.tempering, -500, 500)))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        rows = features(part.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
        yield pa.record_batch({"doc_id": part.column("doc_id").cast(pa.int64()), "features": lists})


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, sum and sum of outer products of the labelled rows of one task, for each class."""
    totals = {}
    for part in batches:
        if len(part):
            labels = part.column("label").to_numpy(zero_copy_only=False)
            rows = part.column("features").flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
            for k in (0, 1):
                own = rows[labels == k]
                moments = np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
                totals[k] = totals.get(k, 0) + moments
    if totals:
        yield pa.record_batch({"label": pa.array(list(totals), pa.int32()), "moments": pa.array([m.tolist() for m in totals.values()], pa.list_(pa.float64()))})


def _scored(batches: Iterator[pa.RecordBatch], model: QuadraticDiscriminant | None) -> Iterator[pa.RecordBatch]:
    for part in batches:
        rows = part.column("features").flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
        score = model.score(rows) if model and len(rows) else np.full(len(part), 0.5)
        yield pa.record_batch({"doc_id": part.column("doc_id"), "score": score})


def quality_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                   shrink: float = 0.2, pool: float = 50.0, tempering: float = 1.0) -> DataFrame:
    """(doc_id, score): how likely each document is of class 1, learned from the rows of `labels`.

    `labels` holds (key, label) with label 0 or 1; other labels, null keys and keys without a document
    teach nothing, repeated rows count as often as they occur. All labelled rows are used: each task sums up its
    own, so the sums that reach the driver are of one fixed size. Null and empty texts get a score
    like any other. Without labels of both classes every score is 0.5.
    """
    measured = stored(text_columns(docs, key, text).mapInArrow(_measured, "doc_id long, features array<double>"), "features")
    known = labels.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{label}`").cast("int").alias("label")).where("label in (0, 1)")
    parts = measured.join(known, "doc_id").select("label", "features").mapInArrow(_moments, "label int, moments array<double>")
    moments = parts.select("label", F.posexplode("moments").alias("i", "x")).groupBy("label", "i").agg(F.sum("x").alias("x")).groupBy("label").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("m"))
    found = {r["label"]: np.array([x["x"] for x in r["m"]]) for r in moments.collect()}
    model = None
    if len(found) == 2 and all(m[0] > 0 for m in found.values()):
        total = np.array([found[0], found[1]])
        d = int((np.sqrt(4 * total.shape[1] - 3) - 1) / 2)
        model = QuadraticDiscriminant.fit(total[:, 0], total[:, 1:d + 1], total[:, d + 1:].reshape(2, d, d), shrink, pool, tempering)
    return measured.mapInArrow(partial(_scored, model=model), "doc_id long, score double")
