"""Removing passages that occur earlier, in the same or another document.

A byte goes when a string of LENGTH bytes that covers it also starts somewhere earlier. Comparing
the suffix at every byte would exchange many times the corpus, so strings are compared
by anchors. The anchor of a string is its smallest hashed part of PART bytes; equal strings have
equal anchors at equal places, and neighbouring strings mostly share theirs. A run of strings with
one anchor is a stretch of text, and only stretches are exchanged:

1. Stretches are brought together by their anchor's content. One that equals an earlier stretch is
   repeated as a whole. One whose anchor is found nowhere else repeats nothing.
2. What is left are the first of several different stretches around equal anchors: the
   edges of passages, and near copies. For these alone every string is hashed and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sportmeter.llm.store import BROADCAST_BYTES, stored, text_columns
from sportmeter.llm.textbytes import mix, ranges, slices, span_hashes, utf8

LENGTH = 100
PART = 40
#: Bits of a place within a batch, below the bits of a hash.
PLACE_BITS = 28


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every `width` successive keys, from running minima of blocks in both directions."""
    n = len(keys) - width + 1
    padded = np.concatenate([keys, np.full(-len(keys) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _stretches(batches: Iterator[pa.RecordBatch], length: int, part: int) -> Iterator[pa.RecordBatch]:
    """Runs of strings with one anchor: hashes of the anchor and of the run, its first string and their number."""
    for batch in slices(batches):
        data, offsets = utf8(batch.column("text"))
        strings = np.maximum(np.diff(offsets) - length + 1, 0)
        if not strings.any():
            continue
        starts = np.arange(len(data) - part + 1)
        parts = span_hashes(data, starts, starts + part)
        keys = (parts >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | starts.astype(np.uint64)
        # Strings that cross into the next document are computed too, and left out here.
        at = ranges(offsets[:-1], strings)
        doc = np.repeat(np.arange(len(strings)), strings)
        anchor = (_smallest(keys, length - part + 1)[at] & np.uint64(2**PLACE_BITS - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(doc) != 0)))
        count = np.diff(np.append(first, len(at)))
        begin, anchor, doc = at[first], anchor[first], doc[first]
        run = mix(span_hashes(data, begin, begin + count + length - 1) + (anchor - begin).astype(np.uint64))
        ids = batch.column("doc_id").cast(pa.int64()).to_numpy()
        ids, start, content = ids[doc], begin - offsets[doc], parts[anchor]
        # A stretch that an earlier one in this batch equals is known to be repeated. It goes anywhere
        # rather than to its anchor, so that many copies do not meet in one task.
        order = np.lexsort((start, ids, run))
        again = order[1:][np.diff(run[order]) == 0]
        content[again] = mix(run[again] + again.astype(np.uint64))
        known = np.zeros(len(run), bool)
        known[again] = True
        yield pa.record_batch({"anchor": content.view(np.int64), "run": run.view(np.int64), "doc_id": ids, "start": start.astype(np.int32), "strings": count.astype(np.int32), "known": known})


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Hash of every string of the given runs of each text."""
    for batch in slices(batches):
        data, offsets = utf8(batch.column("text"))
        starts, strings, doc = _runs(batch.column("runs"))
        at = ranges(offsets[doc] + starts, strings)
        ids = np.repeat(batch.column("doc_id").cast(pa.int64()).to_numpy()[doc], strings)
        yield pa.record_batch({"hash": span_hashes(data, at, at + length).view(np.int64), "doc_id": ids, "start": (at - np.repeat(offsets[doc], strings)).astype(np.int32)})


def _runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings and row of each run in a column of lists."""
    flat = column.flatten()
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return flat.field("start").to_numpy().astype(np.int64), flat.field("strings").to_numpy().astype(np.int64), np.repeat(np.arange(len(column)), sizes)


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = utf8(batch.column("text"))
        starts, strings, doc = _runs(batch.column("runs"))
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, offsets[doc] + starts, 1)
        np.add.at(edge, offsets[doc] + starts + strings + length - 1, -1)
        gone = np.cumsum(edge)[:-1] > 0
        removed, spans, digests, texts = [], [], [], []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            out = gone[a:b]
            rest = data[a:b][~out].tobytes() if out.any() else data[a:b].tobytes()
            removed.append(b - a - len(rest))
            spans.append(int(out[:1].sum() + (out[1:] & ~out[:-1]).sum()))
            digests.append(hashlib.sha256(rest).hexdigest())
            texts.append(rest)
        yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "n_bytes": np.diff(offsets), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                               "kept_sha256": pa.array(digests, pa.string()), "kept": pa.array(texts, pa.binary())})


def remove_repeats(docs: DataFrame, length: int = LENGTH, part: int = PART, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) of every document without repeated passages.

    Texts are UTF-8 bytes; a null text counts as empty. Strings never cross documents. "Earlier" is a
    smaller key, or an earlier start in the same text, and is judged on the input, not on what is
    left. `kept` are the remaining bytes, which may start or end inside a character. Texts under
    `length` bytes lose nothing. Keys must be unique. Other columns are ignored.
    """
    docs = text_columns(docs, key, text)
    stretches = docs.mapInArrow(partial(_stretches, length=length, part=part), "anchor long, run long, doc_id long, start int, strings int, known boolean").repartition("anchor")
    equal, around = Window.partitionBy("anchor", "run").orderBy("doc_id", "start"), Window.partitionBy("anchor")
    ranked = stretches.withColumn("place", F.row_number().over(equal)).select("*", (F.min("run").over(around) != F.max("run").over(around)).alias("varied"))
    shared = stored(ranked.where("known or place > 1 or varied").select("doc_id", "start", "strings", (F.col("known") | (F.col("place") > 1)).alias("repeated")), "stretches")

    edges = stored(_by_document(shared.where("not repeated")), "edges")
    strings = docs.join(_sent_by_length(edges), "doc_id").mapInArrow(partial(_strings, length=length), "hash long, doc_id long, start int")
    later = strings.withColumn("place", F.row_number().over(Window.partitionBy("hash").orderBy("doc_id", "start"))).where("place > 1")
    gone = shared.where("repeated").select("doc_id", "start", "strings").union(later.select("doc_id", "start", F.lit(1)))
    runs = stored(_by_document(gone), "repeats")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return docs.join(_sent_by_length(runs), "doc_id", "left").mapInArrow(partial(_cut, length=length), schema)


def _by_document(runs: DataFrame) -> DataFrame:
    """The runs of each document as one list, which is no longer than its text."""
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))


def _sent_by_length(lists: DataFrame) -> DataFrame:
    total = lists.agg(F.sum(F.size("runs") + 2)).first()[0] or 0
    return F.broadcast(lists) if total * 16 <= BROADCAST_BYTES else lists
