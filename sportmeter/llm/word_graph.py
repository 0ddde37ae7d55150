"""Removing word passages that an earlier document holds, on a compacted de Bruijn graph.

Each run of WIDTH words is an edge of a graph whose nodes are the runs of one word less. A passage that
many documents share is a path without branches, and its edges repeat together. To follow every edge
would exchange many times the corpus, so paths are compacted before anything is exchanged:

1. The mark of an edge is the smallest hashed run of MARK words within it. Neighbouring edges mostly
   share their mark. Such a stretch of a document is one compacted path, sent to its mark under a
   single hash with its source coordinates: document, first word, number of edges.
2. Equal paths under a mark are joined to the earliest document that holds them. A mark with only
   one kind of path has no branches there, and its paths are settled as a whole.
3. Where several different paths meet under a mark, the graph may branch. Only the first of each kind is
   taken apart into edges, which are joined to their own earliest document.

Paths and edges are compared by mark and content, two independent hashes of 64 bits. Repeated stretches
are put back together along their coordinates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sportmeter.llm.store import stored, text_columns
from sportmeter.llm.textbytes import Words, mix, ranges, slices, utf8, window_hashes, windows_within

WIDTH = 13
MARK = 4
LOCATED = "mark long, path long, doc_id long, start int, edges int, known boolean"
#: Whether an earlier document holds the same path.
REPEATED = "known or doc_id > min(doc_id) over (partition by mark, path)"


def _edges(words: Words, width: int, mark: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and mark of the edge that starts at each word, also of those that cross into the next text."""
    hashes = words.hashes()
    edges, parts = window_hashes(hashes, width), window_hashes(hashes, mark)
    marks = parts[:len(edges)].copy()
    for i in range(1, width - mark + 1):
        np.minimum(marks, parts[i:i + len(edges)], out=marks)
    return edges, marks


def _located(marks: np.ndarray, content: np.ndarray, ids: np.ndarray, start: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    """Paths with their source coordinates. Those that an earlier document of the batch holds are settled at once.

    So each batch sends a passage to its mark only once, however many documents hold it.
    """
    order = np.lexsort((ids, content))
    heads = np.flatnonzero(np.append(True, np.diff(content[order]) != 0)[:len(order)])
    known = np.zeros(len(content), bool)
    known[order] = ids[order] > np.repeat(ids[order][heads], np.diff(np.append(heads, len(order))))
    # Settled paths that follow one another are one stretch. They need no mark; theirs spreads them evenly.
    joins = known[1:] & known[:-1] & (ids[1:] == ids[:-1]) & (start[1:] == start[:-1] + count[:-1])
    heads = np.flatnonzero(np.append(True, ~joins)[:len(known)])
    known, marks, content, ids, start = (x[heads] for x in (known, marks, content, ids, start))
    return pa.record_batch({"mark": np.where(known, mix(content ^ ids.astype(np.uint64)), marks).view(np.int64), "path": content.view(np.int64), "doc_id": ids,
                            "start": start.astype(np.int32), "edges": np.diff(np.append(np.append(0, np.cumsum(count))[heads], count.sum())).astype(np.int32), "known": known})


def _paths(batches: Iterator[pa.RecordBatch], width: int, mark: int) -> Iterator[pa.RecordBatch]:
    """Compacted paths of each text."""
    for batch in slices(batches):
        words = Words(*utf8(batch.column("text")))
        at = windows_within(words.bounds, width)
        if not len(at):
            continue
        edges, marks = _edges(words, width, mark)
        doc = np.repeat(np.arange(len(batch)), np.maximum(words.counts - width + 1, 0))
        first = np.flatnonzero(np.append(True, (np.diff(marks[at]) != 0) | (np.diff(doc) != 0)))
        count = np.diff(np.append(first, len(at)))
        begin, doc = at[first], doc[first]
        total = np.zeros(len(edges) + 1, np.uint64)
        np.cumsum(mix(edges), out=total[1:])
        path = mix(total[begin + count] - total[begin] + count.astype(np.uint64))
        yield _located(marks[begin], path, batch.column("doc_id").cast(pa.int64()).to_numpy()[doc], begin - words.bounds[doc], count)


def _stretches(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of edges and row of each stretch in a column of lists."""
    flat, sizes = column.flatten(), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return flat.field("start").to_numpy().astype(np.int64), flat.field("edges").to_numpy().astype(np.int64), np.repeat(np.arange(len(column)), sizes)


def _apart(batches: Iterator[pa.RecordBatch], width: int, mark: int) -> Iterator[pa.RecordBatch]:
    """The single edges of the given stretches."""
    for batch in slices(batches):
        words = Words(*utf8(batch.column("text")))
        edges, marks = _edges(words, width, mark)
        start, count, doc = _stretches(batch.column("stretches"))
        at = ranges(words.bounds[doc] + start, count)
        doc = np.repeat(doc, count)
        yield _located(marks[at], edges[at], batch.column("doc_id").cast(pa.int64()).to_numpy()[doc], at - words.bounds[doc], np.ones(len(at), np.int64))


def _kept(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = Words(*utf8(batch.column("text")))
        start, count, doc = _stretches(batch.column("stretches"))
        edge = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(edge, words.bounds[doc] + start, 1)
        np.add.at(edge, words.bounds[doc] + start + count + width - 1, -1)
        stay = np.cumsum(edge)[:-1] == 0
        left = np.append(0, np.cumsum(stay))[words.bounds]
        # The words that stay, each with a space after it, moved together.
        begin, size = words.starts[stay], (words.ends - words.starts)[stay]
        ends = np.append(0, np.cumsum(size + 1))
        joined = np.full(ends[-1], 0x20, np.uint8)
        joined[ranges(ends[:-1], size)] = words.data[ranges(begin, size)]
        cuts = ends[left].tolist()
        texts = [joined[a:max(a, b - 1)].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "n_words": words.counts.astype(np.int64), "n_removed": (words.counts - np.diff(left)).astype(np.int64),
                               "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()), "kept": pa.array(texts, pa.binary()).cast(pa.string())})


def without_shared_passages(docs: DataFrame, width: int = WIDTH, mark: int = MARK, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256, kept): every text without what a document of a smaller key holds.

    Words are runs without ASCII white space, compared as they stand. A word goes if some `width`
    consecutive words that cover it also stand in a document with a smaller key, judged on the input
    and not on what is left; repeats within one text stay. `kept` are the other words, joined by single
    spaces. Texts under `width` words lose nothing, null and empty ones have no words. Rows with one
    key count as one document and lose nothing to each other. Other columns are ignored.
    """
    docs = text_columns(docs, key, text)
    paths = docs.mapInArrow(partial(_paths, width=width, mark=mark), LOCATED).repartition("mark")
    around = Window.partitionBy("mark")
    joined = paths.withColumn("repeated", F.expr(REPEATED)).withColumn("branches", F.min("path").over(around) != F.max("path").over(around))
    joined = stored(joined.where("repeated or branches").select("doc_id", "start", "edges", "repeated"), "paths")

    edges = _with_stretches(docs, joined.where("not repeated"), "inner").mapInArrow(partial(_apart, width=width, mark=mark), LOCATED)
    later = edges.withColumn("repeated", F.expr(REPEATED)).where("repeated").select("doc_id", "start", "edges")
    gone = joined.where("repeated").select("doc_id", "start", "edges").union(later)
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
    return _with_stretches(docs, gone, "left").mapInArrow(partial(_kept, width=width), schema)


def _with_stretches(docs: DataFrame, stretches: DataFrame, how: str) -> DataFrame:
    """Add to each document the list of its stretches, which is no longer than its text.

    The lists grow with the corpus, so both sides are exchanged by key at every size.
    """
    lists = stretches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "edges")).alias("stretches"))
    return docs.join(lists.hint("merge"), "doc_id", how)
