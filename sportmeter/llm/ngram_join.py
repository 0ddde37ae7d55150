"""Groups of documents whose sets of word n-grams are similar, by an exact join.

Documents and n-grams form a sparse 0/1 matrix; the product of the matrix with its transpose holds
the number of n-grams that any two documents share. Only the part of the product that can hold a
similar pair is computed:

* Documents with equal sets are one row of the matrix.
* Two sets with a Jaccard similarity of `t` share an n-gram among the first `n - ceil(t*n) + 1` of
  each, in any order common to all documents. Only those entries are multiplied. N-grams that a
  fixed share of all documents holds come last in that order, the rest go by hash, so a passage that
  many documents share meets in few products.
* The product is taken in blocks of n-grams, one for each shuffle partition. Two sets share no more than what
  either holds from the first shared n-gram on. An entry behind so many n-grams of its own document that the
  rest cannot reach the bound is therefore not multiplied.
* Groups of thousands of near copies would still give all their pairs. So each entry is first
  compared with the document that has the fewest other n-grams before this one, which is the least edited copy, then
  with one more chosen by hash; this joins such groups in linear time, and the full product is then taken
  between different groups alone.
* Documents that are alike but not similar share many n-grams. Each entry knows a few n-grams before it that its
  document also shares, so two documents that have met in one of them are not paired once more.

* A set has marks, one for each class of n-grams: whether it holds an odd number of them. Where the marks
  of two sets differ, so do the sets, which bounds how much they share. There are 512 for every set and, for
  larger ones, about as many more as the set has n-grams; so they settle most pairs that are alike but not
  similar at any size, with a fiftieth of the bytes of the sets.

Every pair that is left is decided on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportmeter.llm.components import connected_components
from sportmeter.llm.store import sent_if_small, stored, text_columns
from sportmeter.llm.textbytes import Words, mix, order_within, ranges, slices, utf8, window_hashes, windows_within

#: An n-gram in this share of all documents is ordered after the rarer ones. So at most
#: (mean set size / share) n-grams are, whatever the number of documents.
FREQUENT_SHARE = 0.0003
#: Sets are made for so many bytes of text at once, each of which takes sixty times as much memory.
PART_BYTES = 256 << 10
#: N-grams are counted over so many entries at a time.
COUNTED = 1 << 20
#: Before all pairs, documents are compared with two others of each n-gram that more than so many share.
FEW = 4
#: Shared n-grams before an entry that are compared to see whether two documents have met already.
BEFORE = 4
MARKS = tuple(f"marks_{i}" for i in range(8))
#: Most marks of a set besides those.
WIDEST = 1 << 14


def gram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each text: values sorted by text and value, their texts, and set sizes.

    A text with fewer than `width` words has one n-gram, all its words; one without words has none.
    """
    words = Words(*utf8(texts), lower=True)
    hashes, bounds, counts = words.hashes(), words.bounds, words.counts
    values = [window_hashes(hashes, width)[windows_within(bounds, width)]]
    doc = [np.repeat(np.arange(len(counts)), np.maximum(counts - width + 1, 0))]
    for n in range(1, width):
        rows = np.flatnonzero(counts == n)
        doc.append(rows)
        values.append(window_hashes(hashes, n)[bounds[rows]])
    doc, values = np.concatenate(doc), np.concatenate(values) >> np.uint64(1)
    order = order_within(doc, values)
    doc, values = doc[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (values[1:] != values[:-1])
    doc, values = doc[new], values[new]
    return values, doc, np.bincount(doc, minlength=len(counts))


def set_ids(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values), out=total[1:])
    ends = np.cumsum(sizes)
    return (mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def set_marks(values: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """512 bits for each set, in eight columns: whether it holds an odd number of values with each ending in nine bits."""
    bits = np.uint64(1) << (values & np.uint64(63))
    ends = np.cumsum(sizes)
    marks = {}
    for i, name in enumerate(MARKS):
        total = np.zeros(len(values) + 1, np.uint64)
        np.bitwise_xor.accumulate(np.where(values >> np.uint64(6) & np.uint64(7) == i, bits, np.uint64(0)), out=total[1:])
        marks[name] = (total[ends] ^ total[ends - sizes]).view(np.int64)
    return marks


def wide_marks(values: np.ndarray, doc: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Like `set_marks`, a power of two of bits for each set: at least its size, WIDEST at most, none up to 256 n-grams."""
    exponents = np.minimum(np.ceil(np.log2(np.maximum(sizes, 1))), np.log2(WIDEST)).astype(np.int64)
    widths = np.where(sizes > 256, 1 << exponents, 0)
    ends = np.cumsum(widths)
    large = widths[doc] > 0
    values, doc = values[large].astype(np.int64), doc[large]
    odd = np.bincount((ends - widths)[doc] + (values & (widths[doc] - 1)), minlength=int(widths.sum())) & 1
    offsets = np.concatenate([[0], ends // 8]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.packbits(odd.astype(np.uint8), bitorder="little"))])


def _profiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A row for each document, and a row for each n-gram that is frequent among those counted together."""
    held, n = [], 0
    for part in slices(batches, limit=PART_BYTES):
        values, doc, sizes = gram_sets(part.column("text"), width)
        yield pa.record_batch({
            "doc_id": part.column("doc_id").cast(pa.int64()), "node": set_ids(values, sizes), "size": sizes.astype(np.int64),
            "gram": np.zeros(len(part), bool), **set_marks(values, sizes), "wide": wide_marks(values, doc, sizes),
        })
        held.append(values)
        n += len(part)
        if sum(map(len, held)) >= COUNTED:
            held = np.concatenate(held)
            yield _frequent(held, n)
            held, n = [], 0
    if held:
        held = np.concatenate(held)
        yield _frequent(held, n)


def _frequent(values: np.ndarray, n: int) -> pa.RecordBatch:
    """The n-grams that many of `n` documents hold, as rows of `_profiles`."""
    values.sort()
    least = max(3, int(np.ceil(FREQUENT_SHARE * n)))
    found = np.unique(values[least - 1:][values[least - 1:] == values[:max(len(values) - least + 1, 0)]])
    seen = np.searchsorted(values, found, "right") - np.searchsorted(values, found)
    none = pa.nulls(len(found), pa.int64())
    return pa.record_batch({"doc_id": none, "node": found.astype(np.int64), "size": seen, "gram": np.ones(len(found), bool), **dict.fromkeys(MARKS, none), "wide": pa.nulls(len(found), pa.binary())})


def _prefixes(batches: Iterator[pa.RecordBatch], width: int, percent: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(gram, node, size, rest) of the entries that a similar pair must share; equal sets once in a task.

    `rest` is the number of the set's n-grams from this one on.
    """
    done = np.zeros(0, np.int64)
    for part in slices(batches, limit=PART_BYTES):
        values, doc, sizes = gram_sets(part.column("text"), width)
        nodes = set_ids(values, sizes)
        fresh = np.zeros(len(nodes), bool)
        fresh[np.unique(nodes, return_index=True)[1]] = True
        fresh &= (sizes > 0) & ~np.isin(nodes, done)
        done = np.union1d(done, nodes[fresh])
        late = np.isin(values, frequent)
        order = order_within(doc, values | (late.astype(np.uint64) << np.uint64(63)))
        keep = np.where(fresh, prefix_length(sizes, percent), 0)
        at = order[ranges(np.cumsum(sizes) - sizes, keep)]
        rest = np.repeat(sizes, keep) - ranges(np.zeros_like(keep), keep)
        yield pa.record_batch({"gram": values[at].astype(np.int64), "node": np.repeat(nodes, keep), "size": np.repeat(sizes, keep).astype(np.int32), "rest": rest.astype(np.int32)})


def prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    return sizes + (-percent * sizes) // 100 + 1


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, limit=PART_BYTES):
        values, _, sizes = gram_sets(part.column("text"), width)
        grams = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values.astype(np.int64)))
        yield pa.record_batch({"node": set_ids(values, sizes), "grams": grams})


def _allowed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Those pairs (a, b) that can be similar by their wide marks."""
    for part in batches:
        total = part.column("size_a").to_numpy() + part.column("size_b").to_numpy()
        one, other = part.column("wide_a"), part.column("wide_b")
        lengths = np.stack([pc.binary_length(one).to_numpy(), pc.binary_length(other).to_numpy()], axis=1)
        keep = np.ones(len(part), bool)
        for x, y in np.unique(lengths, axis=0):
            if x and y:
                rows = np.flatnonzero((lengths == (x, y)).all(axis=1))
                differing = np.bitwise_count(_folded(one.take(rows), min(x, y)) ^ _folded(other.take(rows), min(x, y))).sum(axis=1, dtype=np.int64)
                keep[rows] = (total[rows] - differing) * (100 + percent) >= 2 * percent * total[rows]
        yield part.select(["a", "b"]).filter(pa.array(keep))


def _folded(marks: pa.Array, length: int) -> np.ndarray:
    """Marks of equal length, brought to `length` bytes: classes that are one class there are put together."""
    data = np.frombuffer(b"".join(marks.to_pylist()), np.uint8)
    return np.bitwise_xor.reduce(data.reshape(len(marks), -1, length), axis=1)


def _similar(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, marks: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose whole sets reach the similarity; only where the marks allow it are these looked at."""
    one, other = (marks.select(F.col("node").alias(k), *(F.col(c).alias(f"{c}_{k}") for c in ("size", *MARKS, "wide"))) for k in "ab")
    close = pairs.join(one, "a").join(other, "b").where(_close(percent)).select("a", "b", "size_a", "size_b", "wide_a", "wide_b")
    pairs = stored(close.mapInArrow(partial(_allowed, percent=percent), "a long, b long"), "pairs")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    chosen = profiles.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    sets = stored(docs.join(sent_if_small(stored(chosen.select("doc_id"), "chosen")), "doc_id", "left_semi").mapInArrow(partial(_sets, width=width), "node long, grams array<long>"), "sets")
    one = sets.select(F.col("node").alias("a"), F.col("grams").alias("x"))
    other = sets.select(F.col("node").alias("b"), F.col("grams").alias("y"))
    shared = pairs.join(one, "a").join(other, "b").select("a", "b", (F.size("x") + F.size("y")).alias("total"), F.size(F.array_intersect("x", "y")).alias("n"))
    return stored(shared.where(F.expr(f"100 * n >= {percent} * (total - n)")).select("a", "b"), "similar")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document the size of its n-gram set and the smallest document it is linked to.

    Words are runs without ASCII white space, A-Z in lower case. Two documents are linked when their
    sets have a Jaccard similarity of at least `percent` / 100; `component_id` is the smallest key
    reachable over links, the document's own included. Documents without words (null or empty text)
    are linked with nothing. An empty table gives an empty result. Other columns are ignored.
    """
    docs = text_columns(docs, key, text)
    seen = stored(docs.mapInArrow(partial(_profiles, width=width), "doc_id long, node long, size long, gram boolean, " + ", ".join(f"{m} long" for m in MARKS) + ", wide binary"), "profiles")
    profiles = seen.where("not gram").drop("gram", *MARKS, "wide")
    marks = stored(seen.where("not gram and size > 0").groupBy("node").agg(*(F.first(m).alias(m) for m in ("size", *MARKS, "wide"))), "marks")
    least = FREQUENT_SHARE * profiles.count()
    frequent = np.array([r[0] for r in seen.where("gram").groupBy("node").agg(F.sum("size").alias("n")).where(F.col("n") >= least).select("node").toLocalIterator()], np.int64)

    entries = docs.mapInArrow(partial(_prefixes, width=width, percent=percent, frequent=np.sort(frequent).astype(np.uint64)), "gram long, node long, size int, rest int")
    same = Window.partitionBy("gram")
    shared = entries.select("*", F.min("node").over(same).alias("lo"), F.max("node").over(same).alias("hi"), F.min(_centre()).over(same)["node"].alias("centre"))
    postings = stored(shared.where("lo <> hi").drop("lo", "hi").distinct(), "postings")

    # A first, rough grouping: pairs that share a tenth of their prefixes with the centre of an n-gram.
    stars = postings.where("node <> centre").groupBy("centre", "node", "size").agg(F.count("*").alias("n")).where(f"1000 * n >= {100 - percent} * size")
    stars = _similar(stars.select(F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")).distinct(), docs, profiles, marks, width, percent)
    apart = _apart(postings, connected_components(stars))
    links = stars.union(_similar(_with_hubs(apart, percent), docs, profiles, marks, width, percent))
    apart = _apart(postings, connected_components(links))
    groups = connected_components(links.union(_similar(_all_pairs(apart, percent), docs, profiles, marks, width, percent)))

    named = profiles.join(groups, "node", "left").select("doc_id", "size", F.when(F.col("size") > 0, F.coalesce("component", "node")).alias("component"))
    named = stored(named, "named")
    first = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return named.join(first, "component", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))


def first_of_groups(docs: DataFrame, width: int = 5, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` without those that `similar_groups` puts behind a smaller key."""
    groups = similar_groups(docs, width, percent, key, text)
    behind = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__key")).distinct(), "behind")
    return docs.join(sent_if_small(behind), docs[key] == F.col("__key"), "left_anti")


def _apart(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of n-grams that documents of different groups share."""
    entries = postings.select("gram", "node", "size", "rest").join(sent_if_small(stored(groups, "groups")), "node", "left").withColumn("component", F.coalesce("component", "node"))
    same = Window.partitionBy("gram")
    differing = entries.select("*", F.min("component").over(same).alias("lo"), F.max("component").over(same).alias("hi"), F.count("*").over(same).alias("sharing"))
    return stored(differing.where("lo <> hi").drop("lo", "hi"), "entries")


def _close(percent: int) -> str:
    """Whether documents a and b can be similar by the sizes and marks of their sets."""
    # Sets that differ in at least d n-grams share at most half of what is left of both.
    differing = " + ".join(f"bit_count({m}_a ^ {m}_b)" for m in MARKS)
    return f"{_sized(percent)} and (size_a + size_b - ({differing})) * {100 + percent} >= {2 * percent} * (size_a + size_b)"


def _sized(percent: int) -> str:
    return f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)"


def _centre() -> Column:
    """Sorts the documents of an n-gram by the share of their sets that comes before it."""
    return F.struct((1 - F.col("rest") / F.col("size")).alias("before"), "node")


def _reachable(percent: int) -> str:
    """Whether documents a and b can be similar if this is the first n-gram that they share."""
    return f"least(rest_a, rest_b) * {100 + percent} >= {percent} * (size_a + size_b)"


def _pairs(entries: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in different groups that can be similar by an n-gram of both tables.

    With a column `before` in both, those that have an n-gram in common there are left out.
    """
    columns = ["node", "size", "rest", "component", *(["before"] if "before" in entries.columns else [])]
    one, other = (df.select("gram", *(F.col(c).alias(f"{c}_{k}") for c in columns)) for df, k in ((entries, "a"), (others, "b")))
    pairs = one.join(other, "gram").where("component_a <> component_b").where(_reachable(percent))
    return pairs.where("not arrays_overlap(before_a, before_b)") if "before" in columns else pairs


def _with_hubs(entries: DataFrame, percent: int) -> DataFrame:
    """Each document with two others of each n-gram that many share: its centre and one chosen by hash."""
    entries = entries.where(F.col("sharing") > FEW)
    row = F.struct("node", "size", "rest", "component")
    hubs = entries.groupBy("gram").agg(F.array(F.min_by(row, _centre()), F.min_by(row, F.xxhash64("node"))).alias("hubs"))
    pairs = _pairs(entries, hubs.select("gram", F.inline(F.array_distinct("hubs"))), percent)
    return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def _all_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents in different groups that can be similar."""
    # The first n-gram that two documents share has no shared one before it, so each pair is found there.
    earlier = Window.partitionBy("node").orderBy(F.desc("rest")).rowsBetween(-BEFORE, -1)
    entries = entries.withColumn("before", F.collect_list("gram").over(earlier))
    return _pairs(entries, entries, percent).where("node_a < node_b").select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
