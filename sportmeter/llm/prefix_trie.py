"""The prefix tree of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are dealt to shards of neighbouring keys. A shard's index is vertical: for every
position and turn it holds the set of conversations with that turn there, as the bits of one number. The
tree is walked depth first. A node's set, intersected with the sets of the next position, gives its
children; counting bits gives their sizes, and the conversations that go no further are its list of
ends in that shard.

The same node turns up in many shards. It is known by a digest of all turns down to it, under which
its parts are added up. Of each node one shard holds the smallest conversation; only there does the
node count as a child and as a leaf, so sums up the tree of one shard add up to those of the whole.

A shard arrives sorted by position and is indexed in blocks of whole positions, so memory depends
on neither the length of a conversation nor how many share a turn.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sportmeter.llm.store import stored

#: Keys of one shard differ in so many low bits.
SHARD_BITS = 12
#: Turns that are indexed at once; a block ends with the position that reaches them.
BLOCK_TURNS = 1 << 17
ROWS = 10_000

WALKED = pa.schema({"shard": pa.int64(), "number": pa.int64(), "parent": pa.int64(), "node": pa.binary(), "above": pa.binary(), "depth": pa.int64(), "members": pa.int64(),
                    "least": pa.int64(), "size": pa.int64(), "inner": pa.bool_(), "ends": pa.list_(pa.int16())})
SUMMED = pa.schema({"node": pa.binary(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_bytes": pa.int64()})


class Trie(NamedTuple):
    """`nodes`: one row for each node; `ends`: (node, shard, ends), the conversations that end at a node, shard by shard in ascending order."""

    nodes: DataFrame
    ends: DataFrame


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns), strict=True)


def _tables(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def _blocks(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Whole positions of one shard, at most a position more than BLOCK_TURNS."""
    held = []
    for row in rows:
        if held and (row[0] != held[-1][0] or len(held) >= BLOCK_TURNS and row[1] != held[-1][1]):
            yield held
            held = []
        held.append(row)
    if held:
        yield held


def _bits(members: int) -> list[int]:
    found = []
    while members:
        found.append((members & -members).bit_length() - 1)
        members &= members - 1
    return found


def _walk(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The nodes of each shard's tree, every one after its parent, from (shard, position, member, code, size, last)."""
    shard, open_nodes, number = None, [], 0
    for block in _blocks(rows):
        postings, turns, sizes, ended = defaultdict(int), {}, {}, defaultdict(int)
        for _, position, member, code, size, last in block:
            postings[position, code] |= 1 << member
            turns[position, member] = code
            sizes[code] = size
            if last:
                ended[position] |= 1 << member
        if block[0][0] != shard:
            shard, number = block[0][0], 0
            # All conversations have the textless turn of position 0, which makes the root.
            open_nodes = [(-1, b"", 0, postings[0, b""])]
        final, stack, open_nodes = block[-1][1], open_nodes, []
        while stack:
            parent, above, position, left = stack.pop()
            while left:
                lowest = (left & -left).bit_length() - 1
                code = turns[position, lowest]
                members = left & postings[position, code]
                left ^= members
                onward = members & ~ended[position]
                node = hashlib.md5(above + code).digest()
                yield (shard, number, parent, node, above, position, members.bit_count(), (shard << SHARD_BITS) + lowest, sizes[code], onward > 0, _bits(members ^ onward))
                if onward:
                    (stack if position < final else open_nodes).append((number, node, position + 1, onward))
                number += 1


def _sum_up(rows: Iterator[tuple]) -> Iterator[tuple]:
    """What each node adds to its own sums and to those above it; children come before their parents."""
    shard, below = None, {}
    for at, number, parent, node, members, size, owned, leaf in rows:
        if at != shard:
            shard, below = at, {}
        children, leaves, saved = below.pop(number, (0, 0, 0))
        leaves, saved = leaves + leaf, saved + (members - owned) * size
        yield node, children, leaves, saved
        a, b, c = below.get(parent, (0, 0, 0))
        below[parent] = a + owned, b + leaves, c + saved


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The prefix tree of `turns` (conv_id, turn, role, text), ordered by turn, null first.

    A turn is its role and text, where null equals empty; equal turn numbers are ordered by content.
    `conversations` may name further conv_ids, which have no turns and end at the root. Rows with a
    null conv_id are ignored, repeated rows are turns of their own, other columns are ignored. An empty
    table has no nodes.

    Nodes have (node, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes): the
    smallest conversation through the node and through its parent, the number of conversations,
    children and childless nodes below or at it, and the bytes of text that need not be stored or
    computed again if its subtree is shared.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("said"), "turn", F.octet_length(text).cast("long").alias("size"),
                                                     F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("code"))
    keys = said.select("conv_id")
    if conversations is not None:
        keys = keys.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    roots = keys.distinct().select("conv_id", F.lit(0).alias("said"), F.lit(None).cast(said.schema["turn"].dataType).alias("turn"), F.lit(0).cast("long").alias("size"), F.lit(b"").alias("code"))
    # One exchange serves both the order within conversations and that within shards.
    dealt = said.unionByName(roots).withColumn("shard", F.shiftright("conv_id", SHARD_BITS)).repartition("shard")
    order = Window.partitionBy("shard", "conv_id").orderBy("said", "turn", "code")
    index = dealt.select("shard", (F.row_number().over(order) - 1).alias("position"), F.col("conv_id").bitwiseAND(F.lit(2**SHARD_BITS - 1)).alias("member"), "code", "size", F.lead("said").over(order).isNull().alias("last"))
    index = index.sortWithinPartitions("shard", "position")
    walked = stored(index.mapInArrow(
        lambda batches: _tables(_walk(_rows(batches, "shard", "position", "member", "code", "size", "last")), WALKED),
        "shard long, number long, parent long, node binary, above binary, depth long, members long, least long, size long, inner boolean, ends array<short>"), "walked")

    whole = stored(walked.groupBy("node").agg(F.first("above").alias("above"), F.first("depth").alias("depth"), F.min("least").alias("conv_id"), F.sum("members").alias("n_convs"), F.max("inner").alias("has_children")), "nodes")
    owned = F.col("least") == F.col("conv_id")
    parts = walked.join(whole.select("node", "conv_id", "has_children"), "node").select("shard", "number", "parent", "node", "members", "size", owned.cast("long").alias("owned"), (owned & ~F.col("has_children")).cast("long").alias("leaf"))
    summed = parts.repartition("shard").sortWithinPartitions("shard", F.desc("number")).mapInArrow(
        lambda batches: _tables(_sum_up(_rows(batches, "shard", "number", "parent", "node", "members", "size", "owned", "leaf")), SUMMED),
        "node binary, n_children long, n_leaves long, saved_bytes long")
    sums = summed.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_bytes")))
    parents = whole.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    nodes = whole.join(parents, "above", "left").join(sums, "node").select("node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    ends = walked.where(F.size("ends") > 0).select("node", "shard", F.transform("ends", lambda member: F.shiftleft("shard", SHARD_BITS) + member).alias("ends"))
    return Trie(nodes, ends)


def _digest(rows: Iterator[tuple]) -> Iterator[tuple]:
    current, digest = None, None
    for node, ends in rows:
        listed = ",".join(map(str, ends)).encode()
        if node == current:
            digest.update(b"," + listed)
            continue
        if digest:
            yield current, digest.hexdigest()
        current, digest = node, hashlib.sha256(listed)
    if digest:
        yield current, digest.hexdigest()


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of each node's ends as decimal numbers in ascending order, joined by commas.

    A digest is made in sequence, so one task reads all shards' lists of a node, one at a time.
    """
    schema = pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})
    ordered = ends.repartition("node").sortWithinPartitions("node", "shard").select("node", "ends")
    return ordered.mapInArrow(lambda batches: _tables(_digest(_rows(batches, "node", "ends")), schema), "node binary, ends_sha256 string")
