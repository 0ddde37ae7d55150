"""Near-duplicate embeddings by an exact range join in metric space.

On unit vectors a cosine of at least `c` is a distance of at most sqrt(2 - 2c). A bounded set of
pivots divides the space into cells, each vector living in the cell of its nearest pivot. By the
triangle inequality only vectors near a boundary can have a partner in the neighbouring cell; those
are copied there as guests. Every cell then compares its own vectors with all it holds,
independently of the others. Labels never mix.

Equal vectors are one point with a count. A cell that holds very many points is compared in blocks, in
tasks of their own. Cells return counts and a spanning forest of their links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportmeter.llm.components import connected_components
from sportmeter.llm.store import stored

#: Points for each pivot, and most pivots; beyond that cells grow and are compared in more blocks.
CELL_POINTS = 4000
MAX_PIVOTS = 512
BLOCK_POINTS = 4096
SLACK = 1e-9


def _vectors(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return rows / np.sqrt((rows * rows).sum(1))[:, None]


def _place(batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray], radius: float) -> Iterator[pa.RecordBatch]:
    """The cells of each point: its own, and those whose vectors may lie within the radius."""
    for batch in batches:
        dims = batch.column("dim").to_numpy()
        for dim in np.unique(dims):
            part = batch.filter(pa.array(dims == dim))
            x, p = _vectors(part.column("embedding")), pivots[int(dim)]
            near = x @ p.T
            home = near.argmax(1)
            own = near[np.arange(len(x)), home]
            between = np.sqrt(np.maximum(2 - 2 * p @ p.T, 0))[home]
            # With x in cell p and y in cell q, y is no farther from q than from p. So x is within the
            # radius of the plane between p and q, and d(x, q) <= d(x, p) + 2 * radius.
            reach = own[:, None] - near <= radius * between + SLACK
            reach &= np.sqrt(np.maximum(2 - 2 * near, 0)) <= np.sqrt(np.maximum(2 - 2 * own, 0))[:, None] + 2 * radius + SLACK
            reach[np.arange(len(x)), home] = True
            row, cell = np.nonzero(reach)
            placed = part.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*placed.columns, pa.array(cell.astype(np.int32)), pa.array(cell == home[row])], names=[*part.schema.names, "cell", "home"])


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the trees of a[i] and b[i]; each tree's root is its smallest member."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root[root] != root).any():
            root = root[root]


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Links of one block: a count for each of the cell's own points, and a forest of links."""
    table = table.combine_chunks().sort_by("point")
    ids, copies = table["point"].to_numpy(), table["copies"].to_numpy()
    x = _vectors(table["embedding"].combine_chunks()) if len(table) else np.zeros((0, 1))
    left, right = np.flatnonzero(table["left"].to_numpy(zero_copy_only=False)), np.flatnonzero(table["right"].to_numpy(zero_copy_only=False))
    root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for start in range(0, len(left), 512):
        rows = left[start:start + 512]
        a, b = np.nonzero(x[rows] @ x[right].T >= cosine)
        a, b = rows[a], right[b]
        a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
        np.add.at(links, a, copies[b])
        root = _join_roots(root, a, b)
    seen = (links > 0) | (root != np.arange(len(ids)))
    return pa.table({"point": ids[seen], "links": links[seen], "root": ids[root[seen]]})


def near_vectors(vectors: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Rows are linked when their labels are equal and the cosine of their vectors is at least `cosine`,
    in double precision. `component_id` is the smallest key reachable over links. Rows with a null
    label, or a vector that is null, empty, zero or holds null or non-finite numbers, are linked with
    nothing, and vectors of different lengths never are. Repeated rows are linked like equal vectors.
    """
    radius = float(np.sqrt(2 - 2 * cosine))
    rows = vectors.select(F.col(f"`{key}`").alias("vec_id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").cast("array<double>").alias("embedding"))
    odd = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    sound = F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(odd, F.lit(True)) & F.exists("embedding", lambda v: v != 0)
    rows = stored(rows.withColumn("code", F.when(F.coalesce(sound, F.lit(False)), F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.col("embedding").cast("array<string>")), 256))), "vectors")
    points = rows.where("code is not null").groupBy("code").agg(F.min("vec_id").alias("point"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    points = stored(points.withColumn("dim", F.size("embedding")), "points")

    placed = points.drop("code").mapInArrow(partial(_place, pivots=choose_pivots(points), radius=radius), points.drop("code").schema.add("cell", "integer").add("home", "boolean"))
    placed = stored(placed, "cells")
    sizes = placed.groupBy("label", "dim", "cell").agg(F.ceil(F.count("*") / BLOCK_POINTS).cast("int").alias("blocks"))
    split = placed.join(sizes, ["label", "dim", "cell"]).withColumn("block", F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    as_left = split.where("home").select("*", F.col("block").alias("i"), F.explode(every).alias("j"))
    as_right = split.select("*", F.explode(every).alias("i"), F.col("block").alias("j"))
    both = as_left.withColumn("left", F.lit(True)).withColumn("right", F.lit(False)).unionByName(as_right.withColumn("left", F.lit(False)).withColumn("right", F.lit(True)))
    compared = both.select("label", "dim", "cell", "i", "j", "point", "copies", "embedding", "left", "right").groupBy("label", "dim", "cell", "i", "j")
    links = stored(compared.applyInArrow(lambda block: _compare(block, cosine), "point long, links long, root long"), "links")

    groups = connected_components(links.select(F.col("point").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("point").agg(F.sum("links").alias("links"))
    points = points.select("code", "point", "copies").join(counts, "point", "left").join(groups.withColumnRenamed("node", "point"), "point", "left")
    found = points.select("code", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "point").alias("component_id"))
    out = rows.select("vec_id", "code").join(found, "code", "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").cast("long").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def choose_pivots(points: DataFrame) -> dict[int, np.ndarray]:
    """Unit vectors to serve as pivots, for each vector length: one for every so many points, up to a fixed number."""
    pivots = {}
    for dim, n in points.groupBy("dim").count().collect():
        wanted = min(MAX_PIVOTS, -(-n // CELL_POINTS))
        rows = points.where(F.col("dim") == dim).orderBy(F.xxhash64("point")).limit(wanted).select("embedding").collect()
        x = np.array([r[0] for r in rows])
        pivots[dim] = x / np.sqrt((x * x).sum(1))[:, None]
    return pivots
