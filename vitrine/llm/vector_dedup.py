"""Near-duplicate vectors: exact cosine links found with int8 tile products.

Vectors meet only where their labels are equal. Equal vectors are one node, so
copies never pair up with each other. Each node belongs to the cell of its
nearest pivot (pivots are a bounded sample) and visits only those other cells
whose members could still lie within the threshold, by the distance to the
plane between two pivots. Cells are cut into tiles of bounded size, and tiles
are compared as products of int8 codes. Every vector carries the exact norm of
its own quantisation error, which bounds how far a product can be off: pairs
surely apart or surely linked need nothing more, the rest is computed again in
double precision. Tiles return counts and spanning links, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.session import shared_root, ship_package

MIN_COSINE = 0.98
TILE_ROWS = 2048
MAX_PIVOTS = 4096  # vectors sent to every task to divide the space; at 1,000 dimensions 16 MB
_EXACT_WIDTH = 1040  # int8 products of this many dimensions stay exact in float32
_ROUNDING = 1e-9


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares can't overflow or vanish
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes (as float32), scale and error norm of each unit vector."""
    scale = np.abs(units).max(axis=1) / 127.0
    codes = np.rint(units / scale[:, None])
    error = np.sqrt(((units - codes * scale[:, None]) ** 2).sum(axis=1))
    return codes.astype(np.float32), scale, error


def linked(a: np.ndarray, b: np.ndarray, min_cosine: float) -> np.ndarray:
    """Boolean matrix of the pairs of rows whose cosine is ``min_cosine`` or more; exact."""
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    near = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], _EXACT_WIDTH):
        near += qa[:, k:k + _EXACT_WIDTH] @ qb[:, k:k + _EXACT_WIDTH].T
    near *= sa[:, None] * sb[None, :]
    # |u.v - u'.v'| <= |u - u'| |v| + |u'| |v - v'|, with |v| = 1 and |u'| <= 1 + |u - u'|.
    off = ea[:, None] + (1 + ea[:, None]) * eb[None, :] + _ROUNDING
    sure = near - off >= min_cosine
    i, j = np.nonzero((near + off >= min_cosine) & ~sure)
    for k in range(0, len(i), 1 << 16):
        x, y = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
        sure[x, y] = np.einsum("ij,ij->i", a[x], b[y]) >= min_cosine
    return sure


def _roots(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of a bipartite link matrix, the row that stands for its component; -1 without links."""
    rows, cols = np.full(links.shape[0], -1), np.full(links.shape[1], -1)
    for first in np.flatnonzero(links.any(axis=1)):
        reached = np.array([first]) if rows[first] < 0 else np.array([], dtype=int)
        while len(reached):
            rows[reached] = first
            new = np.flatnonzero(links[reached].any(axis=0) & (cols < 0))
            cols[new] = first
            reached = np.flatnonzero(links[:, new].any(axis=1) & (rows < 0))
    return rows, cols


_TILE_RESULT = "node long, links long, root long"


def _tile_kernel(min_cosine: float):
    names = ["node", "links", "root"]

    def kernel(tile: pa.Table) -> pa.Table:
        home = tile["home"].to_numpy()
        if home.all() or not home.any():
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        node, copies, inside = (tile[c].to_numpy() for c in ("node", "copies", "inside"))
        units = _unit(_matrix(tile["vector"]))
        left, right = np.flatnonzero(~home), np.flatnonzero(home)
        found = linked(units[left], units[right], min_cosine)
        # Members of the cell meet each other from both sides: one side counts.
        found &= ~inside[left][:, None] | (node[left][:, None] < node[right][None, :])
        rows, cols = _roots(found)
        links = np.concatenate([found @ copies[right], found.T @ copies[left]])
        nodes, roots = np.concatenate([node[left], node[right]]), np.concatenate([rows, cols])
        has = roots >= 0
        return pa.table({"node": nodes[has], "links": links[has].astype(np.int64), "root": node[left][roots[has]]})
    return kernel


def _cells(pivots: np.ndarray, min_cosine: float):
    """A column function: the cell of a vector, and the later cells that it has to visit."""
    reach = math.sqrt(2 - 2 * min_cosine) + _ROUNDING
    gaps = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T)) if len(pivots) else np.zeros((0, 0))

    @F.arrow_udf("struct<cell: int, visits: array<int>>")
    def cells(vectors: pa.Array) -> pa.Array:
        home, visits = np.zeros(len(vectors), dtype=np.int32), [[]] * len(vectors)
        widths = vectors.value_lengths().to_numpy()
        at = np.flatnonzero(widths == pivots.shape[1]) if len(pivots) else []
        for k in range(0, len(at), 1024):
            some = at[k:k + 1024]
            close = _unit(_matrix(vectors.take(pa.array(some)))) @ pivots.T
            home[some] = close.argmax(axis=1)
            best = close.max(axis=1)
            # A vector within reach, nearer to another pivot, lies across the plane between the two.
            may = best[:, None] - close <= reach * gaps[home[some]] + _ROUNDING
            may &= np.arange(len(pivots))[None, :] > home[some][:, None]
            for i, row in zip(some, may):
                visits[i] = np.flatnonzero(row).tolist()
        return pa.StructArray.from_arrays([pa.array(home), pa.array(visits, pa.list_(pa.int32()))], ["cell", "visits"])
    return cells


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS,
                           max_pivots: int = MAX_PIVOTS) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Two vectors of one label and width are linked when their cosine in double
    precision is ``min_cosine`` or more. ``n_links`` counts the other vectors
    linked directly, repeated rows included. ``component_id`` is the smallest
    ``vec_id`` that links lead to, and ``kept`` says whether it is the row's
    own. Vectors that are null, empty, zero or hold null or non-finite values,
    and those without a label, link with nothing. A row without ``vec_id``
    takes part and is kept only if its component has no numbered vector.
    Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    shared_root(spark)
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("vector"))
    usable = rows.filter(F.col("label").isNotNull() & _usable(F.col("vector")))
    nodes = (usable.groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("smallest"))
             .withColumn("node", F.monotonically_increasing_id()).withColumn("width", F.size("vector")).checkpoint())

    widest = nodes.groupBy("width").count().orderBy(F.desc("count"), "width").limit(1).collect()
    pivots = np.zeros((0, 0))
    if widest:
        n_pivots = min(max_pivots, math.ceil(widest[0]["count"] / tile_rows))
        sample = nodes.filter(F.col("width") == widest[0]["width"]).orderBy(F.xxhash64("node")).limit(n_pivots)
        pivots = _unit(np.array([r[0] for r in sample.select("vector").collect()], dtype=np.float64))
    placed = (nodes.select("node", "label", "width", "copies", "vector", _cells(pivots, min_cosine)("vector").alias("c"))
              .select("node", "label", "width", "copies", "vector", "c.cell", "c.visits").checkpoint())

    key = ["label", "width", "cell"]
    members = placed.select(*key, "node", "copies", "vector")
    visitors = placed.select("label", "width", F.explode("visits").alias("cell"), "node", "copies", "vector")
    guests = members.withColumn("inside", F.lit(True)).unionByName(visitors.withColumn("inside", F.lit(False)))
    # How many tiles each cell's members, and all that come to meet them, are cut into.
    parts = lambda df, name: df.groupBy(*key).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias(name))
    tiles = parts(members, "tiles").join(parts(guests, "groups"), key).checkpoint()
    spread = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = (guests.join(tiles, key).withColumn("group", spread("groups")).withColumn("tile", every("tiles"))
            .withColumn("home", F.lit(False)))
    right = (members.withColumn("inside", F.lit(True)).join(tiles, key).withColumn("tile", spread("tiles"))
             .withColumn("group", every("groups")).withColumn("home", F.lit(True)))
    columns = [*key, "tile", "group", "node", "copies", "vector", "inside", "home"]
    met = left.select(*columns).unionByName(right.select(*columns))
    found = met.groupBy(*key, "tile", "group").applyInArrow(_tile_kernel(min_cosine), _TILE_RESULT).checkpoint()

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    labelled = (nodes.select("node", "label", "vector", "copies", "smallest").join(links, "node", "left")
                .join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = labelled.groupBy("component").agg(F.min("smallest").alias("lowest"))
    result = labelled.join(lowest, "component").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "lowest",
        F.lit(True).alias("placed")).checkpoint()
    component = F.when(F.col("placed"), F.col("lowest")).otherwise(F.col("vec_id"))
    return (rows.join(result, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, component.isNull()).alias("kept")))
