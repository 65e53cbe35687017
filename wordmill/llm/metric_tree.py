"""Exact search for the largest inner products in an M-tree.

Vectors are kept in pages, and every page is searched.  A page is a node of the tree:
it has a routing object, and its entries are leaves with a routing object, a covering
radius and the distance to the page's routing object.  The inner product of a query
``q`` with anything within ``r`` of ``c`` is at most ``q.c + |q| r``, so a leaf whose
bound is below the scores already found is skipped, mostly by its stored distance
alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.llm.components import materialise

PAGE_VECTORS = 8192
LEAF_VECTORS = 64
QUERIES_PER_BLOCK = 2048

# The tree's top level is chosen from at most so many vectors; all vectors are indexed.
ROUTING_OBJECTS = 256

PAGE = "page int, ids binary, vectors binary"
NODE = PAGE + ", centre binary, radii binary, parents binary"


def usable(vector: Column) -> Column:
    """True for vectors that are not null and hold finite numbers only."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~wrong, F.lit(False))


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of whole numbers, shorter vectors filled up with zeros."""
    matrix = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(matrix, vectors):
        row[:len(vector)] = vector
    return matrix


def for_products(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as floats, which are multiplied faster, if all inner products are exact then."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    kind = np.float64 if largest < 2 ** 53 else np.int64
    return queries.astype(kind), vectors.astype(kind)


def distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - centre).astype(np.float64) ** 2).sum(axis=-1))


def build_node(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A page's order of rows, routing object, and the covering radius and the
    distance to that object of each leaf.

    In this order every ``LEAF_VECTORS`` rows are a leaf, and the first of them is the
    leaf's own routing object.
    """
    centre = vectors[distances(vectors, vectors.mean(axis=0)).argmin()]
    rest, leaves = np.arange(len(vectors)), []
    while len(rest):
        far = rest[distances(vectors[rest], centre).argmax()]
        near = np.argsort(distances(vectors[rest], vectors[far]), kind="stable")
        leaves.append(rest[near[:LEAF_VECTORS]])
        rest = rest[near[LEAF_VECTORS:]]
    radii = np.array([distances(vectors[rows], vectors[rows[0]]).max() for rows in leaves])
    return np.concatenate(leaves), centre, radii, distances(vectors[[rows[0] for rows in leaves]], centre)


def search_page(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, centre: np.ndarray,
                radii: np.ndarray, parents: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of a page for each query, ties to smaller ids."""
    lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    queries, vectors = for_products(queries, vectors)
    # Half a unit more than any rounding error: products are whole numbers.
    bounds = (queries @ centre.astype(queries.dtype))[:, None] + lengths[:, None] * (parents + radii)[None, :] * (1 + 1e-12) + 0.5
    lowest = np.iinfo(np.int64).min
    best = np.full((len(queries), k), lowest)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for leaf in np.argsort(-bounds.max(axis=0), kind="stable"):
        rows = slice(leaf * LEAF_VECTORS, (leaf + 1) * LEAF_VECTORS)
        open_ = np.flatnonzero(bounds[:, leaf] >= best[:, -1])
        if len(open_):
            own = queries[open_] @ vectors[rows][0] + lengths[open_] * radii[leaf] * (1 + 1e-12) + 0.5
            open_ = open_[own >= best[open_, -1]]
        if not len(open_):
            continue
        scores = queries[open_] @ vectors[rows].T
        better = (scores >= best[open_, -1:]).any(axis=1)
        open_, scores = open_[better], scores[better].astype(np.int64)
        scores[query_ids[open_][:, None] == ids[rows][None, :]] = lowest
        scores = np.hstack((best[open_], scores))
        candidates = np.hstack((best_ids[open_], np.broadcast_to(ids[rows], (len(open_), len(ids[rows])))))
        order = np.lexsort((candidates, ~scores), axis=1)[:, :k]
        best[open_] = np.take_along_axis(scores, order, axis=1)
        best_ids[open_] = np.take_along_axis(candidates, order, axis=1)
    found = pd.DataFrame({"query_id": np.repeat(query_ids, k), "vec_id": best_ids.ravel(), "score": best.ravel()})
    return found[found["score"] != lowest]


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the nearest centre of each vector."""
    v, c = vectors.astype(np.float64), centres.astype(np.float64)
    return ((c ** 2).sum(axis=1)[None, :] - 2 * v @ c.T).argmin(axis=1)


def packed(rows: DataFrame, page: Column, width: int, tree: bool = False) -> DataFrame:
    """One row per page with its ids and vectors as bytes, and for a page of the
    ``tree`` what ``build_node`` finds, so that this is done once for all queries."""
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids, vectors = group["id"].to_numpy(dtype=np.int64), as_matrix(group["v"], width)
        node = {}
        if tree:
            order, centre, radii, parents = build_node(vectors)
            ids, vectors = ids[order], vectors[order]
            node = {"centre": [centre.tobytes()], "radii": [radii.tobytes()], "parents": [parents.tobytes()]}
        return pd.DataFrame({"page": [group["page"].iloc[0]], "ids": [ids.tobytes()], "vectors": [vectors.tobytes()], **node})

    return rows.select(page.cast("int").alias("page"), "id", "v").groupBy("page").applyInPandas(pack, NODE if tree else PAGE)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding",
                 scale: float = 256.0) -> DataFrame:
    """``query_id, rank, key, score``: the ``k`` rows with the largest inner
    products for each row where ``is_query`` holds, the row itself left out.

    Components count as ``floor(scale * x)``; products must fit in 64 bits.  Ties go
    to smaller keys.  Vectors that are null or hold a null or a number that isn't
    finite take no part; missing components at the end count as 0.
    """
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    rows = materialise(vectors.where(usable(F.col(vector))).select(
        F.col(key).alias("id"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("q")), "vectors")
    total, width, asked = rows.agg(F.count("*"), F.max(F.size("v")), F.count(F.when(F.col("q"), 1))).first()
    width = max(width or 1, 1)
    wanted = min(ROUTING_OBJECTS, -(-total // PAGE_VECTORS))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(max(wanted, 1)).toPandas()
    centres = rows.sparkSession.sparkContext.broadcast(as_matrix(sample["v"], width))

    @F.pandas_udf("int")
    def node(batch: pd.Series) -> pd.Series:
        return pd.Series(nearest(as_matrix(batch, width), centres.value), dtype="int32")

    routed = materialise(rows.select("id", "v", node("v").alias("node")), "routed")
    # A node with many vectors has several pages, numbered from ``first`` on.
    pages, first = [], 0
    for n, count in sorted((r["node"], r["count"]) for r in routed.groupBy("node").count().collect()):
        parts = -(-count // PAGE_VECTORS)
        pages.append((n, first, parts))
        first += parts
    numbers = rows.sparkSession.createDataFrame(pages, "node int, first int, parts int")
    index = packed(routed.join(F.broadcast(numbers), "node"),
                   F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts")), width, tree=True)
    blocks = max(1, -(-asked // QUERIES_PER_BLOCK))
    queries = packed(rows.where("q"), F.pmod(F.xxhash64("id"), F.lit(blocks)), width)
    sent = queries.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                          F.explode(F.sequence(F.lit(0), F.lit(max(first - 1, 0)))).alias("page"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                q, v, centre = (np.frombuffer(x, np.int64).reshape(-1, width) for x in (row.queries, row.vectors, row.centre))
                yield search_page(np.frombuffer(row.query_ids, np.int64), q, np.frombuffer(row.ids, np.int64), v, centre[0],
                                  np.frombuffer(row.radii), np.frombuffer(row.parents), k)

    # The queries are there once per page, which the planner doesn't foresee: it would
    # collect them to broadcast them.
    found = index.join(sent.hint("merge"), "page").mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(key), "score"))
