"""Exact top-k inner products by searching two cover trees at once.

Vectors and queries are dealt into cells, so that each block of queries meets each
block of vectors once.  In a cell both sides are indexed by a cover tree: a node has
a centre and the radius that covers all below it.  For a query node (centre q,
radius r) and a data node (centre d, radius s), no inner product is above
q.d + r|d| + s|q| + rs.  The search goes through data nodes from the highest bound
and skips a pair once its bound is below the worst k-th score of the query group.
The k best of each cell are then merged.

Components become floor(1024 x) before anything else, so scores are whole numbers
and ties are exact.  They go to the smaller id.  Vectors that are NULL, or hold a
NULL or non-finite component, take no part, nor do rows without an id.  Vectors of
different lengths never meet.  Repeated rows count once; different vectors that
share an id each take a place of their own.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.texts import settled

LEAF = 64
SPREAD = 16
SCALE = 1024
#: Below every score, and with an opposite.
NONE = -np.iinfo(np.int64).max


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Children are centred on points far from one another and take the points closest to them."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    distance = np.linalg.norm(own - own[0], axis=1)
    node = Node(own[0], float(distance.max()), rows)
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest, owner = distance, np.zeros(len(rows), np.int64)
    for child in range(1, SPREAD):
        far = int(nearest.argmax())
        if nearest[far] <= node.radius / 2:
            break
        distance = np.linalg.norm(own - own[far], axis=1)
        closer = distance < nearest
        nearest, owner = np.where(closer, distance, nearest), np.where(closer, child, owner)
    node.children = [cover_tree(points, rows[owner == c]) for c in np.unique(owner)]
    return node


def leaves(node: Node):
    if not node.children:
        yield node
    for child in node.children:
        yield from leaves(child)


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, id and score of its ``k`` best vectors, without the query's own id.

    Products are taken in doubles while all of them stay below 2^53, where those are
    exact, and in 64-bit whole numbers beyond.
    """
    order = np.argsort(data_ids, kind="stable")
    data, data_ids = data[order], data_ids[order]
    exact = np.int64 if np.linalg.norm(data, axis=1).max() * np.linalg.norm(queries, axis=1).max() >= 2**52 else float
    tree, found = cover_tree(data.astype(float)), []
    for group in leaves(cover_tree(queries.astype(float))):
        q = queries[group.rows].astype(exact)
        size = float(np.linalg.norm(group.centre))
        bound = lambda n: float(group.centre @ n.centre) + group.radius * float(np.linalg.norm(n.centre)) + n.radius * (size + group.radius)
        scores, ids = np.full((len(q), k), NONE), np.full((len(q), k), np.iinfo(np.int64).max)
        heap, count = [(-bound(tree), 0, tree)], 0
        while heap:
            top, _, node = heapq.heappop(heap)
            worst = scores[:, -1].min()
            if -top + 1e-6 * abs(top) + 1 < worst:
                break
            for child in node.children:
                count += 1
                heapq.heappush(heap, (-bound(child), count, child))
            if not node.children:
                # Equal vectors form one leaf of any size; only the smallest ids of it can count.
                rows = np.sort(node.rows)[: k + 1] if node.radius == 0 else node.rows
                own = (q @ data[rows].astype(exact).T).astype(np.int64)
                own[query_ids[group.rows][:, None] == data_ids[rows][None, :]] = NONE
                scores = np.hstack((scores, own))
                ids = np.hstack((ids, np.broadcast_to(data_ids[rows], own.shape)))
                best = np.lexsort((ids, -scores), axis=1)[:, :k]
                scores, ids = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)
        i, j = np.nonzero(scores > NONE)
        found.append((group.rows[i], ids[i, j], scores[i, j]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _cell(k: int):
    def run(_, queries: pa.Table, data: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        out = (none, none, none)
        if len(queries) and len(data):
            matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            ids = np.asarray(queries["id"])
            row, best, score = search(matrix(queries), ids, matrix(data), np.asarray(data["id"]), k)
            out = (ids[row], best, score)
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), out, strict=True)})

    return run


def nearest(vectors: DataFrame, is_query: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", queries_per_cell: int = 2048, vectors_per_cell: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` best vectors for each row that meets ``is_query``, a condition on ``id``."""
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(vector_col) > 0))
    # Repeats go before the search, where they would take up places among the k best.
    rows = settled(usable.select(F.col(id_col).cast("long").alias("id"), whole.alias("v")).distinct()).withColumn("size", F.size("v"))
    queries = rows.where(is_query)
    n, m = rows.count(), queries.count()
    data_blocks, query_blocks = max(1, -(-n // vectors_per_cell)), max(1, -(-m // queries_per_cell))
    block = lambda seed, blocks: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = queries.withColumn("a", block(1, query_blocks)).withColumn("b", every(data_blocks))
    right = rows.withColumn("b", block(2, data_blocks)).withColumn("a", every(query_blocks))
    met = left.groupBy("size", "a", "b").cogroup(right.groupBy("size", "a", "b")).applyInArrow(_cell(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
