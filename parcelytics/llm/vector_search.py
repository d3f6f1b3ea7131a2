"""Exact search for the vectors with the highest inner products, with M-trees.

An extra coordinate gives all vectors of a tree the same length; the highest inner product then
belongs to the nearest vector, and distances obey the triangle inequality. Each tree holds a
share of the vectors in pages around pivots. A query opens the most promising page first and
leaves out every page, and every vector in a page, whose stored distance to its pivot already
proves it too far away.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from parcelytics.llm.shared import read, stored

PAGE = 2048
FANOUT = 16
#: Vectors in a tree and queries that search it together: what one task holds.
TREE_ROWS = 16384
BLOCK_ROWS = 1024
#: Distances are rounded, so bounds are loosened by this share of them.
SLACK = 1e-9


@dataclass
class Node:
    """A page of vectors or of nodes: each with its distance to this node's pivot, and the largest of those."""

    pivot: np.ndarray
    to_pivot: np.ndarray
    radius: float
    vectors: np.ndarray | None = None
    ids: np.ndarray | None = None
    children: list[Node] | None = None
    pivots: np.ndarray | None = None
    radii: np.ndarray | None = None


def build(points: np.ndarray, ids: np.ndarray, rows: np.ndarray, random: np.random.Generator) -> Node:
    """An M-tree over ``points[rows]``, whose last coordinate is the extra one."""
    pivot = points[rows[0]]
    to_pivot = np.linalg.norm(points[rows] - pivot, axis=1)
    radius = float(to_pivot.max())
    if len(rows) <= PAGE:
        return Node(pivot, to_pivot, radius, vectors=np.ascontiguousarray(points[rows, :-1]), ids=ids[rows])
    centres = points[random.choice(rows, FANOUT, replace=False)]
    nearest = ((centres ** 2).sum(1) - 2 * points[rows] @ centres.T).argmin(1)
    if np.bincount(nearest).max() > 0.9 * len(rows):  # many equal vectors: any split will do
        nearest = np.arange(len(rows)) % FANOUT
    children = [build(points, ids, rows[nearest == c], random) for c in np.unique(nearest)]
    pivots = np.stack([c.pivot for c in children])
    return Node(pivot, np.linalg.norm(pivots - pivot, axis=1), radius, children=children, pivots=pivots, radii=np.array([c.radius for c in children]))


def search(root: Node, longest: float, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the ``k`` best vectors of a tree, without the query's own; ties go to smaller ids."""
    squared = float(query @ query) + longest
    point = np.append(query, 0.0)
    found, scores, worst = np.empty(0, np.int64), np.empty(0), np.inf
    ahead = [(0.0, 0, root, float(np.linalg.norm(point - root.pivot)))]
    opened = 0
    while ahead:
        bound, _, node, distance = heapq.heappop(ahead)
        if bound > worst:
            break
        gaps = np.abs(distance - node.to_pivot) * (1 - SLACK) - SLACK * (distance + 1)
        if node.children is None:
            vectors, ids = node.vectors, node.ids
            near = np.flatnonzero(gaps <= worst)
            if len(near) < len(ids) // 4:  # copying more rows than that costs more than multiplying all
                vectors, ids = vectors[near], ids[near]
            new = vectors @ query
            better = np.flatnonzero((new >= (scores[-1] if len(scores) == k else -np.inf)) & (ids != own))
            if len(better):
                found, scores = np.append(found, ids[better]), np.append(scores, new[better])
                best = np.lexsort((found, -scores))[:k]
                found, scores = found[best], scores[best]
                if len(scores) == k:
                    worst = np.sqrt(max(0.0, squared - 2 * scores[-1])) * (1 + SLACK) + 1e-6
            continue
        open_ = np.flatnonzero(gaps - node.radii <= worst)
        distances = np.linalg.norm(node.pivots[open_] - point, axis=1)
        for child, d in zip(open_.tolist(), distances.tolist(), strict=True):
            if (lower := d * (1 - SLACK) - node.radii[child] - SLACK) <= worst:
                opened += 1
                heapq.heappush(ahead, (max(bound, lower), opened, node.children[child], d))
    return found, scores


def search_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Search one tree for one block of queries."""
    out = []
    if len(vectors) and len(queries):
        points, ids = np.stack(vectors["vector"].to_numpy()).astype(float), vectors["id"].to_numpy()
        squares = (points ** 2).sum(1)
        longest = float(squares.max())
        root = build(np.column_stack([points, np.sqrt(longest - squares)]), ids, np.arange(len(ids)), np.random.default_rng(0))
        for own, query in zip(queries["id"], queries["vector"], strict=True):
            found, scores = search(root, longest, np.asarray(query, float), own, k)
            out.append(pd.DataFrame({"query_id": own, "vec_id": found, "score": scores.astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` vectors with the highest inner products.

    Both tables hold ``id`` and ``vector``, an array of whole numbers whose products stay below
    2^53. A vector with the query's id is never its result; ties go to smaller ids. Vectors are
    compared with those of the same length only. Equal rows are ranked one after the other. With
    fewer than ``k`` others, all are returned. Null vectors and ids take no part. Every query
    meets every tree once, in blocks that bound what a task holds.
    """
    def sized(df: DataFrame) -> DataFrame:
        return df.where("id is not null and vector is not null").withColumn("size", F.size("vector"))

    vectors, queries = sized(vectors), sized(queries)
    trees, blocks = (max(1, -(-df.count() // n)) for df, n in ((vectors, TREE_ROWS), (queries, BLOCK_ROWS)))

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = vectors.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int")).withColumn("block", every(blocks))
    right = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("tree", every(trees))
    key = ["size", "tree", "block"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(lambda a, b: search_block(a, b, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others, by the inner product of whole 64ths."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = stored(read(spark, folder, "embeddings").where(finite).select(F.col("vec_id").alias("id"), whole.alias("vector")), "vectors")
    return top_products(vectors, vectors.where("id % 20 = 0"), 20)
