"""Exact top-k search by inner product with M-trees.

A vector gets one more component, so that all are equally long; the nearest neighbours of a query
are then those with the greatest inner products. An M-tree holds vectors in pages under routing
vectors with covering radii; each page keeps its entries' distances to its routing vector. The
search opens pages best first and uses the triangle inequality on the stored distances to skip
pages and entries without computing their distance.
"""

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlekit.llm.batches import ship_package

PAGE = 1024
FAN_OUT = 16
BLOCK_VECTORS = 10_000
BLOCK_QUERIES = 5_000


class Page:
    """A node: entries are rows (leaf) or child pages, with their distances to the routing vector."""

    __slots__ = ("children", "radius", "rows", "to_parent")

    def __init__(self, rows, to_parent, radius, children=None):
        self.rows, self.to_parent, self.radius, self.children = rows, to_parent, radius, children


class MTree:
    """An index over whole-number vectors; ``ids`` break ties between equal scores, the smaller first."""

    def __init__(self, vectors, ids, page=PAGE, fan_out=FAN_OUT):
        self.vectors, self.ids, self.page, self.fan_out = np.asarray(vectors, float), np.asarray(ids), page, fan_out
        lengths = (self.vectors**2).sum(1)
        self.longest = lengths.max(initial=0)
        self.points = np.column_stack([self.vectors, np.sqrt(self.longest - lengths)])
        self.slack = 1e-6 * (1 + np.sqrt(self.longest))  # rounding of distances; never of scores
        self.root = self._build(np.arange(len(ids)), 0, np.random.default_rng(5)) if len(ids) else None

    def _distances(self, rows, centre):
        return np.sqrt(((self.points[rows] - self.points[centre])**2).sum(1))

    def _build(self, rows, centre, rng):
        """The page below a routing vector; entries are dealt to the nearest of a few sampled ones."""
        away = self._distances(rows, centre)
        if len(rows) <= self.page:
            return Page(rows, away, away.max())
        centres = rng.choice(rows, self.fan_out, replace=False)
        nearest = np.argmin([self._distances(rows, c) for c in centres], 0)
        groups = [(c, rows[nearest == i]) for i, c in enumerate(centres) if (nearest == i).any()]
        if len(groups) == 1:  # all alike: cut by number
            groups = [(part[0], part) for part in np.array_split(rows, self.fan_out)]
        children = [self._build(part, c, rng) for c, part in groups]
        routes = np.array([c for c, _ in groups])
        return Page(routes, self._distances(routes, centre), away.max(), children)

    def search(self, query, k, without=None):
        """The ``k`` greatest (score, id), ties to the smaller id; the row with id ``without`` takes no part."""
        if self.root is None:
            return []
        query = np.asarray(query, float)
        square = query @ query + self.longest
        best, limit = [], np.inf  # a heap of (score, -id), the worst first; the distance of the worst
        start = np.sqrt(max(0.0, square - 2 * query @ self.vectors[0]))
        opened, number = [(max(0.0, start - self.root.radius), 0, start, self.root)], 0
        while opened:
            bound, _, distance, page = heapq.heappop(opened)
            if bound > limit + self.slack:
                break
            if page.children is None:
                rows = page.rows[np.abs(distance - page.to_parent) <= limit + self.slack]
                scores = self.vectors[rows] @ query
                least = best[0][0] if len(best) == k else -np.inf
                for i in np.flatnonzero(scores >= least):
                    found = scores[i], -self.ids[rows[i]]
                    if -found[1] != without:
                        if len(best) < k:
                            heapq.heappush(best, found)
                        elif found > best[0]:
                            heapq.heapreplace(best, found)
                if len(best) == k:
                    limit = np.sqrt(max(0.0, square - 2 * best[0][0]))
                continue
            radii = np.array([child.radius for child in page.children])
            near = np.flatnonzero(np.abs(distance - page.to_parent) - radii <= limit + self.slack)
            away = np.sqrt(np.maximum(0, square - 2 * (self.vectors[page.rows[near]] @ query)))
            for i, d in zip(near, away, strict=True):
                number += 1
                heapq.heappush(opened, (max(0.0, d - radii[i]), number, d, page.children[i]))
        return sorted(((int(s), int(-i)) for s, i in best), key=lambda f: (-f[0], f[1]))


def whole_numbers(vectors, scale=256):
    """Vectors (vec_id, embedding) as whole numbers, floor(scale * component).

    Rows without an id, without a vector, or with a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector"))


def _matrix(column, width):
    """Vectors as rows of ``width`` numbers; shorter ones are filled up with zeros."""
    matrix = np.zeros((len(column), width))
    for row, vector in zip(matrix, column, strict=True):
        row[:len(vector)] = vector
    return matrix


def search(queries, vectors, k=5, block_vectors=BLOCK_VECTORS, block_queries=BLOCK_QUERIES):
    """The ``k`` rows of ``vectors`` with the greatest inner product for each query, found exactly.

    Both inputs have columns vec_id and vector (whole numbers). A query's own id takes no part; ties go to the smaller id;
    a query id that repeats is searched once. Returns query_id, rank, vec_id and score. Vectors are
    dealt evenly into blocks, each indexed by its own tree, and every block of queries meets every
    block of vectors in a task of its own.
    """
    ship_package(vectors.sparkSession)
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks, groups = (max(1, -(-frame.count() // size)) for frame, size in ((vectors, block_vectors), (queries, block_queries)))
    dealt = vectors.withColumn("b", F.pmod(F.monotonically_increasing_id(), F.lit(blocks))).withColumn("g", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asked = queries.withColumn("g", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("b", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def find(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        width = max((len(v) for v in (*ours.vector, *theirs.vector)), default=0)
        tree = MTree(_matrix(ours.vector, width), ours.vec_id.to_numpy())
        found = [(q, i, s) for q, v in zip(theirs.vec_id, _matrix(theirs.vector, width), strict=True) for s, i in tree.search(v, k, q)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    best = dealt.groupBy("b", "g").cogroup(asked.groupBy("b", "g")).applyInPandas(find, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
