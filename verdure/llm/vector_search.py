"""Exact top-k search by inner product with dual cover trees.

Queries and candidates are cut into blocks of bounded size and every query
block meets every candidate block in a task of its own.  There both sides are
indexed by a cover tree: each node holds points within a radius of its centre.
The trees are walked together.  A pair of nodes is dropped when the largest
inner product that centres and radii allow is below the worst kth score so far
of the queries in the node; pairs of leaves are scored exactly.  The best rows
of all blocks are merged per query.

Components are integers: ``floor(scale * x)``.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.llm.tables import corpus_table

#: Most rows of a block, and of a leaf: few large products cost less than many small ones.
QUERY_BLOCK, CANDIDATE_BLOCK, LEAF = 2048, 8192, 512

SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("vec_id", T.LongType()),
    T.StructField("score", T.LongType()),
])


@dataclass
class Node:
    """Points within ``radius`` of ``centre``; ``norm`` is the centre's length."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A tree whose nodes halve their cover: the children's centres are points
    farther apart than half the radius, and each point joins the nearest."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    middle = own.mean(axis=0)
    centre = own[np.argmin(((own - middle) ** 2).sum(axis=1))]
    away = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(rows, centre, float(away.max()), float(np.sqrt(centre @ centre)))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest, least = np.zeros(len(rows), dtype=np.int64), away.copy()
    for k in range(1, 16):
        far = int(np.argmax(least))
        if least[far] <= node.radius / 2:
            break
        distance = np.sqrt(((own - own[far]) ** 2).sum(axis=1))
        nearest[distance < least] = k
        least = np.minimum(least, distance)
    node.children = [cover_tree(points, rows[nearest == k]) for k in np.unique(nearest)]
    return node


class Best:
    """The k best candidates so far of each query, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        worst = self.scores[rows, -1]
        if scores.shape[1] > self.k:
            worst = np.maximum(worst, np.partition(scores, -self.k, axis=1)[:, -self.k])
        # Only scores that can enter are sorted, equal ones among them.
        query, column = np.nonzero((scores >= worst[:, None]) & (scores > -np.inf))
        if not len(query):
            return
        query = np.concatenate([np.repeat(np.arange(len(rows)), self.k), query])
        ids = np.concatenate([self.ids[rows].ravel(), ids[column]])
        scores = np.concatenate([self.scores[rows].ravel(), scores[query[len(rows) * self.k :], column]])
        order = np.lexsort((ids, -scores, query))
        start = np.searchsorted(query[order], np.arange(len(rows)))
        kept = order[start[:, None] + np.arange(self.k)]
        self.scores[rows], self.ids[rows] = scores[kept], ids[kept]


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """The k best points for each query, itself left out, by a dual-tree walk in
    the order of the bounds."""
    best = Best(len(queries), k)
    top, bottom = cover_tree(queries), cover_tree(points)

    def bound(q: Node, p: Node) -> float:
        return float(q.centre @ p.centre) + q.norm * p.radius + p.norm * q.radius + q.radius * p.radius

    count = 0
    heap = [(-bound(top, bottom), count, top, bottom)]
    while heap:
        most, _, q, p = heapq.heappop(heap)
        # Equal scores may still win by their id; sums of squares round a little.
        if -most * (1 + 1e-9) + 1e-6 < best.scores[q.rows, -1].min():
            continue
        if not q.children and not p.children:
            for a in range(0, len(p.rows), 1024):
                rows = p.rows[a : a + 1024]
                scores = queries[q.rows] @ points[rows].T
                scores[query_ids[q.rows][:, None] == ids[rows][None, :]] = -np.inf
                best.add(q.rows, scores, ids[rows])
            continue
        split_q = q.children and (not p.children or q.radius > p.radius)
        for x, y in [(c, p) for c in q.children] if split_q else [(q, c) for c in p.children]:
            count += 1
            heapq.heappush(heap, (-bound(x, y), count, x, y))
    return best


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every row that ``is_query``
    chooses, the ``k`` rows of the largest inner product, itself left out.

    Vectors that are null, empty or hold a null or non-finite component take no
    part, nor do rows with a null key; only vectors of one length are compared.
    Fewer rows come back where there are fewer candidates.  A row that is there
    twice is found once.  Inner products must stay below 2**53.
    """
    spark = vectors.sparkSession
    value = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True)))
    rows = usable.select(F.col(key).cast("long").alias("id"), value.alias("v"), F.size(vector).alias("width"), F.coalesce(is_query, F.lit(False)).alias("query")).dropDuplicates()
    found = rows.agg(F.count("*").alias("n"), F.count_if("query").alias("q")).first()
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    q_blocks = max(1, -(-found["q"] // QUERY_BLOCK))
    p_blocks = max(-(-found["n"] // CANDIDATE_BLOCK), -(-least // q_blocks))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")

    # A side of few blocks is sent to each block of the other side.
    queries = rows.where("query").select("width", block(q_blocks).alias("qb"), F.explode(F.sequence(F.lit(0), F.lit(p_blocks - 1))).alias("pb"), "id", "v")
    points = rows.select("width", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))).alias("qb"), block(p_blocks).alias("pb"), "id", "v")

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({f.name: pa.array([], pa.int64()) for f in SCHEMA})

        def matrix(t: pa.Table) -> np.ndarray:
            return t["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(t), -1)

        query_ids = left["id"].to_numpy()
        best = search(matrix(left), query_ids, matrix(right), right["id"].to_numpy(), k)
        there = np.isfinite(best.scores)
        return pa.table({"query_id": np.repeat(query_ids, there.sum(axis=1)), "vec_id": best.ids[there], "score": best.scores[there].astype(np.int64)})

    keys = ["width", "qb", "pb"]
    pairs = queries.groupBy(*keys).cogroup(points.groupBy(*keys)).applyInArrow(meet, SCHEMA).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth embedding the five others with the largest inner product."""
    return top_k(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
