"""Exact nearest neighbours by inner product: dual-tree search over cover trees.

Queries and vectors are dealt into blocks of bounded size.  Each pair of blocks is searched by walking both
blocks' cover trees together; a pair of nodes is skipped when its best possible score lies under the worst
kth score of the node's queries.

The vectors stay where they are stored.  The queries go to every task, a bounded part of them at a time, and each
task keeps their best k over all vectors that it reads.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepwright.llm.common import load, stored

#: Vectors and queries to a block.
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
#: Bytes of queries that are sent to the tasks at once, about; more queries take more passes over the vectors.
PASS_BYTES = 32 << 20
FANOUT = 8
#: Leaves are compared with one matrix product each; many small ones cost more than they skip.
LEAF = 256


@dataclass
class Node:
    """Points of a cover-tree node: a centre, the covering radius around it, and the nodes below."""

    rows: np.ndarray
    centre: np.ndarray
    norm: float
    radius: float
    below: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Centres of a node's children are chosen farthest first, so they lie at least the covering radius apart."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own[0]
    far = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Node(rows, centre, float(np.sqrt((centre ** 2).sum())), float(far.max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest, child = far.copy(), np.zeros(len(rows), dtype=int)
    for k in range(1, FANOUT):
        at = int(nearest.argmax())
        if nearest[at] == 0:
            break
        dist = np.sqrt(((own - own[at]) ** 2).sum(axis=1))
        closer = dist < nearest
        nearest[closer], child[closer] = dist[closer], k
    node.below = [cover_tree(points, rows[child == k]) for k in np.unique(child)]
    return node


class DualSearch:
    """Running best k of every query of a block."""

    def __init__(self, queries: np.ndarray, k: int) -> None:
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.tree = cover_tree(queries)

    def search(self, points: np.ndarray, ids: np.ndarray, tree: Node) -> None:
        """Compare the queries with ``points``, whose cover tree is ``tree``."""
        self.points, self.point_ids = points, ids
        self._walk(self.tree, tree)

    def _bound(self, q: Node, p: Node) -> float:
        best = float(q.centre @ p.centre) + q.radius * p.norm + p.radius * q.norm + q.radius * p.radius
        return best + 1e-9 * abs(best) + 1e-6

    def _walk(self, q: Node, p: Node) -> None:
        if self._bound(q, p) < self.scores[q.rows, -1].min():
            return
        if q.below and (not p.below or q.radius >= p.radius):
            for child in q.below:
                self._walk(child, p)
        elif p.below:
            for child in sorted(p.below, key=lambda c: -float(q.centre @ c.centre)):
                self._walk(q, child)
        else:
            self._compare(q.rows, p.rows)

    def _compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        score = self.queries[queries] @ self.points[rows].T
        at, column = np.nonzero(score >= self.scores[queries, -1][:, None])
        if not len(at):
            return
        hit = np.unique(at)
        owner = np.concatenate([at, np.repeat(hit, self.k)])
        value = np.concatenate([score[at, column], self.scores[queries[hit]].ravel()])
        ids = np.concatenate([self.point_ids[rows[column]], self.found[queries[hit]].ravel()])
        order = np.lexsort((ids, -value, owner))
        owner = owner[order]
        start = np.searchsorted(owner, hit)
        best = order[start[:, None] + np.arange(self.k)]
        self.scores[queries[hit]], self.found[queries[hit]] = value[best], ids[best]


def _blocks(vectors: DataFrame, rows: int, count: int, name: str) -> DataFrame:
    """Rows dealt by hashed id into blocks of about ``rows``: block number, ids and vectors as bytes."""

    def gather(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [pdf["block"].iloc[0]], "ids": [pdf["vec_id"].to_numpy(np.int64).tobytes()],
                             "points": [np.stack(pdf["v"].to_numpy()).astype(np.int64).tobytes()]})

    blocks = math.ceil(count / rows)
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    # A block is few bytes but much work, so blocks are not gathered into few files.
    return stored(dealt.repartition(blocks, "block").groupBy("block").applyInPandas(gather, "block int, ids binary, points binary"), name)


def top_inner_products(vectors: DataFrame, query_filter: str = "vec_id % 50 = 0", k: int = 5, scale: int = 256) -> DataFrame:
    """The k highest integer inner products of each query with all other vectors (vec_id, embedding).

    A component x counts as floor(scale * x).  Vectors that are null, empty or hold a null or non-finite component take
    no part; shorter vectors count as filled up with zeros.  Ties go to the smaller vec_id.  Scores are exact
    below 2**53.  Returns query_id, rank (from 1), vec_id and score; fewer than k rows when there are fewer others.
    Rows that share a vec_id are queries and candidates of their own: each gets its own ranks, and meets the others.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("v"))
    about = whole.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("d"),
                      F.sum(F.expr(f"CASE WHEN {query_filter} THEN 1 ELSE 0 END")).alias("q")).first()
    schema = "query_id long, rank int, vec_id long, score long"
    if not about["q"]:
        return vectors.sparkSession.createDataFrame([], schema)
    width = about["d"]
    whole = whole.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))))
    data = _blocks(whole, BLOCK_ROWS, about["n"], "vector-blocks")
    queries = _blocks(whole.where(query_filter), QUERY_ROWS, about["q"], "query-blocks")

    def search_pass(first: int, last: int) -> DataFrame:
        """The best rows of the query blocks ``first`` to ``last``, per task."""
        asked = queries.where(F.col("block").between(first, last)).toPandas()
        shared = vectors.sparkSession.sparkContext.broadcast(list(asked.itertuples(index=False, name=None)))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            array = lambda data: np.frombuffer(data, dtype=np.int64).reshape(-1, width).astype(float)
            # One more than k, as each query finds itself.
            found = [(block, np.frombuffer(ids, dtype=np.int64), DualSearch(array(points), k + 1)) for block, ids, points in shared.value]
            for pdf in batches:
                for row in pdf.itertuples(index=False):
                    points, ids = array(row.points), np.frombuffer(row.ids, dtype=np.int64)
                    tree = cover_tree(points)
                    for _, _, best in found:
                        best.search(points, ids, tree)
            for block, ids, best in found:
                at, column = np.nonzero(best.scores > -np.inf)
                own = (best.queries * best.queries).sum(axis=1)
                yield pd.DataFrame({"query_block": block, "place": at, "query_id": ids[at], "vec_id": best.found[at, column],
                                    "score": best.scores[at, column].astype(np.int64), "own": own[at].astype(np.int64)})

        best = stored(data.select("ids", "points").mapInPandas(
            search, "query_block int, place long, query_id long, vec_id long, score long, own long"), "best-vectors")
        shared.destroy()
        return best

    step = max(1, PASS_BYTES // (8 * width * QUERY_ROWS))
    best = reduce(DataFrame.unionByName, [search_pass(first, first + step - 1) for first in range(0, math.ceil(about["q"] / QUERY_ROWS), step)])
    # The query's own row is one with its id and its product with itself; which of several equal ones makes no difference.
    query = Window.partitionBy("query_block", "place")
    ranked = best.withColumn("rank", F.row_number().over(query.orderBy(F.desc("score"), "vec_id")))
    itself = F.min(F.when((F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own")), F.col("rank"))).over(query)
    ranked = ranked.withColumn("itself", F.coalesce(itself, F.lit(k + 2))).where("rank != itself")
    return ranked.withColumn("rank", F.col("rank") - (F.col("rank") > F.col("itself")).cast("int")).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding: the five other embeddings with the highest inner product."""
    return top_inner_products(load(spark, folder, "embeddings"))
