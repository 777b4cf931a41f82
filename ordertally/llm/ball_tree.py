"""Exact search for the rows with the highest inner products, by ball trees.

Every shard of the rows is a ball tree. For a query q, no point of a ball with centre c and
radius r has an inner product above q·c + |q|r. A query takes the balls in the order of
these bounds and skips those whose bound is below its current k-th score.

The k-th score is shared between shards: each query first searches one shard, and what it
finds there is its k-th score to begin with in all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertally.llm.frames import store
from ordertally.llm.vectors import SHARD_ROWS, matrices, store_shards, visit_shards, width_of

LEAF_ROWS = 256
# Bounds are computed in floating point and widened by this share, so that rounding cuts nothing.
ROUNDING = 1e-9

FOUND = "query_id long, id long, score long"


class BallTree:
    """Balls around the rows of a matrix; node 0 holds all, each inner node two halves."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.points = points
        self.nodes: list[tuple[np.ndarray, float, np.ndarray, tuple[int, int] | None]] = []
        if len(points):
            self._add(np.arange(len(points)), leaf_rows)

    def _add(self, rows: np.ndarray, leaf_rows: int) -> int:
        inside = self.points[rows].astype(float)
        centre = inside.mean(axis=0)
        away = np.linalg.norm(inside - centre, axis=1)
        number = len(self.nodes)
        self.nodes.append((centre, float(away.max()), rows, None))
        if len(rows) > leaf_rows:
            # Halve along the line between two far points. Equal points are halved as well.
            one = inside[away.argmax()]
            other = inside[np.linalg.norm(inside - one, axis=1).argmax()]
            order = np.argpartition(inside @ (other - one), len(rows) // 2)
            halves = order[:len(rows) // 2], order[len(rows) // 2:]
            below = tuple(self._add(np.sort(rows[half]), leaf_rows) for half in halves)
            self.nodes[number] = (centre, float(away.max()), rows, below)
        return number

    def leaves(self, queries: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of a query and a leaf whose bound reaches the query's score, with the bound."""
        length = np.linalg.norm(queries.astype(float), axis=1)
        found = []
        todo = [(0, np.arange(len(queries)))] if self.nodes else []
        while todo:
            node, who = todo.pop()
            centre, radius, _, below = self.nodes[node]
            spare = ROUNDING * length[who] * (np.linalg.norm(centre) + radius)
            bound = queries[who] @ centre + length[who] * radius + spare
            near = bound >= scores[who]
            if below:
                todo += [(child, who[near]) for child in below if near.any()]
            else:
                found.append((who[near], np.full(near.sum(), node), bound[near]))
        return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.empty(0, int),) * 3


def _first(k: int, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query, ties to the smaller row."""
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], row[first], score[first]


def search_tree(tree: BallTree, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, scores: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of each query among those that reach its score in ``scores``.

    ``ids`` ascend with the rows of the tree; ``own`` are the queries' ids, which do not count.
    Returns query, row and score of each match.
    """
    scores = scores.copy()
    query, leaf, bound = tree.leaves(queries, scores)
    order = np.lexsort((-bound, query))
    query, leaf, bound = query[order], leaf[order], bound[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    found = np.empty(0, int), np.empty(0, int), np.empty(0, tree.points.dtype)
    last = np.inf if tree.points.dtype == float else np.iinfo(np.int64).max
    taken, step = 0, 1
    while taken <= place.max(initial=-1):
        # The next balls of every query: one, then two, four and so on.
        now = np.flatnonzero((place >= taken) & (place < taken + step) & (bound >= scores[query]))
        parts = [found]
        for node in np.unique(leaf[now]):
            who, rows = query[now[leaf[now] == node]], tree.nodes[node][2]
            values = queries[who] @ tree.points[rows].T
            counts = (ids[rows] != own[who][:, None]) & (values >= scores[who][:, None])
            best = np.argsort(np.where(counts, -values, last), axis=1, kind="stable")[:, :k]
            at, column = np.nonzero(np.take_along_axis(counts, best, axis=1))
            parts.append((who[at], rows[best[at, column]], values[at, best[at, column]]))
        found = _first(k, *(np.concatenate(column) for column in zip(*parts)))
        full = np.flatnonzero(np.arange(len(found[0])) - np.searchsorted(found[0], found[0]) == k - 1)
        scores[found[0][full]] = found[2][full]
        taken, step = taken + step, 2 * step
    return found


def highest_inner_products(rows: DataFrame, is_query: F.Column, k: int = 5, shard_rows: int = SHARD_ROWS,
                           leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Find the ``k`` other rows with the highest inner products for each row that is a query.

    ``rows`` has ``id`` and ``vector`` (whole numbers), each id once, as
    :func:`~ordertally.llm.vectors.whole_vectors` returns them; ``is_query`` is a condition on
    ``id``. Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; equal scores are
    ranked by id. Queries get fewer rows only if there are fewer. Scores must fit a long.
    """
    stored, shards = store_shards(rows, shard_rows)
    width = width_of(stored)
    queries = stored.where(is_query).select("id", "vector", F.col("shard").alias("home"))

    def search(some: pa.Table, shard: pa.Table) -> pa.Table:
        wanted, points = matrices(some["vector"], shard["vector"], width)
        ids, own = shard["id"].to_numpy(), some["id"].to_numpy()
        scores = some["least"].cast(pa.float64()).fill_null(-np.inf).to_numpy()
        query, row, score = search_tree(BallTree(points, leaf_rows), ids, wanted, own, scores, k)
        return pa.table({"query_id": own[query], "id": ids[row], "score": score.astype(np.int64)})

    at_home = visit_shards(queries.select("id", "vector", F.lit(None).cast("long").alias("least"),
                                          F.array("home").alias("shards")), stored, search, FOUND)
    at_home = store(at_home, "first-matches")
    least = at_home.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    others = F.array_except(F.sequence(F.lit(0), F.lit(shards - 1)), F.array("home"))
    elsewhere = visit_shards(queries.join(least, "id", "left")
                             .select("id", "vector", "least", others.alias("shards")), stored, search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (at_home.union(elsewhere).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
