"""Exact top-k inner products between query vectors and all vectors, with cover trees.

The top level of the trees is laid over the whole table: vectors and queries belong to the cell of the
nearest of at most 1,024 sampled centres, and each cell's covering radius is known.  A query is searched
for in its own cell first.  Then it goes only to cells that, by centre and radius, may hold a vector as
good as the k-th best found so far.

Large cells are dealt into blocks, and a block of queries meets a block of vectors in a task of its own.
There both are indexed by a cover tree and the trees are walked together.  A pair of nodes is skipped
when no inner product between them can reach the worst of the k-th best scores of the node's queries.
Last, each query's best of all blocks win.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.sources.tables import ensure_checkpoint_dir

BLOCK_ROWS = 2048
LEAF_ROWS = 32
#: Sampled centres; they go to every task.
MAX_CELLS = 1024
#: Scores are whole numbers, so a bound that rounding lowers by less than this still holds.
SLACK = 0.5


@dataclass
class Node:
    """Rows within ``radius`` of ``centre``; a leaf has no children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    @property
    def length(self) -> float:
        return float(np.linalg.norm(self.centre))


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, centre: int | None = None) -> Node:
    """Each level halves the covering radius, with centres at least that far apart.

    A node stays a leaf where half the radius would need more centres than the square root of
    its rows: scanning it is then faster than walking its children.
    """
    rows = np.arange(len(points)) if rows is None else rows
    centre = int(rows[0]) if centre is None else centre
    distance = np.linalg.norm(points[rows] - points[centre], axis=1)
    node = Node(rows, points[centre], float(distance.max()))
    if len(rows) <= LEAF_ROWS or node.radius == 0:
        return node
    centres, nearest, owner = [centre], distance, np.zeros(len(rows), int)
    while nearest.max() > node.radius / 2:
        if len(centres) > math.isqrt(len(rows)):
            return node
        new = int(nearest.argmax())
        away = np.linalg.norm(points[rows] - points[rows[new]], axis=1)
        closer = away < nearest
        nearest, owner = np.where(closer, away, nearest), np.where(closer, len(centres), owner)
        centres.append(int(rows[new]))
    node.children = [cover_tree(points, rows[owner == i], c) for i, c in enumerate(centres) if (owner == i).any()]
    return node


class _Search:
    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, worst: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.points, self.ids, self.k = queries, query_ids, points, ids, k
        self.best = [(np.empty(0), np.empty(0, np.int64))] * len(queries)  # scores falling, ids rising on ties
        self.worst = worst.copy()  # scores below these are of no use
        self.repeated = len(np.unique(ids)) < len(ids)

    @staticmethod
    def bound(q: Node, x: Node) -> float:
        return float(q.centre @ x.centre) + q.radius * x.length + x.radius * q.length + q.radius * x.radius + SLACK

    def walk(self, q: Node, x: Node) -> None:
        if self.bound(q, x) < self.worst[q.rows].min():
            return
        if not q.children and not x.children:
            self.scan(q.rows, x.rows)
        elif q.children and (not x.children or q.radius > x.radius):
            for child in q.children:
                self.walk(child, x)
        else:
            for child in sorted(x.children, key=lambda c: -self.bound(q, c)):
                self.walk(q, child)

    def scan(self, rows: np.ndarray, others: np.ndarray) -> None:
        scores = self.queries[rows] @ self.points[others].T
        scores[self.query_ids[rows][:, None] == self.ids[others]] = -np.inf
        for row, values in zip(rows, scores):
            least = self.worst[row]
            if len(values) > self.k and not self.repeated:
                least = max(least, np.partition(values, -self.k)[-self.k])
            hits = np.flatnonzero((values >= least) & (values > -np.inf))
            if len(hits):
                score = np.concatenate([self.best[row][0], values[hits]])
                ids = np.concatenate([self.best[row][1], self.ids[others[hits]]])
                top = np.lexsort((ids, -score))
                if self.repeated:
                    top = top[np.sort(np.unique(ids[top], return_index=True)[1])]
                top = top[: self.k]
                self.best[row] = score[top], ids[top]
                if len(top) == self.k:
                    self.worst[row] = score[top[-1]]


def _first_of_equals(points: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Rows among the k + 1 smallest ids of their vector; no other can be among a query's best k."""
    _, group = np.unique(points, axis=0, return_inverse=True)
    order = np.lexsort((ids, group.ravel()))
    sorted_groups = group.ravel()[order]
    start = np.searchsorted(sorted_groups, sorted_groups)
    return order[np.arange(len(order)) - start <= k]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors).astype(float)


@dataclass
class Cells:
    """Centres by their number of components, and which cells hold vectors, with their radius and rows."""

    centres: dict[int, np.ndarray]
    held: dict[int, list[tuple[int, float, int]]] = field(default_factory=dict)

    def of(self, dims: int) -> np.ndarray:
        """The centres of vectors with ``dims`` components; without a sampled one, the zero vector."""
        return self.centres.get(dims, np.zeros((1, dims)))

    def add_nearest(self, table: DataFrame) -> DataFrame:
        """The table with each vector's cell and its distance from the centre."""

        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for dims, part in batch.groupby("dims"):
                    points, centres = _matrix(part["vector"]), self.of(dims)
                    cell = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
                    yield part.assign(cell=cell, distance=np.linalg.norm(points - centres[cell], axis=1))

        return table.mapInPandas(assign, "vec_id long, vector array<double>, dims int, cell int, distance double")

    def add_reachable(self, queries: DataFrame) -> DataFrame:
        """The queries with ``cells``: all but their own that may hold a score of ``worst`` or more."""

        def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for dims, part in batch.groupby("dims"):
                    cell, radius, _ = (np.array(x) for x in zip(*self.held.get(dims, [(0, -np.inf, 0)])))
                    points = _matrix(part["vector"])
                    bound = points @ self.of(dims)[cell].T + np.linalg.norm(points, axis=1)[:, None] * radius + SLACK
                    reached = (bound >= part["worst"].to_numpy()[:, None]) & (cell != part["cell"].to_numpy()[:, None])
                    yield part.assign(cells=[cell[r] for r in reached])

        return queries.mapInPandas(pick, "vec_id long, vector array<double>, dims int, cell int, worst double, cells array<int>")


def find_cells(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> tuple[Cells, DataFrame]:
    """Cells for ``vectors`` (vec_id, vector, dims), one for each block's worth of rows, and the vectors in them."""
    count = min(MAX_CELLS, math.ceil(vectors.count() / block_rows))
    sampled: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("vector", "vec_id")).limit(count).collect():
        sampled.setdefault(row["dims"], []).append(row["vector"])
    cells = Cells({dims: np.array(centres, float) for dims, centres in sampled.items()})
    vectors = cells.add_nearest(vectors).checkpoint()
    # At most one row for each centre, and one for each number of components without any.
    for r in vectors.groupBy("dims", "cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("n")).collect():
        cells.held.setdefault(r["dims"], []).append((r["cell"], r["radius"], r["n"]))
    return cells, vectors


def _meetings(asked: DataFrame, vectors: DataFrame, cells: Cells, k: int, block_rows: int) -> DataFrame:
    """(query_id, vec_id, score) of the best vectors of each block that a query meets in the ``cell`` it is sent to."""
    parts = [(dims, cell, math.ceil(n / block_rows)) for dims, held in cells.held.items() for cell, _, n in held]
    groups = asked.groupBy("dims", "cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("groups"))
    # One row for each cell.
    dealt = F.broadcast(asked.sparkSession.createDataFrame(parts, "dims int, cell int, parts int").join(groups, ["dims", "cell"]))

    def blocks(table: DataFrame, own: str, count: str, other: str, copies: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", "vector"), F.col(count)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(copies) - 1))
        return table.join(dealt, ["dims", "cell"]).select(*table.columns, block.alias(own), every.alias(other))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(left) and len(right):
            points, ids = _matrix(right["vector"]), right["vec_id"].to_numpy()
            first = _first_of_equals(points, ids, k)
            points, ids = points[first], ids[first]
            search = _Search(_matrix(left["vector"]), left["vec_id"].to_numpy(), left["worst"].to_numpy(), points, ids, k)
            search.walk(cover_tree(search.queries), cover_tree(points))
            for query, (scores, found) in zip(search.query_ids, search.best):
                rows += [(query, i, int(s)) for s, i in zip(scores, found)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    keys = ["dims", "cell", "query_block", "vector_block"]
    queries = blocks(asked.select("vec_id", "vector", "dims", "cell", "worst"), "query_block", "groups", "vector_block", "parts")
    others = blocks(vectors.select("vec_id", "vector", "dims", "cell"), "vector_block", "parts", "query_block", "groups")
    return queries.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(meet, "query_id long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, vector, dims) without nulls and repeated rows."""
    usable = table.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", F.size("vector").alias("dims")).dropDuplicates(["vec_id", "vector"])


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` ids of ``vectors`` with the largest inner product for each id of ``queries``.

    Both have vec_id and vector, an array of whole numbers of at most 2^20 in size, held as
    doubles.  Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id,
    and all ids come back where there are fewer than ``k``.  An id is never its own result.  Where
    an id has several vectors, all take part and its best inner product counts.  Null ids and vectors
    take no part, and only vectors of equal length meet.  Other columns are ignored; empty tables give
    no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    cells, vectors = find_cells(usable_vectors(vectors), block_rows)
    queries = cells.add_nearest(usable_vectors(queries)).drop("distance").checkpoint()
    near = _best(_meetings(queries.withColumn("worst", F.lit(-math.inf)), vectors, cells, k, block_rows), k).checkpoint()
    worst = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("worst"))
    asked = queries.join(worst, "vec_id", "left").fillna(-math.inf, ["worst"])
    asked = cells.add_reachable(asked).checkpoint().withColumn("cell", F.explode("cells"))
    return _best(near.drop("rank").unionByName(_meetings(asked, vectors, cells, k, block_rows)), k)
