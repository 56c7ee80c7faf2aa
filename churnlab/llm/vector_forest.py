"""Nearest vectors by largest inner product, found with a forest of random-projection trees.

Vectors are lifted by one component onto a sphere, where the largest inner product is the smallest
distance.  Each tree halves a bounded sample again and again by its projection on a random
direction; every vector of the table then falls to one leaf per tree.

A query takes leaves from one priority queue that all trees share, in the order of how far it lies
beyond the cuts that part it from them.  It stops where that way is long against the distance to the
k-th best vector it has in the sample.  How long is learned from sampled queries whose best vectors
are known.  So a query in a dense cluster reads few leaves, and one without near neighbours many.
It always reads one leaf that holds more than k vectors.

Leaves meet their queries in tasks of their own, in parts of bounded size, and all vectors there are
ranked by their exact inner product.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors the trees are fitted on, about, and queries that tell how far to search.
SAMPLE_ROWS, SAMPLE_QUERIES = 16_384, 256
TREES, LEAF_ROWS, LEAST_LEAF_SAMPLE = 4, 2048, 16
#: Share of the sampled queries' best vectors that must lie within reach.
REACHED = 0.95
#: Rows of one side that meet in a task at most, about, and queries compared at a time.
PART_ROWS, CHUNK_ROWS = 8192, 256


@dataclass
class Forest:
    """Trees as arrays over their inner nodes; a child below zero is the leaf with number ``~child``."""

    directions: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    roots: list[int]
    held: np.ndarray         # rows of the sample, by leaf
    longest: float           # length of the longest vector of the table
    reach: float = 1.0

    def lifted(self, points: np.ndarray) -> np.ndarray:
        rest = self.longest**2 - (points * points).sum(axis=1)
        return np.column_stack([points, np.sqrt(np.maximum(rest, 0))])

    def lifted_queries(self, queries: np.ndarray) -> np.ndarray:
        length = np.linalg.norm(queries, axis=1, keepdims=True)
        return np.column_stack([queries * (self.longest / length), np.zeros(len(queries))])

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Each point's leaf in every tree."""
        lifted, found = self.lifted(points), []
        for root in self.roots:
            node = np.full(len(points), root)
            while (inner := np.flatnonzero(node >= 0)).size:
                at = node[inner]
                above = np.einsum("ij,ij->i", lifted[inner], self.directions[at]) > self.cuts[at]
                node[inner] = self.children[at, above.astype(int)]
            found.append(~node)
        return np.column_stack(found)

    def nearest_leaves(self, margins: np.ndarray) -> Iterator[tuple[int, float]]:
        """Leaves of all trees with their way (squared) from a query, nearest first."""
        queue = [(0.0, root) for root in self.roots]
        heapq.heapify(queue)
        while queue:
            way, node = heapq.heappop(queue)
            while node >= 0:
                above = int(margins[node] > 0)
                heapq.heappush(queue, (way + margins[node] ** 2, int(self.children[node, 1 - above])))
                node = int(self.children[node, above])
            yield ~node, way

    def leaves_to_read(self, margins: np.ndarray, spread: float, k: int) -> list[int]:
        """Leaves within reach of a query; the first one alone holds more than ``k`` rows, if any does."""
        home, leaves = None, []
        for number, way in self.nearest_leaves(margins):
            if home is not None and way > self.reach * spread:
                break
            if home is None and self.held[number] > k:
                home = number
                leaves.insert(0, number)
            else:
                leaves.append(number)
        return leaves

    def margins(self, lifted: np.ndarray) -> np.ndarray:
        return lifted @ self.directions.T - self.cuts

    def spread(self, query: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Squared distance, on the sphere, of a vector whose inner product with the query is ``least``."""
        length = np.linalg.norm(query, axis=1)
        return np.maximum(2 * self.longest**2 - 2 * self.longest / length * least, 0)


def grow_forest(sample: np.ndarray, longest: float, leaf_rows: int, trees: int = TREES, seed: int = 0) -> Forest:
    """Trees over ``sample`` whose leaves hold at most ``leaf_rows`` of it, equal vectors aside."""
    random = np.random.default_rng(seed)
    forest = Forest(np.empty((0, sample.shape[1] + 1)), np.empty(0), np.empty((0, 2), int), [], np.empty(0), longest)
    lifted = forest.lifted(sample)
    directions, cuts, children, held = [], [], [], []

    def grow(rows: np.ndarray) -> int:
        direction = random.normal(size=lifted.shape[1])
        direction /= np.linalg.norm(direction)
        values, counts = np.unique(lifted[rows] @ direction, return_counts=True)
        if len(rows) <= leaf_rows or np.ptp(values) <= 1e-9 * longest:
            held.append(len(rows))
            return ~(len(held) - 1)
        middle = int(np.abs(np.cumsum(counts[:-1]) - len(rows) / 2).argmin())
        node = len(cuts)
        directions.append(direction)
        cuts.append((values[middle] + values[middle + 1]) / 2)
        children.append(None)
        above = lifted[rows] @ direction > cuts[node]
        if above.all() or not above.any():  # neighbours too close to part
            above = np.arange(len(rows)) * 2 >= len(rows)
        children[node] = (grow(rows[~above]), grow(rows[above]))
        return node

    forest.roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    forest.directions = np.array(directions).reshape(-1, lifted.shape[1])
    forest.cuts, forest.children = np.array(cuts), np.array(children, int).reshape(-1, 2)
    forest.held = np.array(held)
    return forest


@dataclass
class Sample:
    """Vectors known to every task: a query's k-th best among them bounds its k-th best of all."""

    ids: np.ndarray
    points: np.ndarray
    k: int

    def best(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of each query's best k (fewer if there are fewer others) and the k-th inner product."""
        scores = queries @ self.points.T
        scores[ids[:, None] == self.ids] = -np.inf
        k = min(self.k, len(self.ids))
        top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        least = np.take_along_axis(scores, top, axis=1).min(axis=1)
        return top, least if k == self.k else np.full(len(ids), -np.inf)


def _fit(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, rows: int,
         longest: float) -> tuple[Forest, Sample, np.ndarray]:
    """The forest, its sample and the share of queries that reads each leaf."""
    leaf = max(LEAST_LEAF_SAMPLE, math.ceil(LEAF_ROWS * len(points) / rows))
    forest, sample = grow_forest(points, longest, leaf), Sample(ids, points, k)
    top, least = sample.best(query_ids, queries)
    margins, spread = forest.margins(forest.lifted_queries(queries)), forest.spread(queries, least)
    own, ways = forest.leaves(points), []
    for query in np.flatnonzero(np.isfinite(spread) & (spread > 0)):
        way = np.zeros(len(forest.held))
        for number, far in forest.nearest_leaves(margins[query]):
            way[number] = far
        ways.append(way[own[top[query]]].min(axis=1) / spread[query])
    if ways:
        forest.reach = float(np.quantile(np.concatenate(ways), REACHED))
    visits = np.zeros(len(forest.held))
    for query in range(len(queries)):
        visits[forest.leaves_to_read(margins[query], spread[query], k)] += 1 / len(queries)
    return forest, sample, visits


def _usable(table: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector other than zero, and the vector's squared length."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    table = table.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite)
    return table.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", square.alias("square")).where("square > 0")


def _sampled(table: DataFrame, count: int, rows: int, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """About ``rows`` rows of ``count``, chosen by hash; never more than twice as many."""
    chosen = table.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)) < rows).limit(2 * rows)
    found = chosen.select("vec_id", "vector").toPandas().sort_values("vec_id", kind="stable")
    return found["vec_id"].to_numpy(), _matrix(found["vector"], dims)


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    """Vectors as rows of doubles; zeros fill up short ones."""
    if all(len(v) == dims for v in vectors):
        return np.stack(vectors).astype(float) if len(vectors) else np.empty((0, dims))
    return np.stack([np.pad(np.asarray(v, float), (0, dims - len(v))) for v in vectors])


def nearest_in_forest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """About the ``k`` ids of ``vectors`` with the largest inner product for each id of ``queries``.

    Both have vec_id and vector, an array of floats or doubles.  Returns query_id, rank (from 1), vec_id
    and score, the exact inner product; ties go to the smaller vec_id.  An id is never its own result.
    All others come back where there are at most ``k``.

    Vectors that are null, zero or hold a null or non-finite number take no part, nor do null ids.  A short
    vector counts as filled up with zeros.  Repeated rows count once; where an id has several vectors, its
    best inner product counts.  Other columns are ignored; empty tables give no rows.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    size = F.max(F.size("vector")).alias("dims")
    told = vectors.agg(F.count(F.lit(1)).alias("rows"), F.max("square").alias("square"), size).first()
    asked = queries.agg(F.count(F.lit(1)).alias("rows"), size).first()
    schema = "query_id long, vec_id long, score double"
    if not told["rows"] or not asked["rows"]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dims = max(told["dims"], asked["dims"])
    ids, points = _sampled(vectors, told["rows"], SAMPLE_ROWS, dims)
    query_ids, some = _sampled(queries, asked["rows"], SAMPLE_QUERIES, dims)
    if not len(ids) or not len(some):  # possible only where rows repeat
        ids, points = _sampled(vectors, 1, SAMPLE_ROWS, dims)
        query_ids, some = _sampled(queries, 1, SAMPLE_QUERIES, dims)
    forest, sample, visits = _fit(ids, points, query_ids, some, k, told["rows"], math.sqrt(told["square"]))
    vector_parts = np.ceil(forest.held / len(ids) * told["rows"] / PART_ROWS).clip(1).astype(int)
    query_parts = np.ceil(visits * asked["rows"] / PART_ROWS).clip(1).astype(int)

    def parts(of: np.ndarray, leaf: Column) -> Column:
        return F.get(F.lit([int(n) for n in of]), leaf)

    def place_vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(leaves=list(forest.leaves(_matrix(frame["vector"], dims)).astype(np.int32)))

    def place_queries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for begin in range(0, len(frame), CHUNK_ROWS):
                chunk = frame.iloc[begin : begin + CHUNK_ROWS]
                asked = _matrix(chunk["vector"], dims)
                _, least = sample.best(chunk["vec_id"].to_numpy(), asked)
                margins, spread = forest.margins(forest.lifted_queries(asked)), forest.spread(asked, least)
                leaves = [forest.leaves_to_read(m, s, k) for m, s in zip(margins, spread)]
                yield chunk.assign(least=least, leaves=leaves)

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = vectors.select("vec_id", "vector").mapInPandas(place_vectors, f"vec_id long, vector {kind}, leaves array<int>")
    kind = queries.schema["vector"].dataType.simpleString()
    seeking = queries.select("vec_id", "vector").mapInPandas(
        place_queries, f"vec_id long, vector {kind}, least double, leaves array<int>")

    def dealt(table: DataFrame, own: str, own_parts: np.ndarray, other: str, other_parts: np.ndarray) -> DataFrame:
        """Each row in one part of each of its leaves, once for every part of the other side."""
        rows = table.select("*", F.posexplode("leaves").alias("place", "leaf")).drop("leaves")
        part = F.pmod(F.xxhash64("vec_id"), parts(own_parts, F.col("leaf"))).cast("int").alias(own)
        return rows.select("*", part, F.explode(F.sequence(F.lit(0), parts(other_parts, F.col("leaf")) - 1)).alias(other))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _ranked(left, right, dims, k)

    keys = ["leaf", "vector_part", "query_part"]
    found = (
        dealt(seeking, "query_part", query_parts, "vector_part", vector_parts)
        .groupBy(*keys)
        .cogroup(dealt(placed, "vector_part", vector_parts, "query_part", query_parts).groupBy(*keys))
        .applyInPandas(meet, schema)
    )
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _ranked(left: pd.DataFrame, right: pd.DataFrame, dims: int, k: int) -> pd.DataFrame:
    """Each query's best k vectors of a part, without those that its sample already beats."""
    right = right.sort_values("vec_id")
    points = _matrix(right["vector"], dims)
    right = pd.DataFrame({"vec_id": right["vec_id"].to_numpy(), "vector": [p.tobytes() for p in points]})
    # Of equal vectors, one query (maybe one of them itself) takes at most the first k + 1.
    right = right.drop_duplicates()
    right = right[right.groupby("vector").cumcount() <= k]
    points, ids = np.frombuffer(b"".join(right["vector"])).reshape(-1, dims), right["vec_id"].to_numpy()
    repeated, parts = len(np.unique(ids)) < len(ids), []
    for begin in range(0, len(left), CHUNK_ROWS):
        chunk = left.iloc[begin : begin + CHUNK_ROWS]
        queries, query_ids = _matrix(chunk["vector"], dims), chunk["vec_id"].to_numpy()
        scores = queries @ points.T
        scores[query_ids[:, None] == ids] = -np.inf
        # The first leaf answers in full, so that every query gets its k.
        least = np.where(chunk["place"] == 0, -np.inf, chunk["least"])
        if len(ids) > k and not repeated:
            least = np.maximum(least, -np.partition(-scores, k - 1, axis=1)[:, k - 1])
        slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(points, axis=1).max()
        row, column = np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))
        exact = (queries[row] * points[column]).sum(axis=1)
        order = np.lexsort((ids[column], -exact, row))
        hits = pd.DataFrame({"row": row[order], "query_id": query_ids[row[order]], "vec_id": ids[column[order]], "score": exact[order]})
        hits = hits.drop_duplicates(["row", "vec_id"])
        parts.append(hits[hits.groupby("row").cumcount() < k][["query_id", "vec_id", "score"]])
    return pd.concat(parts)
