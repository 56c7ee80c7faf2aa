"""Vector search, clustering and spelling variants against brute-force versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlab.llm.centroid_clusters import cluster_vectors, nearest_centroids, walsh_hadamard
from churnlab.llm.spelling_variants import count_words, spelling_variants
from churnlab.llm.vector_forest import nearest_in_forest

VECTORS = "vec_id long, vector array<double>, score double, leaf int, cluster string"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 0.5, 7, "x") for i, v in rows], VECTORS).repartition(3)


def _clustered(rows: int, dims: int, seed: int) -> np.ndarray:
    """Points close to a few centres, a third of them equal, and some far from all."""
    random = np.random.default_rng(seed)
    points = 4 * random.normal(size=(12, dims))[random.integers(0, 12, rows)] + random.normal(size=(rows, dims))
    points[::3] = points[0]
    points[1::10] = random.normal(size=points[1::10].shape)
    return points


@pytest.fixture(scope="module")
def points():
    return _clustered(6000, 16, 3)


def test_forest_finds_nearly_all_nearest(spark, points):
    found = nearest_in_forest(_table(spark, enumerate(points.tolist())),
                              _table(spark, [(i, points[i].tolist()) for i in range(0, 6000, 60)]), 10).toPandas()
    hits = []
    for query, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        scores = (points * points[query]).sum(axis=1)
        assert list(rows["rank"]) == list(range(1, 11)) and query not in set(rows["vec_id"])
        assert np.array_equal(rows["score"], scores[rows["vec_id"]])
        assert list(zip(-rows["score"], rows["vec_id"])) == sorted(zip(-rows["score"], rows["vec_id"]))
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(points)), -scores))[:10]
        hits.append(len(set(best) & set(rows["vec_id"])) / 10)
    assert len(hits) == 100 and np.mean(hits) >= 0.9


def test_forest_leaves_out_what_has_no_direction(spark):
    odd = [(None, [1.0, 2.0]), (5, None), (6, [0.0, 0.0]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]), (9, [None, 1.0])]
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [2.0, 0.0]), (4, [1.0]), *odd]
    found = nearest_in_forest(_table(spark, rows), _table(spark, [(1, [1.0, 0.0]), *odd]), 3)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 1.0)]
    for vectors, queries in ((rows, []), ([], rows), (odd, rows)):
        assert nearest_in_forest(_table(spark, vectors), _table(spark, queries), 3).collect() == []


def test_transform_keeps_distances():
    rows = np.random.default_rng(1).integers(-300, 300, (20, 64))
    changed = walsh_hadamard(rows)
    assert np.array_equal((changed**2).sum(axis=1), 64 * (rows**2).sum(axis=1))
    assert np.array_equal(changed[:, 0], rows.sum(axis=1))
    with pytest.raises(ValueError):
        walsh_hadamard(rows[:, :63])


def test_nearest_centroid_ties_go_to_the_first():
    number, distance = nearest_centroids(np.array([[0, 0], [3, 0]]), np.array([[5, 0], [1, 0], [-1, 0], [1, 0]]))
    assert number.tolist() == [1, 0] and distance.tolist() == [1, 4]


def _clusters(ids: list[int], points: np.ndarray, count: int, rounds: int, seed: int):
    start = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())[:count]
    centroids = points[start].copy()
    for turn in range(rounds + 1):
        distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
        number = distance.argmin(axis=1)
        if turn < rounds:
            for c in set(number.tolist()):
                centroids[c] = points[number == c].sum(axis=0) // (number == c).sum()
    return number, distance.min(axis=1), centroids


@pytest.mark.parametrize("rows,count", [(900, 12), (5, 8)])
def test_clusters_equal_brute_force(spark, points, rows, count):
    whole = np.floor(256 * points[:rows]).astype(int)
    number, distance, centroids = _clusters(list(range(rows)), whole, count, 4, 2)
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(whole.tolist())] + [(None, None, 1)], "vec_id long, vector array<long>, distance int")
    found = {r["vec_id"]: r for r in cluster_vectors(table.repartition(4), count, 4, 2).collect()}
    assert len(found) == rows
    for i, row in found.items():
        own = number == number[i]
        assert (row["cluster"], row["distance"], row["centroid"]) == (number[i], distance[i], centroids[number[i]].tolist())
        assert (row["cluster_inertia"], row["inertia"]) == (distance[own].sum(), distance.sum())
    assert cluster_vectors(table.where("vec_id < 0"), count, 2).collect() == []


def _one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_comparing_all_words(spark):
    random = np.random.default_rng(4)
    counts = Counter({"w" * 200: 3, "w" * 201: 40, "a": 2, "b": 900, "é": 3, "aa": 30, "aaa": 2})
    for _ in range(60):  # chains of changed words over few letters, so that runs repeat and many are near
        word = "".join(random.choice(list("abé"), random.integers(2, 30)))
        for _ in range(5):
            counts[word] += int(random.choice([2, 3, 40, 500, 6000]))
            place = random.integers(0, len(word) + 1)
            word = word[:place] + random.choice(["", "a", "b", "é"]) + word[place + random.integers(0, 2) :] or "b"
    near = {w: [v for v in counts if v != w and _one_apart(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x"), ("none", None, "x")], "word string, n int, root string")
    found = {tuple(r) for r in spelling_variants(words).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert found == {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert any(root(w) != form.get(w, w) for w in counts)
    assert spelling_variants(words.where("n < 0")).collect() == []


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Example example,EXAMPLE1 Éxample", "exampleexample", None, "", "ab " * 50_000, "x" * 100_000, "x" * 100_000, "Éxample"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = Counter(w.replace("E", "e").replace("X", "x").lower() if w.isascii() else w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{7,}", t or ""))
    found = {r["word"]: r["n"] for r in count_words(docs).collect()}
    assert found == {w: n for w, n in want.items() if n >= 2}
    assert count_words(docs.where(F.lit(False))).collect() == []
