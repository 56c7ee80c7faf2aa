"""The reports over a folder of tables, and the pipeline, on rows made up for these tests and on small tables."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from churnlab.llm import queries
from churnlab.sources.tables import read_table
from tests.conftest import tables_dir

MAIL = "Please write to someone.else@example.org about the unusual result of this long evening walk."
TEXTS = [None, "", "same words here", "same words here", "Same words here", MAIL, MAIL + " Now.", "é 日本 " * 300]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with null and equal texts, and vectors of which some are null, short or not finite."""
    path = str(tmp_path_factory.mktemp("tables"))
    random = np.random.default_rng(2)
    vectors = [(i, random.normal(size=64).tolist(), 1) for i in range(160)]
    vectors += [(160, None, 1), (161, [None] * 64, 1), (162, [float("nan")] * 64, 1), (163, [1.0] * 63, 1)]
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def _grid(spark, folder):
    rows = read_table(spark, folder, "embeddings").where("vec_id < 160").orderBy("vec_id").collect()
    return np.floor(256 * np.array([r["embedding"] for r in rows], float)).astype(int)


def test_text_reports(spark, folder):
    texts = [t or "" for t in TEXTS]
    copies = {r["doc_id"]: r for r in queries.exact_duplicates_report(spark, folder).collect()}
    for i, text in enumerate(texts):
        keep = max(j for j, t in enumerate(texts) if t == text)
        assert (copies[i]["keep_id"], copies[i]["kept"], copies[i]["group_size"]) == (keep, keep == i, texts.count(text))
        assert copies[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    found = {r["doc_id"]: r for r in queries.personal_data_report(spark, folder).collect()}
    start = MAIL.index("someone")
    span = f"email:{start}:{start + len('someone.else@example.org')}"
    for i, text in enumerate(texts):
        base = span if text.startswith(MAIL) else ""
        assert (found[i]["n_email"], found[i]["base_sha256"]) == (int(base != ""), hashlib.sha256(base.encode()).hexdigest())


def test_vector_reports(spark, folder):
    grid = _grid(spark, folder)
    scores = grid[::50] @ grid.T
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in queries.nearest_vectors_report(spark, folder).collect()}
    assert len(found) == 5 * len(scores)
    for n, row in enumerate(scores):
        best = sorted((-s, i) for i, s in enumerate(row) if i != 50 * n)[:5]
        assert [found[50 * n, rank] for rank in range(1, 6)] == [(i, -s) for s, i in best]
    near = queries.forest_search_report(spark, folder).collect()
    assert {r["query_id"] for r in near} == set(range(0, 160, 20)) and len(near) == 8 * 20
    clusters = queries.vector_clusters_report(spark, folder).collect()
    assert sorted(r["vec_id"] for r in clusters) == list(range(160)) and {r["cluster"] for r in clusters} <= set(range(40))
    assert {r["inertia"] for r in clusters} == {sum(r["distance"] for r in clusters)}


@pytest.mark.parametrize("report,threshold", [(queries.quality_report, 0.3), (queries.toxicity_report, 0.5)])
def test_classifier_reports(spark, report, threshold):
    rows = report(spark, tables_dir("sf0.001")).collect()
    assert len(rows) == read_table(spark, tables_dir("sf0.001"), "documents").count()
    for r in rows:
        assert r["predicted"] == int(r["score"] >= threshold) and 0 <= r["score"] <= 1
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)


def test_pipeline(spark):
    folder = tables_dir("sf0.001")
    docs = {r["doc_id"]: r["text"] for r in read_table(spark, folder, "documents").collect()}
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in pieces}
    assert kept < docs.keys() and len({docs[i] for i in kept}) == len(kept) > len(set(docs.values())) / 2
    toxic = {r["doc_id"] for r in read_table(spark, folder, "labels").where("toxic = 1").collect()}
    assert len(toxic & kept) <= len(toxic) / 10
    for i in kept:
        own = sorted((r["start"], r["length"]) for r in pieces if r["doc_id"] == i)
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
