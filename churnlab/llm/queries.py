"""Reports that apply each operator to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.llm.centroid_clusters import cluster_vectors
from churnlab.llm.exact_dedup import exact_duplicates
from churnlab.llm.labelled_sample import held_out
from churnlab.llm.ngram_join import near_duplicates
from churnlab.llm.packing import pack_documents
from churnlab.llm.personal_data import KINDS, find_personal_data, fit_entity_field
from churnlab.llm.quality_rules import fit_quality_rules, score_quality
from churnlab.llm.repeated_passages import remove_repeated_passages
from churnlab.llm.sentence_pieces import encode_pieces
from churnlab.llm.topk_search import exact_top_k
from churnlab.llm.toxicity import TOXIC_SCORE, fit_toxicity, score_toxicity
from churnlab.llm.vector_forest import nearest_in_forest
from churnlab.llm.word_tokenizer import default_tokenizer_path
from churnlab.sources.tables import read_table

#: Vectors whose id is a multiple of this are searched for.
QUERY_STEP = 50
NEIGHBOURS = 5
#: The same for the approximate search.
FOREST_QUERY_STEP = 20
FOREST_NEIGHBOURS = 20

#: Clusters of vectors with this many components, how often their centroids move, and which start.
CLUSTERS, CLUSTER_DIMS, CLUSTER_ROUNDS, CLUSTER_SEED = 40, 64, 5, 2

#: Score from which a document counts as good.
GOOD_SCORE = 0.3


def exact_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of identical texts and whether it is the one that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_passages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document also stands elsewhere, and a checksum of the rest."""
    left = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of 5-word shingles and its group of near duplicates."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score by rules learned from the labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = score_quality(docs, fit_quality_rules(docs, labels, "quality"))
    predicted = (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score by trees learned from the labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels, "toxic"))
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's pieces in training sequences, with a checksum of each piece's tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer_path())
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's personal data: counts by kind and a checksum of the strict patterns' spans,
    and the places of all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, fit_entity_field(docs))
    base = F.filter("spans", lambda s: s["base"])

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = found.select("doc_id", "spans", base.alias("base"))
    checksum = F.sha2(places(F.col("base")), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, KINDS), checksum, places(F.col("spans")).alias("spans"))


def nearest_vectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector, on a grid of 1/256."""
    vectors = _vectors_on_grid(spark, tables_dir, "double")
    return exact_top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOURS)


def _vectors_on_grid(spark: SparkSession, tables_dir: str, dtype: str) -> DataFrame:
    """vec_id and vector of the embeddings whose components are all finite, in whole 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast(dtype))
    return read_table(spark, tables_dir, "embeddings").where(finite).select("vec_id", grid.alias("vector"))


def forest_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty vectors with the largest inner product for every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_in_forest(vectors, vectors.where(F.col("vec_id") % FOREST_QUERY_STEP == 0), FOREST_NEIGHBOURS)


def vector_clusters_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's cluster on a grid of 1/256, with the clusters' inertia and a checksum of the centroid."""
    vectors = _vectors_on_grid(spark, tables_dir, "long").where(F.size("vector") == CLUSTER_DIMS)
    clusters = cluster_vectors(vectors, CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED)
    checksum = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return clusters.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", checksum)


def sentence_pieces_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of SentencePiece ids, their checksum and that of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(docs, model)
    count = (F.octet_length("token_ids") / 4).cast("long").alias("n_ids")
    return encoded.select("doc_id", count, F.crc32("token_ids").alias("ids_crc32"), F.sha2("decoded", 256).alias("decoded_sha256"))
