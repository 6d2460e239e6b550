"""The corpus operators applied to the tables of a folder.

Each function takes a Spark session and the folder holding ``documents``,
``embeddings``, ``labels`` and ``benchmark`` as Parquet tables.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopaie.llm import (
    bpe,
    centroids,
    contamination,
    exact_copies,
    language,
    near_text,
    near_vectors,
    quality,
    toxicity,
    vector_codes,
)
from chronopaie.llm.language import held_out
from chronopaie.llm.storage import Workspace
from chronopaie.sources.tables import read_table

GOOD, TOXIC = 0.7, 0.3
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 80 % of their word pairs."""
    return near_text.near_duplicates(read_table(spark, folder, "documents"), shingle_words=2, percent=80)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings at a cosine of 0.95 or more."""
    return near_vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"), least_cosine=0.95)


def _digest(items: Column) -> Column:
    return F.sha2(items, 256)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item."""
    hits = contamination.benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       _digest(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def _training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the documents that aren't held out from training."""
    return read_table(spark, folder, "labels").filter(~held_out("doc_id", 4, 2))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    documents = read_table(spark, folder, "documents")
    scored = quality.score_quality(documents, quality.quality_model(documents, _training_labels(spark, folder)))
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the labelled examples nearest to it."""
    documents = read_table(spark, folder, "documents")
    scored = toxicity.score_toxicity(documents, toxicity.toxicity_index(documents, _training_labels(spark, folder)))
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = tokenizer_path()
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), path), path)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          _digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
                          _digest(F.col("decoded")).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    documents = read_table(spark, folder, "documents")
    model = language.language_model(documents.filter(~held_out("doc_id", 3, 1)))
    return language.predict_language(documents, model).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the same text but for the case of A-Z, and which of them stays."""
    copies = exact_copies.exact_copies(read_table(spark, folder, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def _joined(numbers: np.ndarray) -> str:
    return ",".join(map(str, numbers.ravel().tolist()))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen-byte codes of the embeddings, and what they lose by vector and by label."""
    embeddings = read_table(spark, folder, "embeddings")
    books = vector_codes.train_codebooks(embeddings)
    # written once, so that Spark knows how few labels there are
    work = Workspace(spark, "embedding-codes")
    coded = work.written(vector_codes.compress(embeddings, books, whole_rows=True).select(
        "vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error"), "codes")
    labels = work.written(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "labels")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error",
        _digest(F.lit("" if books is None else _joined(books))).alias("codebooks_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in sixteen clusters, and how tight these are."""
    assigned, centers = centroids.cluster_vectors(read_table(spark, folder, "embeddings"))
    assigned = Workspace(spark, "embedding-clusters").written(assigned, "assigned")
    described = spark.createDataFrame([(i, _joined(center)) for i, center in enumerate(centers)], "cluster INT, center STRING")
    tight = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # one row for each of the sixteen clusters
    clusters = F.broadcast(tight.join(described, "cluster").crossJoin(tight.agg(F.sum("cluster_inertia").alias("inertia"))))
    return assigned.join(clusters, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", _digest(F.col("center")).alias("centroid_sha256"))
