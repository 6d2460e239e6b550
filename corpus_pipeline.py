"""From raw documents to training tokens, in five stages.

Junk and texts without letters, which are in no language, go first, so that
later stages have less to compare; one document of each group of near-duplicates stays; documents
with benchmark passages go; what is left is tokenized.

Each stage takes ``(spark, docs, sf_dir)`` and returns the rows that it keeps,
with the columns of ``documents``; the last returns tokens. ``sf_dir`` is the
folder with the tables that a stage learns from or compares with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopaie.llm import bpe, contamination, language, near_text, quality
from chronopaie.llm.queries import tokenizer_path
from chronopaie.llm.storage import Workspace
from chronopaie.sources.tables import read_table

#: A text goes if it is this likely to be junk.
JUNK = 0.7
#: Words of a shingle: near copies of short texts still share most of their pairs.
SHINGLE = 2


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely junk, as labelled documents tell.

    Doubtful ones stay, since a clean text lost is worse here than a rare one
    too many. A quality label asks for more, and so has a higher threshold.
    """
    model = quality.quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model, whole_rows=True).filter(F.col("score") > 1 - JUNK).select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, whose language can't be told.

    Texts in a language that no document names stay: many are as near to a
    known language as clean texts are to their own, so no threshold parts them.
    """
    model = language.language_model(docs)
    if not model.languages:  # no row names its language, so any text with a letter may be in one
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predicted = language.predict_language(docs, model, whole_rows=True)
    return predicted.filter(F.col("language") != language.UNKNOWN).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, by the word pairs that they share.

    Rows that repeat an id with the same text are one document. Where ids are
    missing or stand for several texts, every row is compared as its own.
    """
    digest = F.xxhash64("text")
    ids = docs.groupBy("doc_id").agg((F.min(digest) != F.max(digest)).alias("ambiguous"), (F.count("*") > 1).alias("repeated"))
    odd = ids.agg(F.bool_or(F.col("doc_id").isNull() | F.col("ambiguous")).alias("ambiguous"),
                  F.bool_or("repeated").alias("repeated")).first()
    if odd["ambiguous"]:
        # numbered in the order of their ids, and written so that the numbers stay
        numbered = Workspace(spark, "numbered").written(
            docs.orderBy(F.asc_nulls_last("doc_id"), "text").select(
                F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row")), "documents")
        kept = near_text.near_duplicates(numbered.select("number", "row.text"), "number", shingle_words=SHINGLE).filter("kept")
        return numbered.join(kept.select("number"), "number", "left_semi").select("row.*")
    kept = near_text.near_duplicates(docs, shingle_words=SHINGLE).filter("kept").select("doc_id")
    left = docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
    return left.dropDuplicates(["doc_id"]) if odd["repeated"] else left


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    hits = contamination.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark")).filter("n_hit > 0")
    # written first, so that Spark knows its size: the few ids need no shuffle of the texts
    leaked = Workspace(spark, "leaked").written(hits.select("doc_id"), "documents")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with their count."""
    return bpe.encode(docs, tokenizer_path()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``, each reading what the one before wrote."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.written(stage(spark, docs, sf_dir), name)
    return docs
