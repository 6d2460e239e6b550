"""Very long texts, and executors that have to do without this package."""

import os
import subprocess
import sys
import time
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from chronopaie.llm import contamination, language, queries, token_counts
from chronopaie.llm.licences import scan_licences
from chronopaie.llm.queries import tokenizer_path


def test_token_count_over_long_blanks():
    encoding = tiktoken.Encoding("test", pat_str=token_counts.PATTERN, special_tokens={},
                                 mergeable_ranks=token_counts._ranks(tokenizer_path("byte_bpe_50k.tiktoken")))
    for value in ("a b" + " " * 150_000 + "c d", " " * 150_000, "x" + "\n" * 120_000 + "\n y" + "\t" * 120_000, "a " * 80_000):
        assert token_counts.token_count(value, encoding) == len(encoding.encode_ordinary(value))
    assert token_counts.token_count("a" + " " * 2_000_000 + "b", encoding) > 900_000


def test_many_benchmark_hits_in_one_text(spark):
    begin = time.monotonic()
    documents = spark.createDataFrame([(1, "solo word " * 100_000)], "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame([(1, "solo")], "item_id BIGINT, text STRING")
    found = contamination.benchmark_hits(documents, benchmark).first()
    assert (found.n_words, found.n_hit, len(found.spans)) == (200_000, 100_000, 100_000)
    assert time.monotonic() - begin < 60


def test_a_notice_in_a_very_long_line(spark):
    begin = time.monotonic()
    line = "// Licensed under the MIT License. " + "".join(f"var a{i}=f({i});" for i in range(70_000))
    files = spark.createDataFrame([(1, "r", "a.js", line)], "file_id BIGINT, repository STRING, path STRING, text STRING")
    assert len(line) > 1_000_000 and scan_licences(files).count() == 1
    assert time.monotonic() - begin < 60


def test_number_signs_are_no_letters(spark, odd):
    given = spark.createDataFrame([(i, t) for i, t in enumerate(["½", "12 ²", "①②", "Ω", "ª"])], "doc_id BIGINT, text STRING")
    model = language.language_model(spark.read.parquet(f"{odd}/documents.parquet"))
    named = language.predict_language(given, model).orderBy("doc_id").collect()
    assert [r.language == "und" for r in named] == [True, True, True, False, False]
    documents = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "lang")
    kept = corpus_pipeline.keep_known_languages(spark, documents.unionByName(given.withColumns(
        {"doc_id": -F.col("doc_id") - 1, "lang": F.lit(None)})), odd)
    assert {r.doc_id for r in kept.filter("doc_id < 0").collect()} == {-4, -5}


def test_near_duplicate_stage_keeps_what_the_operator_keeps(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    stage = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, documents, sf001).select("doc_id").collect()}
    assert stage == {r.doc_id for r in queries.near_duplicate_documents(spark, sf001).filter("kept").select("doc_id").collect()}


WITHOUT_PACKAGE = """
import sys
sys.path.insert(0, {repository!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.checkpoint.dir", {shared!r}).getOrCreate())
def importable(_):
    import importlib.util
    return [importlib.util.find_spec("chronopaie") is not None]
assert not any(spark.sparkContext.parallelize(range(4), 4).mapPartitions(importable).collect())
from chronopaie.llm import queries
for name in {names!r}:
    assert getattr(queries, name)(spark, {folder!r}).count() > 0, name
print("all ran")
"""


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_executors_need_no_package(tmp_path, sf0001):
    names = ["token_round_trip", "document_toxicity", "document_quality", "document_languages", "contaminated_documents",
             "near_duplicate_embeddings", "exact_duplicate_documents", "embedding_codes", "embedding_clusters"]
    repository = str(Path(__file__).parents[2])
    script = tmp_path / "run.py"
    script.write_text(WITHOUT_PACKAGE.format(repository=repository, shared=str(tmp_path / "shared"), names=names, folder=sf0001))
    elsewhere = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and os.path.abspath(p) != repository]
    run = subprocess.run([sys.executable, str(script)], cwd=tmp_path, capture_output=True, text=True, timeout=600, check=False,
                         env={**os.environ, "PYTHONPATH": os.pathsep.join(elsewhere)})
    assert "all ran" in run.stdout, run.stderr[-3000:]
