"""Nulls, repeated rows, very long texts, empty tables and clashing column names, for operators on texts and conversations."""

import os
from collections import defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from chronopaie.llm import language, quality, token_counts, toxicity
from chronopaie.llm.licences import scan_licences
from chronopaie.llm.preferences import format_preferences
from chronopaie.llm.queries import tokenizer_path
from chronopaie.llm.storage import Workspace
from chronopaie.llm.token_counts import TokenTotals, signed_rows

PAIRS = "pair_id BIGINT, chosen BOOLEAN, turn BIGINT, role STRING, text STRING, prompt STRING, side STRING"
FILES = "file_id BIGINT, repository STRING, path STRING, text STRING, licence STRING, notice STRING, key STRING"


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def odd_texts(corpus):
    """Whole texts with copies of all rows, a text of some megabytes, null ids and texts, and columns named like results."""
    documents = corpus[0].select("doc_id", "text").limit(60)
    long = documents.limit(1).select(F.lit(-1).cast("bigint").alias("doc_id"), F.repeat("text", F.lit(3_000_000) / F.length("text")))
    none = documents.limit(1).select(F.lit(None).cast("bigint"), F.lit(None).cast("string"))
    rows = documents.unionAll(documents).unionAll(long).unionAll(none).unionAll(none)
    return rows.withColumns({name: F.lit("x") for name in ("id", "score", "language", "evidence", "row", "label")})


def test_scorers_give_copies_the_same_score(spark, corpus):
    documents, labels = corpus
    rows = odd_texts(corpus)
    scorers = {
        "quality": quality.score_quality(rows, quality.quality_model(documents, labels)),
        "toxicity": toxicity.score_toxicity(rows, toxicity.toxicity_index(documents, labels)).drop("evidence"),
        "language": language.predict_language(rows, language.language_model(documents)).drop("language")}
    for name, scored in scorers.items():
        found = defaultdict(list)
        for doc_id, score in scored.collect():
            found[doc_id].append(score)
        assert len(found) == 62 and len(found[-1]) == 1, name
        assert all(len(scores) == 2 and abs(scores[0] - scores[1]) < 1e-5 for i, scores in found.items() if i != -1), name
        assert all(0 <= score <= 1 for scores in found.values() for score in scores), name


def test_token_totals_equal_a_count_by_hand(spark, corpus):
    documents = corpus[0].select("text", "source", "lang", F.lit(7).alias("sign"), F.lit(7).alias("tokens"))
    nulls = documents.limit(1).select(*(F.lit(None).cast(t).alias(c) for c, t in documents.dtypes))
    rows = documents.unionAll(documents.limit(30)).unionAll(nulls)
    totals = TokenTotals(spark, Workspace(spark, "totals").folder)
    vocabulary = tokenizer_path("byte_bpe_50k.tiktoken")
    assert totals.commit("all", signed_rows(rows), vocabulary, "v1")
    assert totals.commit("none", signed_rows(rows.limit(0)), vocabulary, "v1")
    encoding = tiktoken.Encoding("test", pat_str=token_counts.PATTERN, special_tokens={}, mergeable_ranks=token_counts._ranks(vocabulary))
    expected = defaultdict(lambda: [0, 0])
    for r in rows.collect():
        own = expected[r.source, r.lang, "v1"]
        own[0] += 1
        own[1] += len(encoding.encode_ordinary(r.text or ""))
    assert {tuple(r)[:3]: list(r)[3:] for r in totals.read().collect()} == dict(expected)


def segments(turns):
    """Openings and words of turns, and whether they are learnt."""
    return [part for role, text in turns for part in ((f"<|{role}|>\n", False), (f"{text}<|end|>\n", role == "assistant"))]


def test_preferences_equal_a_formatting_by_hand(spark):
    # Made-up chat turns: shared beginnings of every length, equal sides, one side only, very long and blank turns.
    talk = [("user", "Hi"), ("assistant", "Hello"), ("user", "a" * 500_000), ("assistant", "")]
    pairs = {i: (talk, talk[:i] + [("assistant", f"other {i}")]) for i in range(4)} | {9: (talk, talk), 10: (talk, [])}
    rows = [(i, chosen, n, *turn, "x", "x") for i, sides in pairs.items() for chosen, side in zip((True, False), sides, strict=True)
            for n, turn in enumerate(side)]
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(rows + rows[:3], PAIRS)).collect()}
    assert found.keys() == pairs.keys()
    for i, (chosen, rejected) in pairs.items():
        shared = next((n for n, (a, b) in enumerate(zip(chosen, rejected, strict=False)) if a != b), min(len(chosen), len(rejected)))
        own = found[i]
        assert (own.shared_turns, own.prompt) == (shared, "".join(text for text, _ in segments(chosen[:shared])))
        assert [tuple(x) for x in own.chosen] == segments(chosen[shared:])
        assert [tuple(x) for x in own.rejected] == segments(rejected[shared:])


def test_preferences_and_licences_of_empty_tables_and_repeated_files(spark):
    assert format_preferences(spark.createDataFrame([], PAIRS)).isEmpty()
    assert scan_licences(spark.createDataFrame([], FILES)).isEmpty()
    files = [(1, "r", "LICENSE", "Released under the MIT License."), (2, "r", "a.c", None), (None, None, None, None)]
    found = scan_licences(spark.createDataFrame([(*f, "x", "x", "x") for f in files * 2], FILES)).collect()
    assert sorted((str(r.file_id), r.licence) for r in found if r.licence) == [("1", "MIT")] * 2 + [("2", "MIT")] * 2
    assert len(found) == 6
