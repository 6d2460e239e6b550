"""Corpus operators against brute force, exact round trips or held-out accuracy, odd rows included."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chronopaie.llm import bpe, contamination, language, near_text, near_vectors, quality, toxicity
from chronopaie.llm.licences import scan_licences
from chronopaie.llm.preferences import format_preferences
from chronopaie.llm.queries import tokenizer_path
from chronopaie.llm.storage import Workspace
from chronopaie.llm.token_counts import TokenTotals, signed_rows

# Columns named like those that operators add or use inside.
EXTRA = "id BIGINT, score DOUBLE, kept BOOLEAN, n_words BIGINT, row STRING, label INT"
DOCS = f"doc_id BIGINT, text STRING, {EXTRA}"


def docs(spark, texts, first=0):
    return spark.createDataFrame([(i, t, -i, 0.5, True, 1, "x", 1) for i, t in enumerate(texts, first)], DOCS)


def made_words(seed, count, letters="abcdefgh"):
    rnd = random.Random(seed)
    return ["".join(rnd.choices(letters, k=5)) for _ in range(count)]


def components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_brute_force(spark):
    base = made_words(1, 60)
    texts = [" ".join(base), " ".join(base).upper(), None, "", " \n", "one", "ONE", "one two", "x" * 100_000]
    for seed in range(60):  # copies of one text with more and more words replaced, a long list of the index
        own = list(base)
        for place in random.Random(seed).sample(range(60), seed % 9):
            own[place] = f"w{seed}x{place % 3}"
        texts.append(" ".join(own))
    texts += [" ".join(made_words(s, 40)) for s in range(5)]
    found = near_text.near_duplicates(docs(spark, texts), shingle_words=2).collect()
    sets = {}
    for i, value in enumerate(texts):
        words = (value or "").lower().split()
        sets[i] = set(itertools.pairwise(words)) if len(words) > 1 else {tuple(words)} - {()}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = components(sets, linked)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(own), root[i], root[i] == i) for i, own in sets.items()}


def test_near_vectors_equal_brute_force(spark):
    rnd = np.random.default_rng(3)
    near = rnd.normal(size=8)
    vectors = [*rnd.normal(size=(700, 8)).tolist(), *(near + rnd.normal(size=(40, 8)) * 0.05).tolist(), near.tolist(), near.tolist()]
    odd = [None, [], [0.0] * 8, [1.0] * 5, [None] + [1.0] * 7, [float("nan")] * 8]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)] + [(2000, [1.0, 2.0], "x"), (2001, [2.0, 4.0], "x")]
    found = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, id STRING")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1)).tolist()
    counts = np.bincount(np.array(linked).ravel(), minlength=len(rows))
    shorter = [found.pop(i) for i in (2000, 2001)]
    assert [(r.n_links, r.component_id) for r in shorter] == [(1, 2000)] * 2
    assert sum(r.n_links for r in found.values()) >= 0.9 * counts.sum()
    assert all(found[i].n_links <= counts[i] for i in found)
    assert {found[i].component_id for i in range(700, 742)} == {700}
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(vectors), len(found)))


def test_nearly_equal_vectors_meet_once(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 32)
    rnd = np.random.default_rng(8)
    centers = rnd.normal(size=(3, 16))
    near = np.concatenate([c + rnd.normal(size=(n, 16)) * 0.001 for c, n in zip(centers, (1000, 300, 5), strict=True)])
    vectors = np.concatenate([near, rnd.normal(size=(700, 16)), centers[0] + rnd.normal(size=(60, 16)) * 0.1])
    given = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    found = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(given).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = np.triu(unit @ unit.T >= 0.95, 1)
    counts = links.sum(0) + links.sum(1)
    assert all(found[i].n_links <= counts[i] for i in found)
    assert sum(r.n_links for r in found.values()) >= 0.99 * counts.sum()
    assert {found[i].component_id for i in range(1000)} == {0} and {found[i].component_id for i in range(1000, 1300)} == {1000}

    # a cell of 1000 vectors in 32 blocks: each vector goes once to each of them, not once for each of its 15 lists
    pivots = unit[1400:1600]
    cells = near_vectors._cells_of(near_vectors._nearest(unit[:1000], pivots))
    one = np.flatnonzero(cells == cells[0])
    nearest = near_vectors._nearest(unit[one], pivots)
    lists = near_vectors._lists_of(nearest[:1])[0]
    cut = near_vectors._cut(lists, np.full(15, len(one)), cells[one[:1]], nearest[:1], np.array([len(one)]))
    _, total, _, skips = near_vectors._blocks_of(one, nearest, near_vectors._lists_of(nearest), cut)
    assert ((total - skips).sum(1) == -(-len(one) // 32) + 15).all()


def test_benchmark_hits_equal_brute_force(spark):
    words = made_words(5, 400, "abc")
    items = [(1, " ".join(words[:25])), (2, "short Item, here"), (3, None), (4, ""), (5, "solo"), (6, "short item here")]
    texts = [" ".join(words[5:40]), "A short-item HERE; and solo", None, "", " ".join(words[100:109]), " ".join(words[3:12]),
             "solo " * 300, " ".join(words[:10] + ["x"] + words[10:20])]
    benchmark = spark.createDataFrame([(*x, "x") for x in items], "item_id BIGINT, text STRING, passage STRING")
    found = {r.doc_id: r for r in contamination.benchmark_hits(docs(spark, texts), benchmark).collect()}
    split = lambda value: "".join(c if c.isalnum() else " " for c in (value or "").lower()).split()
    for i, value in enumerate(texts):
        own, hit, named = split(value), set(), set()
        for item, passage in items:
            whole = split(passage)
            for k in range(max(len(whole) - 9, 1) if whole else 0):
                window = whole[k:k + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        named.add(str(item))
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(own), len(hit), sorted(named))


def test_tokens_equal_the_library_and_decode(spark):
    from tokenizers import Tokenizer

    path = tokenizer_path()
    library = Tokenizer.from_file(path)
    texts = ["Hello, WORLD's été!!", None, "", "<|endoftext|> after", "a" * 5000, "ΣΑΣ 12½ 中文", "x\x1cy"]
    encoded = bpe.encode(docs(spark, texts), path)
    rows = {r.doc_id: r for r in bpe.decode(encoded, path).collect()}
    for i, value in enumerate(texts):
        ids = library.encode(value or "", add_special_tokens=False).ids
        assert (rows[i].ids, rows[i].decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    plain = {r.doc_id: r.decoded for r in bpe.decode(encoded, path, plain=True).collect()}
    assert plain[0] == "hello , world 's été !! "


def test_windowed_merging_equals_whole_merging():
    rnd = random.Random(7)
    for _ in range(300):
        symbols, merges = [0, 1, 2], {}
        for made in range(3, rnd.randint(4, 16)):
            merges.setdefault((rnd.choice(symbols), rnd.choice(symbols)), made)
            symbols.append(made)
        own = bpe.Merges((a, b, made) for (a, b), made in merges.items())
        stream = [rnd.randrange(3) for _ in range(3 * own.lookahead + 200)]
        assert list(own.stable_tokens(stream)) == own.merged(stream)


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def accuracy(scored, truth, correct):
    return scored.join(truth, "doc_id").agg(F.avg(correct.cast("double"))).first()[0]


def test_learnt_operators_on_held_out_documents(spark, corpus):
    documents, labels = corpus
    held = language.held_out("doc_id", 4, 2)
    odd = docs(spark, [None, "", "12 !?", "—", "word"])

    model = language.language_model(documents.filter(~held))
    named = language.predict_language(documents.filter(held), model)
    assert accuracy(named, documents.select("doc_id", "lang"), F.col("language") == F.col("lang")) > 0.99
    assert [r.language == "und" for r in language.predict_language(odd, model).orderBy("doc_id").collect()] == [True] * 4 + [False]

    good = quality.quality_model(documents, labels.filter(~held))
    scored = quality.score_quality(documents.filter(held), good)
    assert accuracy(scored, labels, (F.col("score") >= 0.7) == (F.col("quality") == 1)) > 0.98
    # letters exchanged one for another: good punctuation, but gibberish
    plain, other = "abcdefghijklmnopqrstuvwxyz", "nopqrstuvwxyzabcdefghijklm"
    garbled = documents.filter(held & (F.length("text") > 400)).withColumn(
        "text", F.translate("text", plain + plain.upper(), other + other.upper()))
    assert quality.score_quality(garbled, good).agg(F.avg("score")).first()[0] < 0.2
    whole = quality.score_quality(odd, good, whole_rows=True)
    assert whole.select("row.*").columns == odd.columns and whole.filter("score BETWEEN 0 AND 1").count() == 5

    index = toxicity.toxicity_index(documents, labels.filter(~held))
    toxic = toxicity.score_toxicity(documents.filter(held), index)
    assert accuracy(toxic, labels, (F.col("score") >= 0.3) == (F.col("toxic") == 1)) > 0.97
    assert accuracy(toxic, labels.filter("toxic = 1"), F.col("score") >= 0.3) >= 0.9
    assert toxicity.score_toxicity(odd, index).filter("size(evidence) = 0").count() == 5


def test_block_bounds_never_lose_a_neighbour():
    rnd = np.random.default_rng(2)
    examples = np.abs(rnd.normal(size=(500, 30)) * (rnd.random((500, 30)) < 0.1)).astype(np.float32) + 1e-9
    examples /= np.linalg.norm(examples, axis=1)[:, None]
    greatest = np.stack([examples[i:i + toxicity.BLOCK].max(0) for i in range(0, 500, toxicity.BLOCK)])
    index = toxicity.Index(np.arange(30), np.ones(30), examples, greatest, np.arange(500), np.ones(500), np.ones(500), 0.0)
    _, cosines = toxicity.nearest(examples[:50], index)
    assert np.allclose(cosines, -np.sort(-(examples[:50] @ examples.T), 1)[:, :toxicity.NEIGHBOURS], atol=1e-4)


def test_word_index_finds_what_a_full_comparison_finds(spark):
    rnd = random.Random(4)
    common, rare = made_words(1, 30, "abc"), made_words(2, 3000, "defghijkl")
    texts = [" ".join(rnd.choices(common, k=40) + rnd.choices(rare, k=20)) for _ in range(150)]
    texts += [" ".join(texts[i].split()[:50] + rnd.choices(rare, k=5)) for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(texts))], "doc_id BIGINT, toxic INT")
    index = toxicity.toxicity_index(docs(spark, texts), labels).all_words
    dense = np.zeros((len(index.ids), len(index.words)))
    for k in range(len(dense)):
        own = slice(index.starts[k], index.starts[k + 1])
        dense[k, index.places[own]] = index.weights[own]
    for k in range(len(dense)):
        words = np.flatnonzero(dense[k])
        near, cosines = toxicity.nearest_by_words(index.words[words], np.ones(len(words), np.int64), index)
        weights = index.idf[words] / np.linalg.norm(index.idf[words])
        every = np.sort(dense[:, words] @ weights)[::-1]
        assert np.allclose(cosines, every[every >= toxicity.LEAST_COSINE][:toxicity.NEIGHBOURS], atol=1e-4)
        assert len(near) == len(set(near.tolist())) > 0 and not index.query.any()


def test_copies_of_toxic_texts_without_common_toxic_words_are_found(spark):
    # Made-up words stand for insults; no two toxic texts share any.
    texts = [" ".join(made_words(i, 40, "abcdefghijklm")) for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(60)], "doc_id BIGINT, toxic INT")
    index = toxicity.toxicity_index(docs(spark, texts), labels)
    copies = docs(spark, [texts[3] + " more", texts[40], "unknown"], first=100)
    found = toxicity.score_toxicity(copies, index).orderBy("doc_id").collect()
    assert [r.evidence[0].example if r.evidence else None for r in found] == [3, 40, None]
    assert found[0].score > 0.8 and found[1].score < 0.1 and abs(found[2].score - 1 / 3) < 1e-9


def test_models_without_labelled_rows(spark):
    none = spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT, lang STRING, text STRING")
    some = docs(spark, ["a b", None])
    assert quality.score_quality(some, quality.quality_model(some, none)).filter("score = 0.5").count() == 2
    assert toxicity.score_toxicity(some, toxicity.toxicity_index(some, none)).filter("score = 0").count() == 2
    assert language.predict_language(some, language.language_model(none)).filter("language = 'und'").count() == 2


def test_token_totals_count_each_batch_once(spark):
    totals = TokenTotals(spark, Workspace(spark, "totals").folder)
    vocabulary = tokenizer_path("byte_bpe_50k.tiktoken")
    assert totals.read().isEmpty()
    rows = lambda *x: spark.createDataFrame(x, "text STRING, source STRING, lang STRING")
    first = signed_rows(rows(("hello world", "a", "en"), (None, "a", "en"), ("hello", None, None), ("gone", "b", "en")))
    assert totals.commit("1", first, vocabulary, "v1")
    change = signed_rows(inserted=rows(("hello", "a", "en")), deleted=rows(("hello world", "a", "en"), ("gone", "b", "en")))
    assert totals.commit("2", change, vocabulary, "v1")
    assert not totals.commit("2", change, vocabulary, "v1")
    assert {tuple(r) for r in totals.read().collect()} == {("a", "en", "v1", 2, 1), (None, None, "v1", 1, 1)}


def test_preferences_share_a_prompt(spark):
    # Made-up chat turns.
    turns = [(1, side, n, role, value) for side in (True, False) for n, role, value in (
        (0, "user", "Hi"), (1, "assistant", "Hello" if side else "What?"))]
    turns += [turns[0], (2, True, 0, None, None), (2, False, 0, None, None), (3, True, 0, "user", "only one side"), (None, True, 0, "user", "x")]
    found = {r.pair_id: r for r in format_preferences(spark.createDataFrame(
        turns, "pair_id BIGINT, chosen BOOLEAN, turn BIGINT, role STRING, text STRING")).collect()}
    assert found[1].prompt == "<|user|>\nHi<|end|>\n"
    assert [tuple(s) for s in found[1].chosen] == [("<|assistant|>\n", False), ("Hello<|end|>\n", True)]
    assert [tuple(s) for s in found[1].rejected] == [("<|assistant|>\n", False), ("What?<|end|>\n", True)]
    assert (found[2].shared_turns, found[2].chosen, found[3].shared_turns, found[3].rejected) == (1, [], 0, [])
    assert set(found) == {1, 2, 3}


def test_licences_come_from_notices_and_directories(spark):
    files = [(1, "r", "LICENSE", "Released under the MIT License."), (2, "r", "src/a.c", "int x;"),
             (3, "r", "src/b.c", "// Licensed under the Apache License, Version 2.0.\nint y;"),
             (4, "r", "src/lib/LICENSE.txt", "This work is licensed under the GNU General Public License, version 3."),
             (5, "r", "src/lib/deep/c.c", ""), (6, "other", "a.c", None), (7, None, None, "no notice")]
    found = {r.file_id: (r.licence, r.found) for r in scan_licences(
        spark.createDataFrame(files, "file_id BIGINT, repository STRING, path STRING, text STRING")).collect()}
    assert found == {1: ("MIT", "notice"), 2: ("MIT", "directory"), 3: ("Apache-2.0", "notice"), 4: ("GPL-3.0", "notice"),
                     5: ("GPL-3.0", "directory"), 6: (None, "none"), 7: (None, "none")}


def test_licence_headers_are_told_apart(spark):
    gnu = ("// This {} is free software; you can redistribute it and/or\n// modify it under the terms of the GNU {}\n"
           "// License as published by the Free Software Foundation; either\n// version {} of the License, or (at your option)"
           "\n// any later version.\nint x;")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions\nare met:\n\n1. Redistributions of source code must retain the above copyright notice.\n")
    texts = {
        "GPL-2.0": [gnu.format("program", "General Public", 2), "Licensed under the GPLv2.",
                    "This work is licensed under the GNU General Public License, version 2.",
                    "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nUse the GNU Lesser General Public License instead.",
                    "/* SPDX-License-Identifier: GPL-2.0-or-later */"],
        "GPL-3.0": [gnu.format("program", "General Public", 3)],
        "LGPL-2.1": [gnu.format("library", "Lesser General Public", 2.1)],
        "AGPL-3.0": [gnu.format("program", "Affero General Public", 3)],
        "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
        "CC-BY-SA-3.0": ["Licensed under CC BY-SA 3.0."],
        "MPL-2.0": ["/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the "
                    "MPL was not distributed with this\n * file, You can obtain one at http://mozilla.org/MPL/2.0/. */\nint x;"],
        "EPL-2.0": ["# This program and the accompanying materials are made\n# available under the terms of the Eclipse Public "
                    "License 2.0\n# which is available at https://www.eclipse.org/legal/epl-2.0/"],
        "ISC": ["Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
                "granted, provided that the above\ncopyright notice and this permission notice appear in all copies."],
        "BSD-2-Clause": [bsd],
        "BSD-3-Clause": [bsd + "3. Neither the name of the copyright holder nor the names of its\ncontributors may be used to "
                         "endorse or promote products derived from\nthis software without specific prior written permission."],
        "MIT OR Apache-2.0": ["// SPDX-License-Identifier: MIT OR Apache-2.0"],
    }
    rows = [(f"{name} {i}", "r", f"{name}{i}.c", own) for name, given in texts.items() for i, own in enumerate(given)]
    found = scan_licences(spark.createDataFrame(rows, "file_id STRING, repository STRING, path STRING, text STRING")).collect()
    assert {r.file_id: r.licence for r in found} == {row[0]: row[0].rsplit(" ", 1)[0] for row in rows}


def test_operators_take_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    vectors = spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    benchmark = spark.createDataFrame([], "item_id BIGINT, text STRING")
    assert near_text.near_duplicates(empty).isEmpty()
    assert near_vectors.near_duplicate_vectors(vectors).isEmpty()
    assert contamination.benchmark_hits(empty, benchmark).isEmpty()
    assert contamination.benchmark_hits(docs(spark, ["a b"]), benchmark).first().n_hit == 0
    assert bpe.encode(empty, tokenizer_path()).isEmpty()


def test_pipeline_stages_keep_columns_and_clean_documents(spark, odd):
    given = spark.read.parquet(f"{odd}/documents.parquet").withColumn("score", F.lit("x"))
    kept = given.unionByName(given.limit(20))
    work = Workspace(spark, "stages")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), work.written(stage(spark, kept, odd), name)
        assert kept.columns == given.columns and 0.5 * before < kept.count() <= before
    assert kept.count() == kept.select("doc_id").distinct().count()
    assert corpus_pipeline.STAGES[-1][1](spark, kept, odd).filter("n_tokens > 0").count() == kept.count()


def test_near_duplicate_stage_keeps_different_texts_without_own_ids(spark, odd):
    first, second, third, fourth = (" ".join(made_words(i, 30)) for i in range(4))
    rows = [(1, first), (1, second), (1, second), (None, third), (None, fourth), (None, first), (2, fourth)]
    given = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").withColumn("number", F.lit("x"))
    kept = corpus_pipeline.drop_near_duplicates(spark, given, odd)
    assert kept.columns == given.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, first), (1, second), (None, third), (2, fourth)}
    assert kept.count() == 4


def test_every_language_is_learnt(spark):
    rows = [(i, f"l{i % 205}", f"text {i}") for i in range(410)]
    model = language.language_model(spark.createDataFrame(rows, "doc_id BIGINT, lang STRING, text STRING"))
    assert len(model.languages) == 205


def test_language_stage_without_named_languages(spark, odd):
    given = docs(spark, ["clean text", "été", None, "", "12 !?", "—"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, given, odd)
    assert kept.columns == given.columns and {r.doc_id for r in kept.collect()} == {0, 1}
