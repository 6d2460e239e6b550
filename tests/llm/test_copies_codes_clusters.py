"""Exact copies, vector codes and clusters against brute force, odd rows included."""

import hashlib
import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronopaie.llm import centroids, queries, vector_codes
from chronopaie.llm.exact_copies import exact_copies

# Columns named like those that operators add or use inside.
DOCS = "doc_id BIGINT, text STRING, first STRING, size STRING, kept STRING"
VECTORS = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT, id STRING, code STRING"


def lowered(value):
    return "".join(c.lower() if c.isascii() else c for c in value or "")


@pytest.mark.parametrize("table_bytes", [64 << 20, 500])
def test_exact_copies_equal_brute_force(spark, table_bytes):
    texts = ["Same text", "same TEXT", None, "", "É", "é", "x" * 200_000, "X" * 200_000, "same text ", *["common"] * 400,
             *(f"text {i % 90}" for i in range(200))]
    rows = [(i * 7 % 1000, t) for i, t in enumerate(texts)] + [(None, "common"), (None, "alone"), (3, "twice"), (3, "twice")]
    given = spark.createDataFrame([(*row, "a", "b", "c") for row in rows], DOCS).repartition(7)
    found = exact_copies(given, table_bytes=table_bytes).collect()
    groups = defaultdict(list)
    for i, value in rows:
        groups[hashlib.sha256(lowered(value).encode()).digest()].append(i)
    expected = sorted((str(i), str(max((x for x in ids if x is not None), default=None)), len(ids), digest)
                      for digest, ids in groups.items() for i in ids)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, bytes(r.digest)) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def made_vectors(count, dimensions=64):
    """Clumps of vectors on a coarse grid, so that distances tie, with copies and unusable vectors."""
    rnd = np.random.default_rng(5)
    clumps = rnd.normal(size=(6, dimensions))
    values = np.round((clumps[rnd.integers(0, 6, count)] + rnd.normal(size=(count, dimensions)) * 0.2) * 8) / 8
    values[count // 2:] = values[0]
    odd = [None, [], [0.5] * 3, [None] + [1.0] * (dimensions - 1), [float("nan")] * dimensions, [float("inf")] * dimensions,
           [1e300] * dimensions]
    rows = [(i * 3 + 1, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(values)]
    return rows, [(10_000_000 + i, v, 1) for i, v in enumerate(odd)]


def whole(rows, scale):
    return {i: [math.floor(x * scale) for x in v] for i, v, _ in rows}


def nearest(part, entries):
    return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(entries))


def means(given, members):
    return [[sum(column) // len(own) for column in zip(*own, strict=True)] if (own := members.get(k)) else entry
            for k, entry in enumerate(given)]


def test_codes_equal_brute_force(spark, tmp_path):
    rows, odd = made_vectors(400)
    spark.createDataFrame([(*r, "a", "b") for r in rows + odd], VECTORS).repartition(5).write.parquet(
        f"{tmp_path}/embeddings.parquet")
    vectors = whole(rows, 256)
    ids = sorted(vectors)
    codes, errors, books = defaultdict(str), defaultdict(int), []
    for k in range(16):
        parts = {i: vectors[i][4 * k:4 * k + 4] for i in ids}
        entries = [parts[i] for i in ids[:64]]
        for _ in range(2):
            members = defaultdict(list)
            for part in parts.values():
                members[nearest(part, entries)[1]].append(part)
            entries = means(entries, members)
        for i, part in parts.items():
            distance, entry = nearest(part, entries)
            codes[i] += f"{entry:02x}"
            errors[i] += distance
        books.append(entries)
    by_label = defaultdict(int)
    for i, _, label in rows:
        by_label[label] += errors[i]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = queries.embedding_codes(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted((i, codes[i], errors[i], by_label[label], digest) for i, _, label in rows)


def test_clusters_equal_brute_force(spark, tmp_path):
    rows, odd = made_vectors(900)
    spark.createDataFrame([(*r, "a", "b") for r in rows + odd], VECTORS).repartition(5).write.parquet(
        f"{tmp_path}/embeddings.parquet")
    vectors = whole(rows, 64)
    drawn = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centers = [vectors[i] for i in drawn]
    for _ in range(3):
        members = defaultdict(list)
        for vector in vectors.values():
            members[nearest(vector, centers)[1]].append(vector)
        centers = means(centers, members)
    placed = {i: nearest(v, centers) for i, v in vectors.items()}
    tight = defaultdict(int)
    for distance, cluster in placed.values():
        tight[cluster] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    found = queries.embedding_clusters(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted(
        (i, c, d, tight[c], sum(tight.values()), digests[c]) for i, (d, c) in placed.items())


def test_the_curve_visits_neighbouring_cells_in_turn():
    for axes, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        keys = [row.tobytes() for row in centroids.hilbert_keys(cells, bits)]
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert len(set(keys)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_boxes_rule_out_far_centroids_only():
    rnd = np.random.default_rng(1)
    centers = rnd.integers(-50, 50, (40, 3))
    fewer = 0
    for _ in range(200):
        block = rnd.integers(-50, 50, 3) + rnd.integers(-5, 6, (30, 3))
        able = centroids.candidates(block.min(0), block.max(0), centers)
        best = ((block[:, None] - centers) ** 2).sum(2).argmin(1)
        assert set(best) <= set(able)
        fewer += len(able) < 20
    assert fewer > 150


def test_copies_codes_and_clusters_of_empty_tables(spark):
    assert exact_copies(spark.createDataFrame([], DOCS)).isEmpty()
    for vectors in (spark.createDataFrame([], VECTORS), spark.createDataFrame([(1, None, 1, "a", "b")], VECTORS)):
        books = vector_codes.train_codebooks(vectors)
        assert books is None and vector_codes.compress(vectors, books, whole_rows=True).isEmpty()
        assigned, centers = centroids.cluster_vectors(vectors)
        assert assigned.isEmpty() and not len(centers)


def test_vectors_without_ids_are_coded_and_clustered(spark):
    vectors = spark.createDataFrame([(None, [0.5] * 64), (1, [0.25] * 64), (1, [0.25] * 64)], "vec_id BIGINT, embedding ARRAY<FLOAT>")
    coded = vector_codes.compress(vectors, vector_codes.train_codebooks(vectors))
    assert coded.count() == 3 and coded.filter(F.col("vec_id").isNull()).count() == 1
    assigned, centers = centroids.cluster_vectors(vectors)
    assert assigned.count() == 3 and len(centers) == 2
