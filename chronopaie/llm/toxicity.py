"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Terms are the words of a text and their beginnings of ``STEMS`` bytes, so that
inflected forms meet. The vocabulary keeps the terms that are much more common
in toxic examples than in others; ordinary vocabulary would make texts of one
topic near each other, whatever their tone. Labelled examples that have
such terms form an inverted index in blocks, which holds for each term the
greatest weight in a block. The sum of these bounds how near any example of
the block can be, so blocks are visited from the highest bound down, and left
out once ``NEIGHBOURS`` nearer examples are known; results are exact.

Neighbours vote with their cosine. Examples stand for as many labelled texts
as their label was sampled from, so a score is the share of toxic texts in the
neighbourhood.

Texts without such terms are searched for in a second index of the same kind,
which holds all labelled examples over all their words. As ordinary words make most texts a
little alike, only near examples count there, the nearest by far the most, and
the share of toxic texts among the labelled texts without such terms counts as
one more, faint neighbour. Examples that have such terms are evidence but don't
vote, since the text lacks just the words that may make them toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopaie.executors import shared_value, ship
from chronopaie.llm import members, text, training
from chronopaie.llm.storage import Workspace
from chronopaie.llm.training import labelled_texts

STEMS = (5, 7, 9)
NEIGHBOURS = 15
BLOCK = 64
#: Neighbours vote with this power of their cosine.
NEARNESS = 3
MOST_TERMS = 4096
LETTERS = text.byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


#: Over all words, examples below this cosine only share ordinary vocabulary.
LEAST_COSINE = 0.3
#: Over all words, neighbours vote with this power of their cosine, and the share among all with ``FAINT``.
SHARPNESS, FAINT = 8, 0.1
COMMON = 20
#: Examples in a block there; with more, the greatest weights of many rare words would add up to bounds that rule out little.
FEW = 8


class WordIndex(NamedTuple):
    """All examples as unit vectors over all their words, in blocks of ``FEW``.

    Word ``i`` of ``words`` (sorted) stands in the ``blocks`` from ``lists[i]`` on, with at most the weight ``greatest``
    there; ``common`` bounds the length of a block's examples in common words, those in one of ``COMMON`` examples.
    The words of example ``k`` are the ``places`` from ``starts[k]`` on, with their ``weights``. ``query`` has room for
    the weights of the text that is compared, and is zero otherwise.
    """

    words: np.ndarray
    idf: np.ndarray
    is_common: np.ndarray
    lists: np.ndarray
    blocks: np.ndarray
    greatest: np.ndarray
    common: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    counts_for: np.ndarray
    query: np.ndarray


class Index(NamedTuple):
    """Examples in blocks of unit vectors over ``terms`` (sorted), and each block's greatest weights."""

    terms: np.ndarray
    idf: np.ndarray
    vectors: np.ndarray
    greatest: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    weights: np.ndarray
    without: float
    all_words: WordIndex | None = None


def _terms(run: text.Run) -> tuple[np.ndarray, np.ndarray]:
    """All terms of a run with the row of each."""
    found = text.words(run, LETTERS)
    row = np.repeat(np.arange(len(run.bounds) - 1), np.diff(found.bounds))
    terms, rows = [found.hashes], [row]
    for size in STEMS:
        longer = found.ends - found.starts > size
        starts = found.starts[longer]
        terms.append(text.spans(run, starts, starts + size) + np.uint64(size))
        rows.append(row[longer])
    return np.concatenate(terms), np.concatenate(rows)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of each text, and its smallest shingle of five words, which near copies mostly share."""
    for batch in batches:
        for run in text.runs(batch.column(1)):
            terms, rows = _terms(run)
            order = np.lexsort((terms, rows))
            terms, rows = terms[order], rows[order]
            new = np.append(True, (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1]))[:len(terms)]
            terms, rows = terms[new], rows[new]
            found = text.words(run, LETTERS)
            copies = [int(own[0].view(np.int64)) if len(own) else None for own in (
                text.shingles(found.hashes[a:b], 5) for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True))]
            ends = np.searchsorted(rows, np.arange(run.last - run.first + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(run.first, run.last - run.first), pa.array(copies, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(terms.view(np.int64)))],
                names=["label", "copy", "terms"])


class _Vocabulary:
    """Finds the terms of a sorted vocabulary in runs of texts."""

    def __init__(self, terms: np.ndarray):
        self.terms = terms
        self.bitmap = np.zeros(members.BITS // 64, np.uint64)
        low = terms & np.uint64(members.BITS - 1)
        np.bitwise_or.at(self.bitmap, (low >> np.uint64(6)).astype(np.int64), np.uint64(1) << (low & np.uint64(63)))

    def counts(self, run: text.Run) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the run that have any of the terms, and how often they have each."""
        terms, rows = _terms(run)
        maybe = members.may_hold(self.bitmap, terms)
        terms, rows = terms[maybe], rows[maybe]
        known = np.isin(terms, self.terms)
        some, own = np.unique(rows[known], return_inverse=True)
        counts = np.zeros((len(some), len(self.terms)), np.float32)
        np.add.at(counts, (own, np.searchsorted(self.terms, terms[known])), 1)
        return some, counts


def _counted(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    vocabulary = _Vocabulary(terms)
    for batch in batches:
        for run in text.runs(batch.column(2)):
            some, own = vocabulary.counts(run)
            counts = np.zeros((run.last - run.first, len(terms)), np.float32)
            counts[some] = own
            row, place = np.nonzero(counts)
            ends = pa.array(np.searchsorted(row, np.arange(len(counts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(run.first, len(counts)) for c in batch.columns[:2]),
                 pa.ListArray.from_arrays(ends, pa.array(place.astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(counts[row, place]))], names=["id", "label", "places", "times"])


def _unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * idf
    return weights / np.maximum(np.sqrt((weights * weights).sum(1, keepdims=True)), 1e-12)


def _word_counts(run: text.Run) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct words of each row and how often it has them."""
    found = text.words(run, LETTERS)
    for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True):
        yield np.unique(found.hashes[a:b], return_counts=True)


def _worded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in text.runs(batch.column(2)):
            words, times = zip(*_word_counts(run), strict=True)
            ends = pa.array(np.cumsum([0, *map(len, words)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(run.first, run.last - run.first) for c in batch.columns[:2]),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(words).view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(times).astype(np.int32)))],
                names=["id", "label", "words", "times"])


def _word_index(sample: DataFrame, shares: dict, silent: np.ndarray) -> WordIndex:
    """Index the whole sample, whose size is bounded, over all its words; examples with ids in ``silent`` don't vote."""
    rows = sample.mapInArrow(_worded, "id BIGINT, label INT, words ARRAY<BIGINT>, times ARRAY<INT>"
                             ).orderBy("id").toArrow().combine_chunks()
    lists = rows["words"].combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    example = np.repeat(np.arange(len(rows)), sizes)
    words, place = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
    having = np.bincount(place, minlength=len(words))
    idf = np.log((len(rows) + 1) / (having + 1))
    weights = (1 + np.log(rows["times"].combine_chunks().flatten().to_numpy())) * idf[place]
    weights /= np.maximum(np.sqrt(np.bincount(example, weights * weights, len(rows))), 1e-12)[example]
    # examples that share their weightiest common word, mostly of one language, stand together
    is_common = having * COMMON >= len(rows)
    heaviest = np.lexsort((weights * is_common[place], example))
    filled = sizes > 0
    lead = np.full(len(rows), -1)
    lead[filled] = place[heaviest][np.cumsum(sizes)[filled] - 1]
    order = np.argsort(lead, kind="stable")
    rank = np.argsort(order)
    moved = np.argsort(rank[example], kind="stable")
    example, place, weights = rank[example][moved], place[moved], weights[moved]

    block = example // FEW
    common = np.zeros(-(-len(rows) // FEW))
    np.maximum.at(common, np.arange(len(rows)) // FEW,
                  np.sqrt(np.bincount(example, weights * weights * is_common[place], len(rows))))
    pairs, own = np.unique(place * len(common) + block, return_inverse=True)
    greatest = np.zeros(len(pairs))
    np.maximum.at(greatest, own, weights)
    ids, labels = rows["id"].to_numpy()[order], rows["label"].to_numpy()[order]
    return WordIndex(words, idf, is_common, np.searchsorted(pairs, np.arange(len(words) + 1) * len(common)), pairs % max(len(common), 1),
                     greatest, common, np.searchsorted(example, np.arange(len(rows) + 1)), place, weights, ids, labels,
                     np.where(np.isin(ids, silent), 0, [1 / shares[x] for x in labels.tolist()]), np.zeros(len(words)))


def nearest_by_words(words: np.ndarray, times: np.ndarray, index: WordIndex) -> tuple[np.ndarray, np.ndarray]:
    """At most ``NEIGHBOURS`` nearest examples of a text given by its words, from ``LEAST_COSINE`` on, and their cosines.

    The greatest weights of the text's words in a block bound how near its examples can be. Common words, which
    stand in every block, add no more than the product of both texts' lengths in them. Blocks are visited from the
    highest bound down, until enough nearer examples are known; results are exact.
    """
    none = np.zeros(0, np.int64), np.zeros(0)
    place = np.minimum(np.searchsorted(index.words, words), len(index.words) - 1)
    known = index.words[place] == words
    # words that no example has make the text less like any
    weights = (1 + np.log(times)) * np.where(known, index.idf[place], np.log(len(index.ids) + 1))
    place, norm = place[known], np.sqrt((weights * weights).sum())
    if not len(place) or not norm:
        return none
    weights = weights[known] / norm
    common = index.is_common[place]
    bounds = np.sqrt((weights[common] ** 2).sum()) * index.common + 1e-4
    begin, end = index.lists[place[~common]], index.lists[place[~common] + 1]
    entries = np.arange((end - begin).sum()) + np.repeat(begin - (np.cumsum(end - begin) - (end - begin)), end - begin)
    bounds += np.bincount(index.blocks[entries], index.greatest[entries] * np.repeat(weights[~common], end - begin), len(bounds))
    near, cosines = none
    index.query[place] = weights
    for block in np.argsort(-bounds, kind="stable").tolist():
        if bounds[block] < LEAST_COSINE or (len(near) == NEIGHBOURS and bounds[block] < cosines[-1]):
            break
        starts = index.starts[block * FEW:(block + 1) * FEW + 1]
        theirs = slice(starts[0], starts[-1])
        shared = np.append(0, np.cumsum(index.query[index.places[theirs]] * index.weights[theirs]))
        sums = np.diff(shared[starts - starts[0]])
        found = np.round(sums, 5)
        some = np.flatnonzero(found >= LEAST_COSINE)
        near, cosines = np.append(near, block * FEW + some), np.append(cosines, found[some])
        best = np.lexsort((index.ids[near], -cosines))[:NEIGHBOURS]
        near, cosines = near[best], cosines[best]
    index.query[place] = 0
    return near, cosines


def toxicity_index(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", *, texts_each: int = 5000) -> Index | None:
    """Index about ``texts_each`` labelled texts of each label (0 and 1); None if no document has a label.

    The vocabulary holds at most ``MOST_TERMS`` terms, each in one of a hundred
    toxic examples (and in five at the least), at five times the rate of
    other examples. Near copies count once there, or else every word of a
    much-copied toxic text would look toxic.
    """
    ship(text, members, training, __name__)
    sample, shares = labelled_texts(documents, labels, id_column, text_column, label_column, texts_each)
    sample = Workspace(documents.sparkSession, "toxicity").written(sample.withColumn("id", F.col("id").cast("bigint")), "examples")
    listed = sample.select("label", "text").mapInArrow(_listed, "label INT, copy BIGINT, terms ARRAY<BIGINT>"
                                                       ).dropDuplicates(["label", "copy"])
    total = {row["label"]: row["texts"] for row in listed.groupBy("label").agg(F.count("*").alias("texts")).collect()}
    if not total:
        return None
    toxic, other = max(total.get(1, 0), 1), max(total.get(0, 0), 1)
    rate = (F.col("toxic") / toxic) / ((F.col("other") + 0.5) / other)
    chosen = (
        listed.select("label", F.explode("terms").alias("term")).groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
        .filter((F.col("toxic") >= max(5, toxic / 100)) & (rate >= 5))
        .orderBy(F.desc("toxic"), "term").limit(MOST_TERMS).toArrow()
    )
    terms = chosen["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    terms = terms[order]
    idf = np.log((toxic + other + 1) / ((chosen["toxic"].to_numpy() + chosen["other"].to_numpy())[order] + 1))

    rows = sample.mapInArrow(lambda batches: _counted(batches, terms),
                             "id BIGINT, label INT, places ARRAY<INT>, times ARRAY<FLOAT>").orderBy("id").toArrow().to_pylist()
    counts = np.zeros((len(rows), len(terms)), np.float32)
    for i, row in enumerate(rows):
        counts[i, row["places"]] = row["times"]
    labels = np.array([row["label"] for row in rows])
    weights = np.array([1 / shares[x] for x in labels.tolist()])
    some = counts.any(1)
    without = float((weights * labels)[~some].sum() / max(weights[~some].sum(), 1))
    vectors = _unit(counts[some], idf)
    # examples that share their weightiest term stand together, which keeps the blocks' bounds low
    together = np.lexsort((np.flatnonzero(some), vectors.argmax(1))) if len(vectors) and len(terms) else np.arange(0)
    vectors = vectors[together].astype(np.float32)
    greatest = np.stack([vectors[i:i + BLOCK].max(0) for i in range(0, len(vectors), BLOCK)]) if len(vectors) else vectors
    ids = np.array([row["id"] for row in rows], np.int64)
    pick = np.flatnonzero(some)[together]
    return Index(terms, idf, vectors, greatest, ids[pick], labels[pick], weights[pick], without,
                 _word_index(sample, shares, ids[some]))


def nearest(queries: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """The ``NEIGHBOURS`` nearest examples of unit vectors, as rows of the index and cosines.

    Among equally near examples the first of the index win. Missing ones are -1.
    """
    best = np.full((len(queries), NEIGHBOURS), -1)
    cosines = np.zeros((len(queries), NEIGHBOURS), np.float32)
    bounds = queries @ index.greatest.T + 1e-5
    visits = np.argsort(-bounds, 1, kind="stable")
    for turn in range(visits.shape[1]):
        blocks = visits[:, turn]
        open_rows = np.flatnonzero((np.take_along_axis(bounds, blocks[:, None], 1)[:, 0] >= cosines[:, -1])
                                   & (np.take_along_axis(bounds, blocks[:, None], 1)[:, 0] > 2e-5))
        if not len(open_rows):
            break
        for block in np.unique(blocks[open_rows]):
            rows = open_rows[blocks[open_rows] == block]
            first = block * BLOCK
            found = np.round(queries[rows] @ index.vectors[first:first + BLOCK].T, 5)
            places = np.where(found > 0, first + np.arange(found.shape[1]), -1)
            every, where = np.concatenate([cosines[rows], found], 1), np.concatenate([best[rows], places], 1)
            order = np.lexsort((np.where(where < 0, len(index.ids), where), -every))[:, :NEIGHBOURS]
            cosines[rows], best[rows] = np.take_along_axis(every, order, 1), np.take_along_axis(where, order, 1)
    return best, cosines


def _evidence(near: np.ndarray, cosines: np.ndarray, index: Index | WordIndex) -> list[dict]:
    return [{"example": int(index.ids[k]), "cosine": float(c), "toxic": int(index.toxic[k])}
            for k, c in zip(near, cosines, strict=True) if k >= 0]


def _score_by_words(run: text.Run, others: np.ndarray, index: Index, scores: np.ndarray, evidence: list) -> None:
    """Set score and evidence of a run's rows, but for ``others``, by the examples nearest over all words."""
    examples = index.all_words
    if examples is None or not len(examples.words):
        return
    skipped = np.isin(np.arange(len(run.bounds) - 1), others)
    for i, (words, times) in enumerate(_word_counts(run)):
        if skipped[i] or not len(words):
            continue
        near, cosines = nearest_by_words(words, times, examples)
        votes = cosines**SHARPNESS * examples.counts_for[near]
        scores[run.first + i] = ((votes * examples.toxic[near]).sum() + FAINT * index.without) / (votes.sum() + FAINT)
        evidence[run.first + i] = _evidence(near, cosines, examples)


def _scored(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    vocabulary = _Vocabulary(index.terms)
    for batch in batches:
        scores = np.full(len(batch), index.without)
        evidence = [[]] * len(batch)
        for run in text.runs(batch.column(1)):
            some, counts = vocabulary.counts(run)
            _score_by_words(run, some, index, scores, evidence)
            if not len(some) or not len(index.ids):
                continue
            best, cosines = nearest(_unit(counts, index.idf).astype(np.float32), index)
            votes = np.where(best >= 0, cosines**NEARNESS * index.weights[best], 0)
            scores[run.first + some] = (votes * index.toxic[best]).sum(1) / np.maximum(votes.sum(1), 1e-12)
            for i, near, near_cosines in zip(some, best, cosines, strict=True):
                evidence[run.first + i] = _evidence(near, near_cosines, index)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(scores), pa.array(evidence, pa.list_(pa.struct(
                [("example", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())])))],
            names=["id", "score", "evidence"])


def score_toxicity(documents: DataFrame, index: Index | None, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """How likely each whole text is toxic (``score``), with the nearest examples as ``evidence``.

    Returns a row per input row. Null and empty texts, and texts that are near
    no example, have no evidence and the score of texts without any term of
    the vocabulary; with no index every score is 0.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind, result = rows.schema["id"].dataType.simpleString(), "ARRAY<STRUCT<example: BIGINT, cosine: DOUBLE, toxic: INT>>"
    if index is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0.0).alias("score"),
                           F.array().cast(result.lower()).alias("evidence"))
    ship(text, members, training, __name__)
    shared = shared_value(documents.sparkSession, index)
    return rows.mapInArrow(lambda batches: _scored(batches, shared()), f"id {kind}, score DOUBLE, evidence {result}"
                           ).withColumnRenamed("id", id_column)
