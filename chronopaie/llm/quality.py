"""Text quality by attention-based multiple-instance learning.

A text is a bag of passages of ``PASSAGE`` words, and only the text has a
label. Every passage is described by its make-up (letters, capitals, signs,
repetition, word lengths) and by its triples of letters (how many of them
labelled texts use, and which label these have) and encoded by a small hidden layer; gated attention
learns from the texts' labels how much each passage says, and the weighted
mean of the encodings gives the score. A long text that turns to junk half way
is thus judged by that half, not by an average over all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronopaie.executors import ship
from chronopaie.llm import text, training, whole_vectors
from chronopaie.llm.storage import Workspace, given_rows, with_results
from chronopaie.llm.training import Adam, labelled_texts

PASSAGE = 64
HIDDEN = 16
_CLASSES = np.stack([
    text.byte_class((0x41, 0x5A)),
    text.byte_class((0x61, 0x7A)),
    text.byte_class((0x30, 0x39)),
    text.byte_class((0x2C, 0x2C), (0x2E, 0x2E)),
    text.byte_class((0x21, 0x21), (0x3F, 0x3F)),
    text.byte_class((0x23, 0x26), (0x2A, 0x2A), (0x40, 0x40)),
    text.byte_class((0x28, 0x29), (0x2B, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x3A, 0x3E), (0x5B, 0x60), (0x7B, 0x7E)),
    text.byte_class((0x0A, 0x0A)),
    text.byte_class((0x80, 0xFF)),
])
FEATURES = len(_CLASSES) + 9
# Letters A-Z count as a-z, and whatever is no letter as a blank.
_LETTERS = np.full(256, 0x20, np.uint64)
_LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
#: Triples count by this many bits of their hash.
TRIPLE_BITS = 18
#: Fewer labelled texts than this say nothing about a triple.
LEAST_TEXTS = 5
#: A passage with this share of known triples is as good as one with all: new words and names are no junk.
ENOUGH_KNOWN = 0.55
#: One in so many good texts is also shown garbled, if it has this many bytes.
GARBLED, LEAST_GARBLED = 8, 400


def _triples(data: np.ndarray) -> np.ndarray:
    """A number for each byte with the two that follow it."""
    own = np.append(_LETTERS[data], np.full(2, 0x20, np.uint64))
    packed = (own[:-2] << np.uint64(16)) | (own[1:-1] << np.uint64(8)) | own[2:]
    return ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TRIPLE_BITS)).astype(np.int32)


def _texts_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each label and triple, how many texts have the triple; the last column counts all texts."""
    totals = np.zeros((2, (1 << TRIPLE_BITS) + 1), np.int64)
    for batch in batches:
        labels = batch.column(0).to_numpy()
        for run in text.runs(batch.column(1)):
            for i, (a, b) in enumerate(zip(run.bounds[:-1], run.bounds[1:], strict=True), run.first):
                totals[labels[i], np.append(np.unique(_triples(run.data[a:b])), -1)] += 1
    yield whole_vectors.slots(totals)


def triple_leanings(texts: np.ndarray) -> np.ndarray:
    """How much more often texts of label 1 have each triple than others, as a logarithm; NaN for triples of few texts."""
    rates = (texts[:, :-1] + 1) / (texts[:, -1:] + 2)
    return np.where(texts[:, :-1].sum(0) >= LEAST_TEXTS, np.log(rates[1] / rates[0]), np.nan).astype(np.float32)


def passage_features(run: text.Run, leanings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of the passages of each row, and where each row's passages begin and end.

    ``leanings`` are those of ``triple_leanings``. A row without words has one passage, with all features zero but the first.
    """
    found = text.words(run, text.NON_SPACE)
    counts = np.diff(found.bounds)
    passages = np.maximum(1, -(-counts // PASSAGE))
    bounds = np.concatenate([[0], np.cumsum(passages)])
    features = np.zeros((bounds[-1], FEATURES), np.float32)
    features[:, 0] = 1
    row = np.repeat(np.arange(len(counts)), passages)
    filled = counts[row] > 0
    if not filled.any():
        return features, bounds
    first = (found.bounds[:-1][row] + (np.arange(bounds[-1]) - bounds[:-1][row]) * PASSAGE)[filled]
    last = np.append(first[1:], len(found.starts))
    words = (last - first).astype(np.float32)
    begin = found.starts[first]
    size = (found.ends[last - 1] - begin).astype(np.float32)
    own = np.zeros((len(first), FEATURES), np.float32)
    for k, table in enumerate(_CLASSES):
        sums = np.add.reduceat(table[run.data], begin, dtype=np.int32)
        own[:, 1 + k] = sums / size
    at = 1 + len(_CLASSES)
    lengths = (found.ends - found.starts).astype(np.float32)
    own[:, at] = np.add.reduceat(lengths, first) / words / 10
    own[:, at + 1] = np.add.reduceat((lengths == 1).astype(np.float32), first) / words
    passage = np.repeat(np.arange(len(first)), last - first)
    repeated = np.append(found.hashes[1:] == found.hashes[:-1], False) & np.append(passage[1:] == passage[:-1], False)
    own[:, at + 2] = np.add.reduceat(repeated.astype(np.float32), first) / words
    short = (found.hashes & np.uint64(0xFFFFFFFF)) | (passage.astype(np.uint64) << np.uint64(32))
    distinct = np.unique(short) >> np.uint64(32)
    own[:, at + 3] = np.bincount(distinct.astype(np.int64), minlength=len(first)) / words
    # word pairs that the text has had before
    pairs = text.mixed(found.hashes + np.roll(found.hashes, -1) * np.uint64(3)) >> np.uint64(24)
    document = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    _, firsts = np.unique(pairs | (document << np.uint64(40)), return_index=True)
    again = np.ones(len(pairs), np.float32)
    again[firsts] = 0
    own[:, at + 4] = np.add.reduceat(again, first) / words
    own[:, at + 5] = np.log1p(words) / 5
    leaning = leanings[_triples(run.data)]
    known = ~np.isnan(leaning)
    own[:, at + 6] = np.minimum(np.add.reduceat(known, begin, dtype=np.int32) / size, ENOUGH_KNOWN)
    own[:, at + 7] = np.add.reduceat(np.where(known, leaning, 0), begin) / size
    features[filled] = own
    return features, bounds


def _attended(features: np.ndarray, starts: np.ndarray, w: dict[str, np.ndarray]) -> tuple:
    """Logits of bags that begin at ``starts``, with what the gradients need."""
    code = np.tanh(features @ w["encode"])
    content, gate = np.tanh(code @ w["content"]), 1 / (1 + np.exp(-(code @ w["gate"])))
    energy = (content * gate) @ w["attend"]
    bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(features))))
    grown = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
    attention = grown / np.add.reduceat(grown, starts)[bag]
    pooled = np.add.reduceat(attention[:, None] * code, starts)
    return pooled @ w["output"] + w["bias"], code, content, gate, attention, pooled, bag


def train(features: np.ndarray, starts: np.ndarray, labels: np.ndarray, weights: np.ndarray, *, epochs: int = 40,
          seed: int = 1) -> dict[str, np.ndarray]:
    """Fit encoder, attention and output to labelled bags (each with a weight) by gradient steps."""
    random = np.random.default_rng(seed)
    center, spread = features.mean(0), features.std(0) + 1e-3
    center[0], spread[0] = 0, 1
    features = (features - center) / spread
    draw = lambda *shape: random.normal(0, shape[0] ** -0.5, shape)
    w = {"encode": draw(FEATURES, HIDDEN), "content": draw(HIDDEN, HIDDEN), "gate": draw(HIDDEN, HIDDEN),
         "attend": draw(HIDDEN), "output": draw(HIDDEN), "bias": np.zeros(1)}
    adam = Adam(w, 0.01)
    ends = np.append(starts[1:], len(features))
    for _ in range(epochs):
        order = random.permutation(len(starts))
        for at in range(0, len(order), 256):
            bags = order[at:at + 256]
            rows = np.concatenate([np.arange(starts[i], ends[i]) for i in bags])
            sizes = ends[bags] - starts[bags]
            x, own = features[rows], np.cumsum(sizes) - sizes
            logits, code, content, gate, attention, pooled, bag = _attended(x, own, w)
            error = (1 / (1 + np.exp(-logits)) - labels[bags]) * weights[bags] / weights[bags].sum()
            to_pooled = error[:, None] * w["output"]
            to_attention = (to_pooled[bag] * code).sum(1)
            to_energy = attention * (to_attention - np.add.reduceat(attention * to_attention, own)[bag])
            to_content = to_energy[:, None] * w["attend"] * gate * (1 - content * content)
            to_gate = to_energy[:, None] * w["attend"] * content * gate * (1 - gate)
            to_code = attention[:, None] * to_pooled[bag] + to_content @ w["content"].T + to_gate @ w["gate"].T
            adam.step({
                "encode": x.T @ (to_code * (1 - code * code)) + 1e-5 * w["encode"],
                "content": code.T @ to_content, "gate": code.T @ to_gate,
                "attend": (content * gate).T @ to_energy, "output": pooled.T @ error, "bias": error.sum(keepdims=True)})
    return w | {"center": center, "spread": spread}


def scores(features: np.ndarray, starts: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """Probability of label 1 for bags of raw features."""
    return 1 / (1 + np.exp(-_attended((features - w["center"]) / w["spread"], starts, w)[0]))


def _garbled(run: text.Run, row: int) -> text.Run:
    """A row's text with each letter a-z replaced by another one, the same all through."""
    letters = np.random.default_rng(row).permutation(26).astype(np.uint8)
    table = np.arange(256, dtype=np.uint8)
    for first in (0x41, 0x61):
        table[first:first + 26] = first + letters
    begin, end = run.bounds[row:row + 2]
    return text.Run(0, 1, table[run.data[begin:end]], np.array([0, end - begin]))


def _described(batches: Iterator[pa.RecordBatch], leanings: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Features of labelled texts, and of some good ones garbled, which labelled junk may lack: these count as junk."""
    for batch in batches:
        labels = batch.column(0).to_numpy()
        for run in text.runs(batch.column(1)):
            own = labels[run.first:run.last]
            long = (own == 1) & (np.diff(run.bounds) >= LEAST_GARBLED)
            made = [_garbled(run, row) for row in np.flatnonzero(long)[::GARBLED]]
            for given, label in ((run, own), *((x, np.zeros(1, np.int32)) for x in made)):
                features, bounds = passage_features(given, leanings)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(label, pa.int32()), pa.array([given is not run] * len(label)),
                     pa.ListArray.from_arrays(pa.array(bounds * FEATURES, pa.int32()), pa.array(features.ravel()))],
                    names=["label", "garbled", "features"])


def _scored(batches: Iterator[pa.RecordBatch], w: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for run in text.runs(batch.column(1)):
            features, bounds = passage_features(run, w["leanings"])
            found.append(scores(features, bounds[:-1], w))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *batch.columns[2:], pa.array(np.concatenate(found) if found else np.zeros(0))],
            names=["id", *batch.schema.names[2:], "score"])


def quality_model(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", *, texts_each: int = 6000) -> dict[str, np.ndarray] | None:
    """Train on about ``texts_each`` texts of each label (0 and 1); None if no document has a label.

    Each text counts by how many of its label the sample stands for, so
    scores keep the shares that the labels have.
    """
    ship(text, training, whole_vectors, __name__)
    sample, shares = labelled_texts(documents, labels, id_column, text_column, label_column, texts_each)
    sample = Workspace(documents.sparkSession, "quality").written(sample.select("label", "text"), "examples")
    texts = whole_vectors.summed(sample.mapInArrow(_texts_with, "slot BIGINT, total BIGINT"), 2 * ((1 << TRIPLE_BITS) + 1))
    leanings = triple_leanings(texts.reshape(2, -1))
    rows = sample.mapInArrow(lambda batches: _described(batches, leanings), "label INT, garbled BOOLEAN, features ARRAY<FLOAT>"
                             ).toArrow().combine_chunks()
    if not len(rows):
        return None
    lists = rows["features"].combine_chunks()
    features = lists.flatten().to_numpy().reshape(-1, FEATURES)
    sizes = lists.value_lengths().to_numpy() // FEATURES
    labels = rows["label"].to_numpy()
    weights = np.where(rows["garbled"].to_numpy(), 1.0, [1 / shares.get(x, 1.0) for x in labels.tolist()])
    return train(features, np.cumsum(sizes) - sizes, labels, weights / weights.mean()) | {"leanings": leanings}


def score_quality(documents: DataFrame, model: dict[str, np.ndarray] | None, id_column: str = "doc_id",
                  text_column: str = "text", *, whole_rows: bool = False) -> DataFrame:
    """Probability (``score``) that each whole text has label 1.

    Returns a row per input row with its id, and with ``whole_rows`` the input
    row as the struct ``row``, so that a filter needs no join. Null, empty and
    blank texts are one empty passage, scored as such; without a model every
    score is 0.5.
    """
    rows = given_rows(documents, id_column, text_column, whole_rows)
    if model is None:
        return rows.withColumn("score", F.lit(0.5)).drop("text").withColumnRenamed("id", id_column)
    ship(text, training, whole_vectors, __name__)
    return rows.mapInArrow(lambda batches: _scored(batches, model), with_results(rows, score="double")
                           ).withColumnRenamed("id", id_column)
