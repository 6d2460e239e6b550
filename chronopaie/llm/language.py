"""Language identification by a convolutional network over bytes.

Filters of several widths slide over the bytes of a window; each filter keeps
its strongest response (max pooling), and a softmax over these gives the
window's language. A filter's response is the sum of one weight per place and
byte, so it is looked up rather than multiplied. Texts are cut into windows of
fixed length from end to end, and a text's probabilities are the mean over its
windows, weighted by their letters.

The network is trained in numpy on windows of a bounded sample of labelled
texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronopaie.executors import ship
from chronopaie.llm import text, training
from chronopaie.llm.storage import given_rows, with_results
from chronopaie.llm.training import Adam, labelled_sample

WINDOW = 128
WIDTHS = (2, 4, 6)
FILTERS = 8
UNKNOWN = "und"

# Letters A-Z count as a-z; control characters, digits and ASCII punctuation as a blank.
_CODES = np.zeros(256, np.intp)
_CODES[ord("a"):ord("z") + 1] = _CODES[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_CODES[0x80:] = np.arange(27, 27 + 128)
CODES = 27 + 128
_IS_LETTER = (_CODES > 0).astype(np.float32)


class Model(NamedTuple):
    """Filter weights by width (place, code, filter), output weights and the languages' names."""

    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    languages: list[str]


def _softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(1, keepdims=True))
    return grown / grown.sum(1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], *, epochs: int = 12, seed: int = 1) -> Model:
    """Fit the network to byte codes ``windows`` (rows of ``WINDOW``) and the numbers of their languages."""
    random = np.random.default_rng(seed)
    weights = {f"filter{w}": random.normal(0, 0.1, (w, CODES, FILTERS)).astype(np.float32) for w in WIDTHS}
    pooled_size = FILTERS * len(WIDTHS)
    weights["output"] = random.normal(0, 0.3, (pooled_size, len(languages))).astype(np.float32)
    weights["bias"] = np.zeros(len(languages), np.float32)
    adam = Adam(weights, 0.02)
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), 256):
            batch, truth = windows[order[at:at + 256]], labels[order[at:at + 256]]
            pooled, peaks = [], []
            for w in WIDTHS:
                size = WINDOW - w + 1
                response = sum(weights[f"filter{w}"][k][batch[:, k:k + size]] for k in range(w))
                peak = response.argmax(1)
                peaks.append(peak)
                pooled.append(np.take_along_axis(response, peak[:, None], 1)[:, 0])
            active = np.tanh(np.concatenate(pooled, 1))
            error = _softmax(active @ weights["output"] + weights["bias"])
            error[np.arange(len(truth)), truth] -= 1
            error /= len(truth)
            gradients = {"output": active.T @ error, "bias": error.sum(0)}
            back = (error @ weights["output"].T) * (1 - active * active)
            for i, w in enumerate(WIDTHS):
                gradient = np.zeros_like(weights[f"filter{w}"])
                for k in range(w):
                    codes = np.take_along_axis(batch, peaks[i] + k, 1)
                    np.add.at(gradient[k], (codes, np.arange(FILTERS)), back[:, i * FILTERS:(i + 1) * FILTERS])
                gradients[f"filter{w}"] = gradient
            adam.step(gradients)
    return Model({w: weights[f"filter{w}"] for w in WIDTHS}, weights["output"], weights["bias"], languages)


def _pair_tables(model: Model) -> dict[int, list[np.ndarray]]:
    """The same filters with one weight for each two neighbouring bytes."""
    return {w: [(f[k][:, None] + f[k + 1][None]).reshape(-1, FILTERS) for k in range(0, w, 2)]
            for w, f in model.filters.items()}


def _window_probabilities(codes: np.ndarray, model: Model, pairs: dict[int, list[np.ndarray]]) -> np.ndarray:
    """Probabilities of the languages for rows of ``WINDOW`` byte codes."""
    two = codes[:, :-1] * CODES + codes[:, 1:]
    pooled = []
    for w in WIDTHS:
        size = WINDOW - w + 1
        response = np.take(pairs[w][0], two[:, :size], 0)
        for k, table in enumerate(pairs[w][1:], 1):
            response += np.take(table, two[:, 2 * k:2 * k + size], 0)
        pooled.append(response.max(1))
    return _softmax(np.tanh(np.concatenate(pooled, 1)) @ model.output + model.bias)


def _predicted(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    pairs = _pair_tables(model)
    for batch in batches:
        totals = []
        for run in text.runs(batch.column(1)):
            sizes = np.diff(run.bounds)
            windows = -(-sizes // WINDOW)
            first = np.cumsum(windows) - windows
            total = np.zeros((len(sizes), len(model.languages)))
            row = np.repeat(np.arange(len(sizes)), windows)
            begin = run.bounds[:-1][row] + (np.arange(len(row)) - first[row]) * WINDOW
            for at in range(0, len(row), 512):
                places = begin[at:at + 512, None] + np.arange(WINDOW)
                inside = places < run.bounds[1:][row[at:at + 512], None]
                data = np.where(inside, run.data[np.minimum(places, len(run.data) - 1)], 32)
                letters = _IS_LETTER[data].sum(1)
                np.add.at(total, row[at:at + 512],
                          _window_probabilities(_CODES[data], model, pairs) * letters[:, None])
            totals.append(total)
        total = np.concatenate(totals) if totals else np.zeros((0, len(model.languages)))
        weight = total.sum(1)
        best = total.argmax(1)
        languages, scores = [], []
        for i, value in enumerate(weight):
            # the bytes of a text without ASCII letters may still be signs only
            known = value > 0 and (_has_ascii_letter(batch.column(1), i) or any(map(str.isalpha, batch.column(1)[i].as_py())))
            languages.append(model.languages[best[i]] if known else UNKNOWN)
            scores.append(float(total[i, best[i]] / value) if known else 0.0)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *batch.columns[2:], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
            names=["id", *batch.schema.names[2:], "language", "score"])


_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def _has_ascii_letter(column: pa.Array, row: int) -> bool:
    return _ASCII_LETTER.search(column[row].as_buffer()) is not None


def language_model(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   language_column: str = "lang", *, texts_each: int = 1500) -> Model:
    """Train on three windows each of about ``texts_each`` texts of every language.

    Rows with a null text or language are left out. Without any row the model
    knows no language.
    """
    spread = [F.pmod(F.xxhash64(F.col(id_column).cast("string"), F.lit(k)), F.greatest(F.length(text_column) - WINDOW, F.lit(1)))
              for k in range(3)]
    usable = documents.filter(F.col(text_column).rlike(r"\p{L}"))
    sample, _ = labelled_sample(usable, id_column, language_column, texts_each)
    rows = sample.select(
        F.col(language_column).alias("language"), F.explode(F.array(*(
            F.substring(F.col(text_column), (at + 1).cast("int"), F.lit(WINDOW)) for at in spread))).alias("window")
    ).toArrow().to_pydict()
    languages = sorted(set(rows["language"]))
    if not languages:
        return Model({}, np.zeros((0, 0)), np.zeros(0), [])
    data = np.full((len(rows["window"]), WINDOW), 32, np.uint8)
    for i, window in enumerate(rows["window"]):
        own = np.frombuffer(window.encode()[:WINDOW], np.uint8)
        data[i, :len(own)] = own
    number = {name: i for i, name in enumerate(languages)}
    return train(_CODES[data], np.array([number[x] for x in rows["language"]]), languages)


def predict_language(documents: DataFrame, model: Model, id_column: str = "doc_id",
                     text_column: str = "text", *, whole_rows: bool = False) -> DataFrame:
    """The language of each whole text, as ``language`` and ``score`` (its mean probability).

    Returns a row per input row with its id, and with ``whole_rows`` the input
    row as the struct ``row``, so that a filter needs no join. A text that is
    null or has no letter is ``und`` with score 0, and so is every text if the
    model knows no language.
    """
    rows = given_rows(documents, id_column, text_column, whole_rows)
    if not model.languages:
        return rows.withColumn("language", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0)).drop("text").withColumnRenamed(
            "id", id_column)
    ship(text, training, __name__)
    return rows.mapInArrow(lambda batches: _predicted(batches, model), with_results(rows, language="string", score="double")
                           ).withColumnRenamed("id", id_column)


def held_out(id_column: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part that training doesn't see: a checksum of its id decides."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts == part, F.lit(False))
