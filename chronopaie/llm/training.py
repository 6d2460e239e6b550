"""Bounded labelled samples, and gradient steps for the small models trained on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, id_column: str, label_column: str, rows_each: int,
                    most_rows: int = 300_000) -> tuple[DataFrame, dict]:
    """About ``rows_each`` rows of every label, and the share of each label's rows that they are.

    With so many labels that this would be over ``most_rows``, each gets an
    equal part of these.

    Rows are picked by a hash of their id, so the same table gives the same
    sample however it is stored. Null labels are left out.
    """
    labelled = rows.filter(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    counts = labelled.groupBy(label_column).count().orderBy(F.desc("count"), label_column).collect()
    rows_each = min(rows_each, most_rows / max(len(counts), 1))
    shares = {row[0]: min(1.0, rows_each / row[1]) for row in counts}
    if not shares:
        return labelled.limit(0), {}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col(label_column)]
    place = F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return labelled.filter(place < share), shares


def labelled_texts(documents: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str,
                   rows_each: int) -> tuple[DataFrame, dict]:
    """``id, label, text`` of a labelled sample (see ``labelled_sample``).

    Only labels are sampled and counted, and the sample, whose size
    ``rows_each`` bounds, is sent to the documents; these aren't shuffled.
    """
    sample, shares = labelled_sample(labels, id_column, label_column, rows_each)
    chosen = F.broadcast(sample.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(chosen, "id").select("id", "label", "text"), shares


class Adam:
    """Adaptive gradient steps over a dict of arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.turn = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.turn += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.turn) / (1 - 0.9**self.turn)
        for name, gradient in gradients.items():
            self.mean[name] += 0.1 * (gradient - self.mean[name])
            self.square[name] += 0.001 * (gradient * gradient - self.square[name])
            self.weights[name] -= scale * self.mean[name] / (np.sqrt(self.square[name]) + 1e-8)
