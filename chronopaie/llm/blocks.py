"""Comparing large groups in blocks of bounded size.

A group is cut into blocks, and each pair of blocks is a piece of work of its
own; Spark deals the pieces out and sorts them, and the workers take them one
by one from the stream of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def pieces(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """Sorted batches cut anew so that each piece holds all rows that are equal in the first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0]
        values = np.stack([rows.column(i).to_numpy().astype(np.int64) for i in range(keys)])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield rows.slice(a, b - a)
        held = [rows.slice(cuts[-1])]
    yield from held
