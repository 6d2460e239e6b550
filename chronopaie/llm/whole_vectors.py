"""Vectors of whole numbers, and exact sums over them that stay small however many vectors there are."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components are at most this large, so squared distances of up to 512 components are exact in double precision too.
LARGEST = 1 << 22


def whole_vectors(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors in a list column, and their components as ``floor(scale * x)``.

    A vector is usable if it has ``dimensions`` components, none of them null,
    non-finite or, once scaled, over ``LARGEST``.
    """
    sized = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False).to_numpy(
        zero_copy_only=False))
    values = column.take(pa.array(sized)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    with np.errstate(all="ignore"):
        values = np.floor(values.reshape(len(sized), dimensions) * scale)
        usable = (np.abs(values) <= LARGEST).all(1)
    return sized[usable], values[usable].astype(np.int64)


def summed(partial: DataFrame, size: int) -> np.ndarray:
    """Sums by ``slot`` (0 to ``size`` - 1) of the ``total`` that each task found; only the ``size`` sums are gathered."""
    rows = partial.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[rows["slot"].to_numpy()] = rows["total"].to_numpy()
    return totals


def slots(totals: np.ndarray) -> pa.RecordBatch:
    """The non-zero values of an array of totals as rows for ``summed``."""
    some = np.flatnonzero(totals)
    return pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals.ravel()[some])], names=["slot", "total"])
