"""Grouped aggregation with the aggregate chosen by name or by function."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BY_NAME: dict[str, Callable[[str], Column]] = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "mean": F.mean,
}


def grouped(
    df: DataFrame,
    keys: str | Sequence[str],
    values: str | Sequence[str],
    how: str | Callable[[Column], Column],
) -> DataFrame:
    """Aggregate ``values`` of ``df`` by ``keys`` with one aggregate.

    ``how`` is ``sum``, ``min``, ``max``, ``count`` or ``mean``, or any
    ``Column -> Column`` aggregate, including a grouped-aggregate pandas UDF.
    Each output column keeps the name of its input. Rows with a null key belong
    to no group and are left out.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    values = [values] if isinstance(values, str) else list(values)
    if isinstance(how, str):
        if how not in _BY_NAME:
            raise ValueError(f"unknown aggregate {how!r}; use one of {sorted(_BY_NAME)}")
        fn = _BY_NAME[how]
        aggs = [fn(v).alias(v) for v in values]
    else:
        aggs = [how(F.col(v)).alias(v) for v in values]
    return df.dropna(subset=keys).groupBy(*keys).agg(*aggs)
