"""Shipping the package's executor-side code with the job that needs it.

The few steps that run Python on executors (workbook decoding, document
rendering) serialize their code with the job, so executors need only
PySpark, pandas and PyArrow, not this package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def ship(*modules: ModuleType | str) -> None:
    """Serialize the functions of ``modules`` by value in Spark jobs from now on."""
    for module in modules:
        cloudpickle.register_pickle_by_value(sys.modules[module] if isinstance(module, str) else module)


def shared_value(spark: SparkSession, value: object) -> Callable[[], object]:
    """Send ``value`` to each executor once; tasks get it by calling the result.

    A plain broadcast names the classes of ``value`` and leaves their code to
    be imported. Here the code of shipped modules comes along.
    """
    data = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(data.value)
