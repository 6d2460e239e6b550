"""Intermediate tables of the corpus operators.

They are written once to the folder that executors share
(``spark.checkpoint.dir``) and read back, which cuts lineage: a lost executor
costs a re-read, not a recomputation. A written table also lets adaptive
execution split a hot key in the join that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronopaie.sources.tables import run_folder


class Workspace:
    """A new folder for one run of an operator, and the tables written into it."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = run_folder(spark, purpose)
        self._count = 0

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a new table and return its rows."""
        self._count += 1
        path = f"{self.folder}/{self._count:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def given_rows(documents: DataFrame, id_column: str, text_column: str, whole_rows: bool) -> DataFrame:
    """``id`` and ``text`` for a scorer, and with ``whole_rows`` the row itself as the struct ``row``."""
    row = [F.struct(*(documents[c] for c in documents.columns)).alias("row")] if whole_rows else []
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *row)


def with_results(rows: DataFrame, **results: str) -> StructType:
    """Schema of scored rows: all columns but the text, then ``results`` by name and type."""
    schema = StructType([field for field in rows.schema if field.name != "text"])
    for name, kind in results.items():
        schema = schema.add(name, kind)
    return schema
