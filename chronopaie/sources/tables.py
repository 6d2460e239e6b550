"""Reading landed tables and keeping stored tables current.

Stored tables live in the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor sees them and they survive the
loss of any one machine.

Two layouts are offered:

* ``VersionedTable`` for the dimensions (roster, sites): each refresh writes a
  complete new version folder, and a small append-only log names the versions
  that finished. Readers take the newest finished version, so a failed or
  half-written refresh is never seen.
* ``MonthlyTable`` for time entries: the table is partitioned by calendar year
  and month. New rows are added as new files, and only months in which rows
  are replaced are rewritten, with dynamic partition overwrite. A row never
  changes month, because the day worked is part of its key.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a local run gets a fresh folder, registered
    as the session's checkpoint folder so later calls agree; a cluster run
    stops, since a machine-local folder is not shared.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor shares")
    folder = tempfile.mkdtemp(prefix="chronopaie-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


def written_copy(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` once and return the written rows.

    Use it where several results derive from one costly intermediate table:
    it is computed once, later plans read it instead of repeating its
    shuffles, and a lost executor costs a re-read, not a recomputation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed_copy(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """``written_copy`` in ``buckets`` by the hash of ``key``: groupings that have ``key`` among their keys read it without a shuffle.

    Only the session's catalog knows a table's buckets, so the rows at ``path``
    are entered there as a table with a name of its own. Hash-partition ``df``
    by ``key`` into as many partitions, so that each writes one file.
    """
    name = f"chronopaie_{uuid.uuid4().hex}"
    df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    # named anew, columns lose the table's name, by which the planner would tell apart equal buckets in a union
    return df.sparkSession.table(name).toDF(*df.columns)


class VersionedTable:
    """A table replaced as a whole, one complete version folder per refresh."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_versions"
        self._version: int | None = None

    def current_version(self) -> int | None:
        """Newest finished version; read from the log once, then kept up to date by ``write``."""
        if self._version is None:
            self._version = self._logged_version()
        return self._version

    def _logged_version(self) -> int | None:
        try:
            log = self.spark.read.parquet(self.log_path)
        except Exception as err:  # no log yet: the table was never written
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        row = log.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"stored table {self.path} has no finished version")
        return self.spark.read.parquet(self._folder(version))

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and publish it; returns its number.

        ``df`` may read the current version: the new one goes to its own folder.
        """
        version = (self.current_version() or 0) + 1
        df.write.mode("overwrite").parquet(self._folder(version))
        published = self.spark.createDataFrame(
            [(version, int(time.time() * 1000))], "version BIGINT, published_ms BIGINT"
        )
        published.coalesce(1).write.mode("append").parquet(self.log_path)
        self._version = version
        return version

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"


class MonthlyTable:
    """A fact table partitioned by ``annee`` and ``mois_num`` of its date."""

    PARTITIONS = ("annee", "mois_num")

    def __init__(self, spark: SparkSession, path: str, staging_root: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.staging_root = (staging_root or f"{self.path}_staging").rstrip("/")

    def exists(self) -> bool:
        try:
            self.spark.read.parquet(self.path).schema
            return True
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return False
            raise

    def read(self, months: list[tuple[int, int]] | None = None) -> DataFrame:
        """All stored rows, or those of ``months`` (year and month), without reading the other months' files."""
        table = self.spark.read.parquet(self.path)
        return table if months is None else table.where(in_months(months))

    def written(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once to a new folder beside the table and read it back.

        Later steps read the written rows instead of recomputing ``df``, and a
        lost executor costs a re-read of them, not a recomputation.
        """
        return written_copy(df, f"{self.staging_root}/{uuid.uuid4().hex}")

    def append(self, df: DataFrame) -> None:
        """Add rows as new files of their months."""
        df.write.mode("append").partitionBy(*self.PARTITIONS).parquet(self.path)

    def replace_months(self, df: DataFrame) -> None:
        """Overwrite exactly the months present in ``df``; others stay.

        ``df`` may read this table: a dynamic partition overwrite writes all new
        files to a folder of its own before it puts them in the old ones' place.
        """
        previous = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            df.write.mode("overwrite").partitionBy(*self.PARTITIONS).parquet(self.path)
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def in_months(months: list[tuple[int, int]]) -> Column:
    """Whether a row of a monthly table lies in one of ``months``."""
    found = F.lit(False)
    for year, month in months:
        found = found | ((F.col("annee") == year) & (F.col("mois_num") == month))
    return found
