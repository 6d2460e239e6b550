"""Token totals by source, language and tokenizer version, maintained from changes.

Totals are additive, so a batch of changes only has to say what it adds: new
documents count with sign +1, deleted ones with -1, and a revised document is
its old version deleted and its new one inserted. Each batch is stored as its
few summed rows, and the totals are the sum over batches; documents counted
before are never read again.

A batch counts once, however often it is sent: its rows go to a new folder,
and a line in the log then names the batch and the folder. Readers use the
first folder that the log names for a batch, so an attempt that failed half way
or ran twice changes nothing.
"""

from __future__ import annotations

import base64
import re
import time
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronopaie.executors import ship
from chronopaie.llm import text

#: How byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern takes it. The library can't look ahead over millions of blanks, so long runs are cut out first.
BLANKS = re.compile(r"[^\S\x1c-\x1f]+")
LONG_RUN = 100_000
KEYS = ("source", "lang", "tokenizer")
_TOTALS = "source STRING, lang STRING, tokenizer STRING, documents BIGINT, tokens BIGINT"


def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def token_count(value: str | None, encoding: tiktoken.Encoding) -> int:
    """Number of tokens of a text; none if it is null."""
    if not value:
        return 0
    count = begin = 0
    for run in BLANKS.finditer(value) if len(value) > LONG_RUN else ():
        if run.end() - run.start() > LONG_RUN:
            # the pattern leaves the last blank before a word to that word
            end = run.end() - (run.end() < len(value))
            count += len(encoding.encode_ordinary(value[begin:run.start()]))
            count += len(encoding._encode_single_piece(value[run.start():end]))
            begin = end
    return count + len(encoding.encode_ordinary(value[begin:]))


def _counted(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    encoding = tiktoken.Encoding("counted", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for batch in batches:
        for run in text.runs(batch.column(0)):
            own = batch.slice(run.first, run.last - run.first)
            counts = [token_count(value, encoding) for value in own.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64()), *own.columns[1:]],
                                             names=["tokens", "source", "lang", "sign"])


def signed_rows(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Changes as ``text, source, lang, sign``; a revised document is in both tables, old and new."""
    sides = [df.select("text", "source", "lang", F.lit(sign).alias("sign"))
             for df, sign in ((inserted, 1), (deleted, -1)) if df is not None]
    return reduce(DataFrame.unionByName, sides)


class TokenTotals:
    """Stored token totals under ``path``, a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _log(self) -> DataFrame | None:
        """The folder that counts for each committed batch."""
        try:
            log = self.spark.read.parquet(f"{self.path}/log")
        except AnalysisException as error:
            if "PATH_NOT_FOUND" in str(error):
                return None
            raise
        return log.groupBy("batch").agg(F.min(F.struct("at", "attempt")).alias("first")).select("batch", "first.attempt")

    def commit(self, batch: str, changes: DataFrame, tokenizer_file: str, tokenizer: str) -> bool:
        """Count ``changes`` (see ``signed_rows``) into the totals unless ``batch`` was already.

        ``tokenizer`` names the version that the counts are kept under. Null
        texts count as documents without tokens; null sources and languages
        are keys of their own. Returns whether the batch was new.
        """
        log = self._log()
        if log is not None and not log.filter(F.col("batch") == batch).isEmpty():
            return False
        ship(text, __name__)
        ranks = self.spark.sparkContext.broadcast(_ranks(tokenizer_file))
        attempt = uuid.uuid4().hex
        counted = changes.select("text", "source", "lang", F.col("sign").cast("int")).mapInArrow(
            lambda batches: _counted(batches, ranks.value), "tokens BIGINT, source STRING, lang STRING, sign INT")
        (counted.groupBy("source", "lang", F.lit(tokenizer).alias("tokenizer"))
         .agg(F.sum(F.col("sign").cast("bigint")).alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
         .write.parquet(f"{self.path}/deltas/attempt={attempt}"))
        self.spark.createDataFrame([(batch, attempt, time.time_ns())], "batch STRING, attempt STRING, at BIGINT"
                                   ).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return True

    def read(self) -> DataFrame:
        """Documents and tokens of every source, language and tokenizer version that has any."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], _TOTALS)
        deltas = self.spark.read.schema(f"{_TOTALS}, attempt STRING").parquet(f"{self.path}/deltas")
        totals = deltas.join(log, "attempt").groupBy(*KEYS).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return totals.filter("documents <> 0 OR tokens <> 0")
