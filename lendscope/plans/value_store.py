"""Value counts kept between runs, so that a profile of a growing table reads only its new files.

Each run first records which files it will count, then stores their counts; both become visible once
complete. A run that stopped in between is finished by the next one, from the files it recorded. Counts of
all runs add up to those of the whole table, whose files are never changed, only added.
"""

from __future__ import annotations

import posixpath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import profile as prof
from lendscope.session import shared_dir
from lendscope.sources.sinks import commit_batch, last_batch, read_batch, read_batches
from lendscope.sources.tables import nan_to_null, table_path

_VALUE = ["table_name", "column_name", "txt", "lng", "dbl"]
_COUNTS = "table_name string, column_name string, txt string, lng bigint, dbl double, n bigint, num double"


def _count_files(spark: SparkSession, table: DataFrame, name: str, path: str, run: int) -> None:
    """Store the counts of the files recorded for ``run``, unless they are stored."""
    if read_batch(spark, posixpath.join(path, "counts"), run) is not None:
        return
    files = [r.file for r in read_batch(spark, posixpath.join(path, "files"), run).collect()]
    rows = nan_to_null(spark.read.schema(table.schema).parquet(*files))
    commit_batch(prof.value_counts_by(rows, F.lit(name), rows.columns), posixpath.join(path, "counts"), run)


def stored_value_counts(spark: SparkSession, data_dir: str, name: str, path: str) -> DataFrame:
    """``profile.value_counts`` of a table, brought up to date under ``path``."""
    table = spark.read.parquet(table_path(data_dir, name))
    files, counts = posixpath.join(path, "files"), posixpath.join(path, "counts")
    last = last_batch(spark, files)
    if last is not None:
        _count_files(spark, table, name, path, last)
    seen = {r.file for r in read_batches(spark, files, "file string").collect()}
    new = sorted({unquote(f) for f in table.inputFiles()} - seen)
    if new:
        run = 0 if last is None else last + 1
        commit_batch(spark.createDataFrame([(f,) for f in new], "file string"), files, run)
        _count_files(spark, table, name, path, run)
    shared_dir(spark)
    return read_batches(spark, counts, _COUNTS).groupBy(*_VALUE).agg(
        F.sum("n").alias("n"), F.first("num").alias("num")).checkpoint(eager=True)
