"""Streaming reads of the tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.sources.tables import RAW_SCHEMAS, table_path


def stream_path(spark: SparkSession, path: str) -> str:
    """A directory or a glob streams as is; a single file streams through a glob naming only it."""
    if any(ch in path for ch in "*?[{"):
        return path
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                path: str | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path or table_path(data_dir, name)))
