"""Helpers shared by the operators: reading tables, stored intermediate tables, row selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import job_dir

TEXT_KEY = "_text_key"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh table in the cluster's shared folder and read back, so later
    steps neither repeat its work nor depend on the executors that did it."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """Tells apart rows that share an id but not a text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (columns ``id_col`` and TEXT_KEY), each once.

    A NULL id matches a NULL id. Rows that repeat both id and text are one document,
    of which one row stays.
    """
    names = kept.select(F.col(id_col).alias("_kept_id"), F.col(TEXT_KEY).alias("_kept_key"))
    same = F.col(id_col).eqNullSafe(F.col("_kept_id")) & (text_key(F.col(text_col)) == F.col("_kept_key"))
    rows = docs.join(names, same, "left_semi")
    if docs.groupBy(id_col).count().filter("count > 1").isEmpty():
        return rows
    return rows.withColumn(TEXT_KEY, text_key(F.col(text_col))).dropDuplicates([id_col, TEXT_KEY]).drop(TEXT_KEY)
