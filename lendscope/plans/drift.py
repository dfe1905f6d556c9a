"""Drift of the unlabelled applications (current) against the labelled ones (baseline).

Columns shared by both tables, id and label excluded, are routed by the
baseline: numeric columns with more than five distinct values get the
normalised Wasserstein distance, every other column the Jensen-Shannon
distance. All per-value counts come from one aggregation over both tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import drift as dr
from lendscope.operators import profile as prof
from lendscope.session import job_dir
from lendscope.sources.tables import ID, LABEL, Tables

FEW_VALUES = 5


def _side_value_counts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, data_dir)
    train = t["application_train"]
    test = t["application_test"]
    shared = [c for c in train.columns if c in set(test.columns) and c not in (ID, LABEL)]
    counts = prof.value_counts({"baseline": train.select(*shared), "current": test.select(*shared)})
    counts = counts.withColumnRenamed("table_name", "side").filter(
        F.col("txt").isNotNull() | F.col("lng").isNotNull() | F.col("dbl").isNotNull())
    kinds = {f.name: prof.kind_of(f.dataType) for f in train.schema.fields if f.name in shared}
    routing = counts.filter(F.col("side") == "baseline").groupBy("column_name").agg(
        F.count(F.lit(1)).alias("baseline_distinct"))
    kind_df = spark.createDataFrame([(c, k) for c, k in kinds.items()], "column_name string, kind string")
    route = kind_df.join(routing, "column_name", "left").select(
        "column_name",
        ((F.col("kind") == prof.NUMERIC) & (F.coalesce(F.col("baseline_distinct"), F.lit(0)) > FEW_VALUES))
        .alias("is_numeric_drift"),
    )
    return counts.join(F.broadcast(route), "column_name"), route


def _all_columns(route: DataFrame, numeric: bool, measured: DataFrame) -> DataFrame:
    """Every routed column appears once, even when a side has no value."""
    cols = route.filter(F.col("is_numeric_drift") == F.lit(numeric)).select("column_name")
    out = cols.join(measured, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("baseline_rows"), F.lit(0)).cast("bigint").alias("baseline_rows"),
        F.coalesce(F.col("current_rows"), F.lit(0)).cast("bigint").alias("current_rows"),
        "distance",
    )
    return dr.with_verdict(out)


def _numeric(counts: DataFrame, route: DataFrame) -> DataFrame:
    per_value = dr.side_counts(counts.filter(F.col("is_numeric_drift")), ["column_name"], "num")
    return _all_columns(route, True, dr.wasserstein(per_value, ["column_name"], "num"))


def _categorical(counts: DataFrame, route: DataFrame) -> DataFrame:
    keyed = counts.filter(~F.col("is_numeric_drift")).withColumn(
        "value_key", F.struct(F.col("txt"), F.col("lng"), F.col("dbl")))
    per_value = dr.side_counts(keyed, ["column_name"], "value_key")
    return _all_columns(route, False, dr.jensen_shannon(per_value, ["column_name"]))


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised Wasserstein distance of each many-valued numeric application column."""
    return _numeric(*_side_value_counts(spark, data_dir))


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen-Shannon distance of each text or few-valued application column."""
    return _categorical(*_side_value_counts(spark, data_dir))


def drift_summary(per_column: DataFrame, top: int = 10) -> DataFrame:
    """Count and share of drifted columns, the dataset verdict and the most drifted names.

    One aggregation over the per-column rows (one row per checked column).
    """
    ranked_key = F.when(F.col("distance").isNotNull(),
                        F.struct((-F.col("distance")).alias("d"), F.col("column_name").alias("c")))
    summary = per_column.agg(
        F.count(F.lit(1)).alias("columns_checked"),
        F.count(F.when(F.col("drifted"), F.lit(1))).alias("drifted_columns"),
        F.slice(F.sort_array(F.collect_list(ranked_key)), 1, top).alias("_top"),
    )
    share = F.col("drifted_columns") / F.col("columns_checked")
    return summary.select(
        "columns_checked", "drifted_columns",
        F.when(F.col("columns_checked") > 0, share).alias("drift_share"),
        F.coalesce(share >= F.lit(0.5), F.lit(False)).alias("dataset_drift"),
        F.transform("_top", lambda x: x["c"]).alias("top_columns"),
    )


def dataset_drift(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Dataset-level drift verdict, also written as a report table."""
    counts, route = _side_value_counts(spark, data_dir)
    per_column = _numeric(counts, route).unionByName(_categorical(counts, route))
    summary = drift_summary(per_column)
    path = report_path or os.path.join(job_dir(spark, "drift_report"), "summary")
    summary.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


