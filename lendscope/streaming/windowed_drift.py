"""Weekly drift of live scores against the out-of-fold baseline, over the score log
read as a stream.

Every micro-batch stores, per (side, week, score bucket of width 0.001), the row
count and the sum and sum of squares of its scores; the batches' counts add up to
those of the whole log, late rows included. Repeated log rows are dropped on
``prediction_id``: the ids seen so far lie in a table by the week they were scored
in, and a batch only reads the weeks it has rows of. So the stream holds no state
in memory however long it runs, and a batch that is delivered again changes nothing.
The drift per week is computed from the counts: the Wasserstein-1 distance between the
week's bucketed scores and the baseline's, over the baseline's population
standard deviation. Bucketing moves a score by at most half a bucket, so the
distance is within 0.001 / s of the exact one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import drift as dr
from lendscope.session import job_dir
from lendscope.sources.sinks import commit_batch, read_batches
from lendscope.streaming.sources import read_stream

BUCKETS_PER_UNIT = 1000
MONITORED_VERSION = "v2"
WEEK = "7 days"
# Spark aligns windows to 1970-01-01, a Thursday; four days later is a Monday.
MONDAY_OFFSET = "4 days"


SEEN_SCHEMA = "prediction_id bigint, week string"
COUNTS_SCHEMA = ("side string, window_start timestamp, window_end timestamp, bucket int, n bigint, s1 double, s2 double")


def monitored_scores(log: DataFrame, version: str = MONITORED_VERSION) -> DataFrame:
    """The log's usable scores, with their side, week and bucket."""
    rows = log.filter((F.col("model_version") == version) & F.col("probability").isNotNull()
                      & ~F.isnan("probability") & F.col("source").isin("oof", "live"))
    week = F.window(F.col("scored_at"), WEEK, WEEK, MONDAY_OFFSET)
    return rows.select(
        "prediction_id",
        F.date_format(week.start, "yyyy-MM-dd").alias("week"),
        F.when(F.col("source") == "oof", F.lit("baseline")).otherwise(F.lit("current")).alias("side"),
        F.when(F.col("source") == "live", week.start).alias("window_start"),
        F.when(F.col("source") == "live", week.end).alias("window_end"),
        F.round(F.col("probability") * BUCKETS_PER_UNIT).cast("int").alias("bucket"),
        F.col("probability"),
    )


def bucket_counts(scores: DataFrame) -> DataFrame:
    return scores.groupBy("side", "window_start", "window_end", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("probability").alias("s1"),
        F.sum(F.col("probability") * F.col("probability")).alias("s2"),
    )


def run_windowed_counts(spark: SparkSession, data_dir: str, work_path: str, source_path: str | None = None) -> None:
    """Add the log rows that have arrived since the last run to the counts under ``work_path``."""
    log = read_stream(spark, data_dir, "prediction_log", path=source_path)
    seen_path, counts_path = os.path.join(work_path, "seen"), os.path.join(work_path, "counts")

    def each(batch: DataFrame, batch_id: int) -> None:
        scores = monitored_scores(batch).dropDuplicates(["prediction_id"]).persist()
        # One short text per week that the batch has rows of.
        weeks = [row.week for row in scores.select("week").distinct().collect()]
        seen = read_batches(spark, seen_path, SEEN_SCHEMA, before=batch_id).filter(F.col("week").isin(weeks))
        new = scores.join(seen, "prediction_id", "left_anti").persist()
        try:
            commit_batch(new.select("prediction_id", "week"), seen_path, batch_id, ("week",))
            commit_batch(bucket_counts(new), counts_path, batch_id)
        finally:
            new.unpersist()
            scores.unpersist()

    log.writeStream.foreachBatch(each).option("checkpointLocation", os.path.join(work_path, "checkpoint")).trigger(
        availableNow=True).start().awaitTermination()


def stored_counts(spark: SparkSession, work_path: str) -> DataFrame:
    """The counts of all batches together."""
    return read_batches(spark, os.path.join(work_path, "counts"), COUNTS_SCHEMA).groupBy(
        "side", "window_start", "window_end", "bucket").agg(*[F.sum(c).alias(c) for c in ("n", "s1", "s2")])


def drift_by_window(counts: DataFrame) -> DataFrame:
    """Per week with live rows: rows, mean probability, distance and verdict."""
    base = counts.filter(F.col("side") == "baseline")
    # At most 1001 bucket rows (one per 0.001 of score): a bounded statistic.
    baseline = base.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("s1").alias("s1"),
                                          F.sum("s2").alias("s2")).collect()
    nb = sum(r.n for r in baseline)
    current = counts.filter(F.col("side") == "current")
    windows = current.groupBy("window_start", "window_end").agg(
        F.sum("n").alias("rows"), (F.sum("s1") / F.sum("n")).alias("mean_probability"))
    if nb == 0:
        return windows.select("window_start", "window_end", "rows", "mean_probability",
                              F.lit(None).cast("double").alias("distance"), F.lit(False).alias("drifted"))
    s1 = sum(r.s1 for r in baseline)
    s2 = sum(r.s2 for r in baseline)
    mean = s1 / nb
    std = max(s2 / nb - mean * mean, 0.0) ** 0.5
    base_arr = F.array(*[F.struct(F.lit(int(r.bucket)).alias("bucket"), F.lit(int(r.n)).alias("n"))
                         for r in baseline])
    base_rows = windows.select("window_start", "window_end", F.explode(base_arr).alias("b")).select(
        "window_start", "window_end", F.col("b.bucket").alias("bucket"), F.col("b.n").alias("nb"),
        F.lit(0).cast("bigint").alias("nc"))
    cur_rows = current.select("window_start", "window_end", "bucket", F.lit(0).cast("bigint").alias("nb"),
                              F.col("n").alias("nc"))
    by = ["window_start", "window_end"]
    per_value = base_rows.unionByName(cur_rows).groupBy(*by, "bucket").agg(
        F.sum("nb").alias("nb"), F.sum("nc").alias("nc")).withColumn(
        "v", F.col("bucket") / F.lit(float(BUCKETS_PER_UNIT)))
    w = dr.wasserstein(per_value.drop("bucket"), by, "v", baseline_std=std)
    out = windows.join(w.select(*by, "distance"), by, "left")
    return dr.with_verdict(out.select("window_start", "window_end", "rows", "mean_probability", "distance"))


def windowed_drift(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Weekly live-score drift against the out-of-fold baseline, from the streamed log."""
    work_path = work_path or job_dir(spark, "windowed_drift")
    run_windowed_counts(spark, data_dir, work_path)
    return drift_by_window(stored_counts(spark, work_path))
