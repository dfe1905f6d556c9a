"""Ranking and threshold metrics of scored rows, computed from counts per distinct score.

Scored rows are first reduced to (group, score) -> positives, negatives. ROC-AUC
and average precision then need running totals in score order, which come from
the bucketed running sums of ``ordered`` (no window holds a whole group).
Threshold metrics bucket the distinct scores by a small threshold grid and add
up the buckets from the top.

Conventions: a row is flagged when score >= threshold (inclusive); precision is
0 when nothing is flagged, recall 0 when there is no positive, F1 0 when
precision + recall is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.ordered import running_sums


def score_counts(scored: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    """Positives and negatives per (group, distinct score); NULL scores are left out."""
    return (
        scored.filter(F.col(score).isNotNull())
        .groupBy(*by, F.col(score).alias("score"))
        .agg(
            F.count(F.when(F.col(label) == 1, F.lit(1))).alias("pos"),
            F.count(F.when(F.col(label) == 0, F.lit(1))).alias("neg"),
        )
    )


def _total(count: Column) -> Column:
    """The sum of counts, 0 for an empty set."""
    return F.coalesce(F.sum(count), F.lit(0))


def roc_auc(counts: DataFrame, by: list[str]) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting one half.

    Output per group: rows, positives, negatives, roc_auc (NULL with one class).
    """
    ranked = running_sums(counts, by, "score", ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    grouped = ranked.groupBy(*by).agg(
        _total(F.col("pos") + F.col("neg")).alias("rows"),
        _total(F.col("pos")).alias("positives"),
        _total(F.col("neg")).alias("negatives"),
        F.sum(F.col("pos").cast("double") * (below.cast("double") + F.col("neg").cast("double") / F.lit(2.0)))
        .alias("_concordant"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return grouped.select(
        *by, "rows", "positives", "negatives",
        F.when(pairs > 0, F.col("_concordant") / pairs).alias("roc_auc"),
    )


def average_precision(counts: DataFrame, by: list[str]) -> DataFrame:
    """Sum over distinct scores, highest first, of (recall step) x (precision at that score).

    Output per group: rows, positives, average_precision (NULL without positives).
    """
    with_rows = counts.withColumn("n", F.col("pos") + F.col("neg"))
    ranked = running_sums(with_rows, by, "score", ["pos", "n"], descending=True)
    grouped = ranked.groupBy(*by).agg(
        _total(F.col("n")).alias("rows"),
        _total(F.col("pos")).alias("positives"),
        F.sum(F.col("pos").cast("double") * F.col("cum_pos").cast("double") / F.col("cum_n").cast("double"))
        .alias("_weighted"),
    )
    return grouped.select(
        *by, "rows", "positives",
        F.when(F.col("positives") > 0, F.col("_weighted") / F.col("positives").cast("double"))
        .alias("average_precision"),
    )


def precision_recall_f1(tp: Column, flagged: Column, positives: Column) -> dict[str, Column]:
    precision = F.when(flagged > 0, tp.cast("double") / flagged.cast("double")).otherwise(F.lit(0.0))
    recall = F.when(positives > 0, tp.cast("double") / positives.cast("double")).otherwise(F.lit(0.0))
    f1 = F.when(precision + recall > 0, F.lit(2.0) * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    return {"precision": precision, "recall": recall, "f1": f1}


def threshold_table(counts: DataFrame, by: list[str], thresholds: list[float]) -> DataFrame:
    """Per group and grid threshold: rows, positives, flagged, tp, precision, recall,
    f1 and flagged_rate.

    Each distinct score falls in bucket b = the number of grid thresholds at or
    below it, so it is flagged at grid positions 0 .. b-1. Buckets are summed per
    group first (at most len(grid) + 1 rows per group), then each bucket is
    spread over the positions it counts toward.
    """
    grid = sorted(float(t) for t in thresholds)
    grid_arr = F.array(*[F.lit(t) for t in grid])
    bucket = F.size(F.filter(grid_arr, lambda t: t <= F.col("score")))
    per_bucket = counts.withColumn("_b", bucket).groupBy(*by, "_b").agg(
        F.sum("pos").alias("_pos"), F.sum(F.col("pos") + F.col("neg")).alias("_n")
    )
    flagged = (
        per_bucket.filter(F.col("_b") > 0)
        .select(*by, F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("grid_index"), "_pos", "_n")
        .groupBy(*by, "grid_index")
        .agg(F.sum("_n").alias("flagged"), F.sum("_pos").alias("tp"))
    )
    totals = per_bucket.groupBy(*by).agg(F.sum("_pos").alias("positives"), F.sum("_n").alias("rows"))
    positions = totals.select(
        *by, "rows", "positives",
        F.posexplode(grid_arr).alias("grid_index", "threshold"),
    )
    joined = positions.join(flagged, [*by, "grid_index"], "left").select(
        *by, "threshold", "rows", "positives",
        F.coalesce(F.col("flagged"), F.lit(0)).cast("bigint").alias("flagged"),
        F.coalesce(F.col("tp"), F.lit(0)).cast("bigint").alias("tp"),
    )
    m = precision_recall_f1(F.col("tp"), F.col("flagged"), F.col("positives"))
    return joined.select(
        *by, "threshold", "rows", "positives", "flagged", "tp",
        m["precision"].alias("precision"), m["recall"].alias("recall"), m["f1"].alias("f1"),
        F.when(F.col("rows") > 0, F.col("flagged").cast("double") / F.col("rows").cast("double")).alias("flagged_rate"),
    )


def confusion(scored: DataFrame, by: list[str], label: str, score: str, threshold: float) -> DataFrame:
    """TN, FP, FN, TP and the derived rates at one inclusive threshold."""
    flagged = F.col(score) >= F.lit(float(threshold))
    pos = F.col(label) == 1
    grouped = scored.filter(F.col(score).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~flagged & ~pos, F.lit(1))).alias("tn"),
        F.count(F.when(flagged & ~pos, F.lit(1))).alias("fp"),
        F.count(F.when(~flagged & pos, F.lit(1))).alias("fn"),
        F.count(F.when(flagged & pos, F.lit(1))).alias("tp"),
    )
    m = precision_recall_f1(F.col("tp"), F.col("tp") + F.col("fp"), F.col("tp") + F.col("fn"))
    return grouped.select(
        *by, F.lit(float(threshold)).alias("threshold"), "rows", "tn", "fp", "fn", "tp",
        m["precision"].alias("precision"), m["recall"].alias("recall"), m["f1"].alias("f1"),
        F.try_divide((F.col("tp") + F.col("fp")).cast("double"), F.col("rows").cast("double")).alias("flagged_rate"),
    )


def latest_per_key(df: DataFrame, keys: list[str], time_col: str, tie_col: str, value_cols: list[str]) -> DataFrame:
    """The row with the latest ``time_col`` per key, ties to the largest ``tie_col``.

    An aggregate (``max_by``), not a window: partial aggregation keeps a key with
    very many rows from landing whole in one task.
    """
    order = F.struct(F.col(time_col), F.col(tie_col))
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("_v"))
    return picked.select(*keys, "_v.*")


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """Global top k with a rank column (1 = first)."""
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(w).cast("int"))
