"""Checks that a scored portfolio can be relied on: calibration, fairness and confidence.

All three read the logged holdout scores (see ``evaluation.scored_set``).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import DEFAULT_THRESHOLD
from lendscope.operators import ranking
from lendscope.operators.ordered import running_sums
from lendscope.plans.evaluation import scored_set
from lendscope.plans.features import with_application_features
from lendscope.session import job_dir
from lendscope.sources.tables import ID, Tables

BINS = 10
AUDITED = ["CODE_GENDER", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "age_decade"]
RESAMPLES = 4000
#: Distinct scores that one task resamples, and resamples that it holds at a time.
SCORES_PER_BLOCK = 5000
#: Blocks whose draws one task makes; for each group of them, every resample keeps two numbers on the driver.
BLOCKS_PER_GROUP = 500
RESAMPLES_AT_ONCE = 250


# --------------------------------------------------------------------------- calibration


def corrected(scored: DataFrame, reference: DataFrame, path: str) -> DataFrame:
    """``scored`` with the probability that ``reference`` labels support, as ``corrected``.

    The correction is the non-decreasing function nearest to the reference labels. It is
    saved at ``path``. Without reference rows ``corrected`` is NULL.
    """
    counts = ranking.score_counts(reference, [], "label", "probability").select(
        "score", (F.col("pos") + F.col("neg")).cast("double").alias("n"),
        (F.col("pos") / (F.col("pos") + F.col("neg"))).alias("rate"))
    if counts.isEmpty():
        return scored.withColumn("corrected", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="n", predictionCol="corrected").fit(counts)
    model.save(path)
    return model.transform(scored.withColumn("score", F.col("probability"))).drop("score")


def reliability(scored: DataFrame) -> DataFrame:
    """Mean logged and corrected probability beside the default rate, per tenth of probability."""
    edges = F.array(*[F.lit(k / BINS) for k in range(1, BINS)])
    p, c, y = F.col("probability"), F.col("corrected"), F.col("label").cast("double")
    bins = scored.withColumn("bin", F.size(F.filter(edges, lambda edge: edge <= p))).groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(p).alias("mean_probability"), F.avg(c).alias("mean_corrected"),
        F.avg(y).alias("default_rate"), F.sum((p - y) ** 2).alias("_error"), F.sum((c - y) ** 2).alias("_corrected"))
    whole = Window.partitionBy()  # at most ten rows
    mean = lambda error: F.sum(error).over(whole) / F.sum("rows").over(whole)
    return bins.select("bin", "rows", "mean_probability", "mean_corrected", "default_rate",
                       mean("_error").alias("brier"), mean("_corrected").alias("brier_corrected"))


def calibration_check(spark: SparkSession, data_dir: str, correction_path: str | None = None) -> DataFrame:
    """Reliability of logged holdout probabilities, before and after a correction that is
    fitted on out-of-fold scores only and saved for use in pricing."""
    t = Tables(spark, data_dir)
    path = correction_path or job_dir(spark, "correction")
    return reliability(corrected(scored_set(t, "holdout"), scored_set(t, "oof"), path))


# --------------------------------------------------------------------------- fairness


def group_outcomes(scored: DataFrame, attributes: list[str], threshold: float) -> DataFrame:
    """Approval, error rates and mean scores per value of each attribute (NULL is a value)."""
    flagged, positive = F.col("probability") >= F.lit(threshold), F.col("label") == 1
    count = lambda condition: F.count(F.when(condition, F.lit(1)))
    groups = scored.select("label", "probability", F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("group_value")) for a in attributes
    ]))).groupBy("attribute", "group_value").agg(
        F.count(F.lit(1)).alias("rows"),
        (count(positive) / F.count(F.lit(1))).alias("positive_rate"),
        F.avg("probability").alias("mean_probability"),
        (count(~flagged) / F.count(F.lit(1))).alias("approval_rate"),
        F.try_divide(count(flagged & positive), count(positive)).alias("recall"),
        F.try_divide(count(flagged & ~positive), count(~positive)).alias("false_positive_rate"))
    # One row per attribute value by now.
    peers = Window.partitionBy("attribute")
    spread = lambda c: F.max(c).over(peers) - F.min(c).over(peers)
    return groups.select(
        "attribute", "group_value", "rows", "positive_rate", "mean_probability", "approval_rate",
        F.try_divide("approval_rate", F.max("approval_rate").over(peers)).alias("impact_ratio"),
        "recall", "false_positive_rate",
        F.greatest(spread("recall"), spread("false_positive_rate")).alias("odds_gap"))


def fairness_audit(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Disparate impact, equalized odds and calibration of logged holdout decisions."""
    t = Tables(spark, data_dir)
    decade = (F.floor(F.col("age_years") / 10) * 10).cast("int")
    people = with_application_features(t["application_train"]).withColumn("age_decade", decade).select(ID, *AUDITED)
    return group_outcomes(scored_set(t, "holdout").join(people, ID), AUDITED, threshold)


# --------------------------------------------------------------------------- confidence


def _divided(rng: np.random.Generator, drawn: np.ndarray, sizes: pd.Series) -> np.ndarray:
    """How the rows that each resample has drawn fall on parts of these sizes: one row per resample."""
    if not sizes.any():
        return np.zeros((len(drawn), len(sizes)), np.int64)
    return rng.multinomial(drawn, sizes / sizes.sum())


def _resampled(counts: DataFrame, threshold: float, resamples: int, seed: int) -> DataFrame:
    """(resample, roc_auc, average_precision, recall) of sets drawn with replacement.

    Distinct scores are cut into blocks in score order, and blocks into groups. Positives and
    negatives are first drawn for every group, then each group divides its own among its blocks,
    and each block among its scores, knowing how many rows lie above and below it. Only the
    groups' numbers go through the driver. Blocks follow from the data alone, so the draws do not
    depend on partitioning.
    """
    spark = counts.sparkSession
    ordered = running_sums(counts.withColumn("one", F.lit(1)), [], "score", ["one"]).select(
        "score", "pos", "neg", F.floor((F.col("cum_one") - 1) / SCORES_PER_BLOCK).cast("int").alias("block"))
    sums = [F.sum("pos").alias("pos"), F.sum("neg").alias("neg")]
    blocks = ordered.groupBy("block").agg(*sums).withColumn("group", F.floor(F.col("block") / BLOCKS_PER_GROUP))
    sizes = np.array([(r.pos, r.neg) for r in blocks.groupBy("group").agg(*sums).orderBy("group").collect()])
    schema = "resample int, concordant double, precision double, caught double, positives double, negatives double"
    if not len(sizes):
        drawn = spark.createDataFrame([], schema)
    else:
        share = sizes.ravel() / sizes.sum()
        totals = np.random.default_rng(seed).multinomial(sizes.sum(), share, resamples).reshape(resamples, -1, 2)
        shared = spark.sparkContext.broadcast(totals)

        def divide(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows, group = rows.sort_values("block"), int(key[0])
            rng, out = np.random.default_rng([seed, 1, group]), {"block": rows["block"].to_numpy()}
            for i, c in enumerate(["pos", "neg"]):
                own = _divided(rng, shared.value[:, group, i], rows[c])
                below = shared.value[:, :group, i].sum(axis=1)[:, None] + own.cumsum(axis=1) - own
                out |= {c: list(own.T), f"below_{c}": list(below.T)}
            return pd.DataFrame(out)

        def draw(key: tuple, rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
            rows, rng = rows.sort_values("score"), np.random.default_rng([seed, 0, int(key[0])])
            flagged, out, block = (rows["score"] >= threshold).to_numpy(), [], block.iloc[0]
            for begin in range(0, resamples, RESAMPLES_AT_ONCE):
                part = slice(begin, begin + RESAMPLES_AT_ONCE)
                all_pos, all_neg = shared.value[part].sum(axis=1).T
                pos, neg = (_divided(rng, block[c][part], rows[c]) for c in ("pos", "neg"))
                below_neg = block["below_neg"][part][:, None] + neg.cumsum(axis=1) - neg
                below_pos = block["below_pos"][part][:, None] + pos.cumsum(axis=1) - pos
                reached_pos = all_pos[:, None] - below_pos
                reached = reached_pos + all_neg[:, None] - below_neg
                out.append(pd.DataFrame({
                    "resample": np.arange(begin, begin + len(all_pos)),
                    "concordant": (pos * (below_neg + neg / 2)).sum(axis=1),
                    "precision": (pos * reached_pos / np.maximum(reached, 1)).sum(axis=1),
                    "caught": pos[:, flagged].sum(axis=1).astype(float),
                    "positives": all_pos.astype(float), "negatives": all_neg.astype(float)}))
            return pd.concat(out)

        divided = blocks.groupBy("group").applyInPandas(
            divide, "block int, pos array<bigint>, below_pos array<bigint>, neg array<bigint>, below_neg array<bigint>")
        drawn = ordered.groupBy("block").cogroup(divided.groupBy("block")).applyInPandas(draw, schema)
    sums = drawn.groupBy("resample", "positives", "negatives").agg(
        *[F.sum(c).alias(c) for c in ("concordant", "precision", "caught")])
    return sums.select(
        "resample", F.try_divide("concordant", F.col("positives") * F.col("negatives")).alias("roc_auc"),
        F.try_divide("precision", "positives").alias("average_precision"),
        F.try_divide("caught", "positives").alias("recall"))


def metric_intervals(scored: DataFrame, threshold: float, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """ROC-AUC, average precision and recall with bootstrap 95% intervals, one row each."""
    counts = ranking.score_counts(scored, [], "label", "probability").checkpoint(eager=True)
    recall: Column = F.try_divide(F.sum(F.when(F.col("score") >= threshold, F.col("pos")).otherwise(0)), F.sum("pos"))
    exact = {"roc_auc": ranking.roc_auc(counts, []), "average_precision": ranking.average_precision(counts, []),
             "recall": counts.agg(recall.alias("recall"))}
    values = reduce(DataFrame.union, [
        one.select(F.lit(i).alias("place"), F.lit(m).alias("metric"), F.col(m).alias("value"))
        for i, (m, one) in enumerate(exact.items())])
    bounds = _resampled(counts, threshold, resamples, seed).agg(*[
        F.percentile(m, F.array(F.lit(0.025), F.lit(0.975))).alias(m) for m in exact]).select(F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m)[0].alias("low"), F.col(m)[1].alias("high")) for m in exact])))
    known = F.col("value").isNotNull()
    return values.join(bounds, "metric").orderBy("place").select(
        "metric", "value", F.when(known, F.col("low")).alias("lower"), F.when(known, F.col("high")).alias("upper"))


def holdout_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far chance alone could move the holdout metrics of the logged scores."""
    scored = scored_set(Tables(spark, data_dir), "holdout")
    return metric_intervals(scored, DEFAULT_THRESHOLD)
