"""Evaluation and error analysis of logged scores.

Every job here reads a *scored set*: prediction-log rows of one model version and
source with a probability, exact repeats counted once, the latest score per
applicant (ties to the largest prediction id), joined to the training label.
Metrics are aggregations over that set; ranking metrics go through counts per
distinct score (``operators.ranking``).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import DEFAULT_THRESHOLD, decide as decide_expr
from lendscope.operators import ranking
from lendscope.operators.correlation import pairwise_correlations
from lendscope.plans.features import feature_matrix, with_application_features
from lendscope.session import job_dir
from lendscope.sources.sinks import upsert_versioned, write_delimited
from lendscope.sources.tables import ID, LABEL, Tables

EVALUATED_VERSION = "v2"
ANALYSIS_THRESHOLD = 0.5
SWEEP_GRID = [k / 100 for k in range(5, 96)]
RECALL_FLOOR = 0.70
RECALL_FLOOR_GRID = [k / 1000 for k in range(300, 551, 5)]

# Columns shown beside each scored applicant in error analysis.
EXPLANATORY_COLUMNS = [
    "AMT_INCOME_TOTAL",
    "AMT_CREDIT",
    "credit_to_income",
    "age_years",
    "employment_years",
    "EXT_SOURCE_1",
    "EXT_SOURCE_2",
    "EXT_SOURCE_3",
]

# Features whose correlation with the label is reported.
CORRELATION_FEATURES = [
    "AMT_INCOME_TOTAL",
    "AMT_CREDIT",
    "credit_to_income",
    "age_years",
    "employment_years",
    "EXT_SOURCE_1",
    "EXT_SOURCE_2",
    "EXT_SOURCE_3",
    "prev_refused_rate",
    "late_payment_rate",
    "bureau_debt_to_credit_ratio",
    "cc_mean_utilization",
]


def latest_scores(log: DataFrame, keys: list[str]) -> DataFrame:
    """Latest non-NULL probability per key; exact repeats collapse into one row."""
    rows = log.filter(F.col("probability").isNotNull())
    return ranking.latest_per_key(rows, keys, "scored_at", "prediction_id", ["probability", "threshold"])


def scored_set(t: Tables, source: str, version: str = EVALUATED_VERSION) -> DataFrame:
    """(SK_ID_CURR, label, probability) of one model version and source."""
    log = t["prediction_log"].filter((F.col("model_version") == version) & (F.col("source") == source))
    latest = latest_scores(log, [ID])
    labels = t["application_train"].select(ID, F.col(LABEL).alias("label"))
    return latest.join(labels, ID, "inner").select(ID, "label", "probability")


def _scored(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return scored_set(Tables(spark, data_dir), source)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC of logged holdout scores."""
    counts = ranking.score_counts(_scored(spark, data_dir, "holdout"), [], "label", "probability")
    return ranking.roc_auc(counts, [])


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of logged holdout scores."""
    counts = ranking.score_counts(_scored(spark, data_dir, "holdout"), [], "label", "probability")
    return ranking.average_precision(counts, [])


def confusion_metrics(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Confusion counts and rates of logged holdout scores at the chosen threshold."""
    out = ranking.confusion(_scored(spark, data_dir, "holdout"), [], "label", "probability", threshold)
    return out.select("threshold", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "flagged_rate")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and flagged share of out-of-fold scores over a grid."""
    counts = ranking.score_counts(_scored(spark, data_dir, "oof"), [], "label", "probability")
    return ranking.threshold_table(counts, [], SWEEP_GRID).select(
        "threshold", "flagged", "tp", "precision", "recall", "f1", "flagged_rate"
    )


def choose_threshold(table: DataFrame, floor: float = RECALL_FLOOR) -> DataFrame:
    """The largest threshold whose recall reaches ``floor``; no row when none does."""
    ok = table.filter(F.col("recall") >= F.lit(floor))
    return ok.agg(F.max_by(F.struct("threshold", "precision", "recall", "f1", "flagged_rate"),
                           F.col("threshold")).alias("c")).filter(F.col("c").isNotNull()).select("c.*")


def recall_floor_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operating threshold chosen on out-of-fold scores only."""
    counts = ranking.score_counts(_scored(spark, data_dir, "oof"), [], "label", "probability")
    return choose_threshold(ranking.threshold_table(counts, [], RECALL_FLOOR_GRID))


def _analysis_rows(t: Tables) -> DataFrame:
    scored = scored_set(t, "holdout")
    apps = with_application_features(t["application_train"]).select(ID, "CODE_GENDER", *EXPLANATORY_COLUMNS)
    return scored.join(apps, ID, "inner")


def prediction_analysis(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Per holdout applicant: label, probability, prediction at 0.5 and explanatory
    columns; also written as delimited text with a header."""
    rows = _analysis_rows(Tables(spark, data_dir)).select(
        ID,
        F.col("label").alias("y_true"),
        F.col("probability").alias("y_probability"),
        (F.col("probability") >= F.lit(ANALYSIS_THRESHOLD)).cast("int").alias("y_pred"),
        *EXPLANATORY_COLUMNS,
    )
    path = output_path or job_dir(spark, "prediction_analysis")
    write_delimited(rows, path)
    return spark.read.schema(rows.schema).option("header", True).csv(path)


def _cohort() -> F.Column:
    flagged = F.col("probability") >= F.lit(ANALYSIS_THRESHOLD)
    positive = F.col("label") == 1
    return (F.when(flagged & positive, "TP").when(flagged & ~positive, "FP")
            .when(~flagged & positive, "FN").otherwise("TN"))


def error_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """FP against TN and FN against TP: sizes, error rate and mean feature differences."""
    rows = _analysis_rows(Tables(spark, data_dir)).withColumn("cohort", _cohort())
    long = rows.select("cohort", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in EXPLANATORY_COLUMNS
    ])).alias("x")).select("cohort", "x.*")
    per = long.groupBy("feature").agg(*[
        agg for cohort in ["TP", "FP", "TN", "FN"] for agg in (
            F.count(F.when(F.col("cohort") == cohort, F.lit(1))).alias(f"n_{cohort}"),
            F.avg(F.when(F.col("cohort") == cohort, F.col("v"))).alias(f"mean_{cohort}"),
        )
    ])
    parts = []
    for name, err, other in [("fp_vs_tn", "FP", "TN"), ("fn_vs_tp", "FN", "TP")]:
        parts.append(per.select(
            F.lit(name).alias("comparison"), "feature",
            F.col(f"n_{err}").alias("error_rows"), F.col(f"n_{other}").alias("other_rows"),
            F.when(F.col(f"n_{err}") + F.col(f"n_{other}") > 0,
                   F.col(f"n_{err}") / (F.col(f"n_{err}") + F.col(f"n_{other}"))).alias("error_rate"),
            F.col(f"mean_{err}").alias("error_mean"), F.col(f"mean_{other}").alias("other_mean"),
            (F.col(f"mean_{err}") - F.col(f"mean_{other}")).alias("mean_diff"),
        ))
    return reduce(lambda a, b: a.unionByName(b), parts)


def cohort_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histograms of probability and EXT_SOURCE_2 per confusion cohort."""
    rows = _analysis_rows(Tables(spark, data_dir)).withColumn("cohort", _cohort())
    long = rows.select("cohort", F.explode(F.array(
        F.struct(F.lit("probability").alias("measure"), F.col("probability").alias("v")),
        F.struct(F.lit("EXT_SOURCE_2").alias("measure"), F.col("EXT_SOURCE_2").cast("double").alias("v")),
    )).alias("x")).select("cohort", "x.*").filter(F.col("v").isNotNull())
    ranges = long.groupBy("measure", "cohort").agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                                                   F.count(F.lit(1)).alias("values"))
    ranges = ranges.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = long.join(ranges, ["measure", "cohort"]).withColumn(
        "bin",
        F.when(F.col("width") == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")).cast("int") + F.lit(1), F.lit(bins))
        ),
    )
    counts = binned.groupBy("measure", "cohort", "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = ranges.select("measure", "cohort", "lo", "width", "values",
                             F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = all_bins.join(counts, ["measure", "cohort", "bin"], "left")
    return out.select(
        "measure", "cohort", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.when(F.col("width") > 0,
               F.coalesce(F.col("count"), F.lit(0)) / (F.col("values") * F.col("width"))).alias("density"),
    )


def error_confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borderline versus confidently wrong errors at 0.5."""
    scored = _scored(spark, data_dir, "holdout")
    p = F.col("probability")
    flagged = p >= F.lit(ANALYSIS_THRESHOLD)
    err = (F.when(flagged & (F.col("label") == 0), "fp").when(~flagged & (F.col("label") == 1), "fn"))
    band = (F.when(err == "fp", F.when(p < 0.6, "borderline").when(p >= 0.8, "confident").otherwise("middle"))
            .otherwise(F.when(p >= 0.4, "borderline").when(p < 0.2, "confident").otherwise("middle")))
    errors = scored.withColumn("error_type", err).filter(F.col("error_type").isNotNull()).withColumn("band", band)
    counts = errors.groupBy("error_type").agg(*[
        F.count(F.when(F.col("band") == b, F.lit(1))).alias(b) for b in ["borderline", "middle", "confident"]
    ])
    types = scored.sparkSession.createDataFrame([("fp",), ("fn",)], "error_type string")
    full = types.join(counts, "error_type", "left").fillna(0, ["borderline", "middle", "confident"])
    total = F.col("borderline") + F.col("middle") + F.col("confident")
    return full.select("error_type", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(b).cast("bigint").alias("rows"),
                 F.when(total > 0, F.col(b) / total).alias("share"))
        for b in ["borderline", "middle", "confident"]
    ])).alias("x")).select("error_type", "x.*")


def subgroup_metrics(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per gender: size, positive rate, ROC-AUC, precision, recall and flagged share."""
    t = Tables(spark, data_dir)
    scored = scored_set(t, "holdout").join(
        t["application_train"].select(ID, F.col("CODE_GENDER").alias("gender")), ID
    ).filter(F.col("gender").isin("M", "F"))
    conf = ranking.confusion(scored, ["gender"], "label", "probability", threshold)
    auc = ranking.roc_auc(ranking.score_counts(scored, ["gender"], "label", "probability"), ["gender"])
    return conf.join(auc.select("gender", "roc_auc"), "gender", "left").select(
        "gender", F.col("rows").alias("n"),
        ((F.col("tp") + F.col("fn")) / F.col("rows")).alias("positive_rate"),
        "roc_auc", "precision", "recall", "flagged_rate",
    )


def decide(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk decision of every logged prediction at its own threshold (inclusive)."""
    log = Tables(spark, data_dir)["prediction_log"].dropDuplicates(["prediction_id"])
    return log.select("prediction_id", "probability", "threshold",
                      decide_expr("probability", "threshold").alias("is_high_risk"))


def leaderboard(t: Tables) -> DataFrame:
    """ROC-AUC and average precision per logged (model_version, source)."""
    latest = latest_scores(t["prediction_log"], ["model_version", "source", ID])
    labels = t["application_train"].select(ID, F.col(LABEL).alias("label"))
    scored = latest.join(labels, ID, "inner")
    by = ["model_version", "source"]
    counts = ranking.score_counts(scored, by, "label", "probability")
    auc = ranking.roc_auc(counts, by)
    ap = ranking.average_precision(counts, by).select(*by, "average_precision")
    return auc.join(ap, by).select(*by, "rows", "positives", "roc_auc", "average_precision")


def model_leaderboard(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Score each logged model version and source and upsert into the experiment ledger."""
    board = leaderboard(Tables(spark, data_dir)).checkpoint(eager=True)
    path = ledger_path or os.path.join(job_dir(spark, "ledger"), "experiments")
    upsert_versioned(board, path, ["model_version", "source"])
    return board


def label_correlation(rows: DataFrame, features: list[str]) -> DataFrame:
    """Pearson correlation of each feature with the label over the rows that have both."""
    measures = []
    for c in features:
        x = F.when(F.col(LABEL).isNotNull(), F.col(c).cast("double"))
        y = F.when(F.col(c).isNotNull(), F.col(LABEL).cast("double"))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        measures.append(F.struct(F.lit(c).alias("feature"), F.count(y).alias("rows"),
                                 F.when(varies, F.corr(x, y)).alias("r")))
    return rows.agg(F.array(*measures).alias("m")).select(F.inline("m"))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of chosen features with the default label."""
    t = Tables(spark, data_dir)
    return label_correlation(feature_matrix(t, t["application_train"]), CORRELATION_FEATURES)


def correlated_pairs(spark: SparkSession, data_dir: str, limit: float = 0.85, k: int = 10) -> DataFrame:
    """Top pairs of numeric feature-matrix columns with |r| above the limit."""
    t = Tables(spark, data_dir)
    fm = feature_matrix(t, t["application_train"])
    numeric = [f.name for f in fm.schema.fields
               if f.dataType.typeName() in ("long", "integer", "double", "float", "short", "byte")
               and f.name not in (ID, LABEL)]
    pairs = pairwise_correlations(fm, numeric).filter(F.col("r").isNotNull())
    kept = pairs.select("column_a", "column_b", F.abs("r").alias("abs_r")).filter(F.col("abs_r") > F.lit(limit))
    # Exact ties (|r| = 1 for linearly related columns) differ only by rounding noise;
    # ranking on |r| to 10 decimals lets them fall back to the name order.
    top = ranking.top_k(kept, k, [F.round("abs_r", 10).desc(), F.col("column_a"), F.col("column_b")])
    return top.select("rank", "column_a", "column_b", "abs_r")
