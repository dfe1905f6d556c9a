"""The weekly monitoring job: has the population moved so far that the model needs retraining?

A candidate model is fitted only when live scores have drifted. It is kept apart from the
deployed model, as a new version in a folder of candidates with its metrics in a ledger
beside it, until someone reviews it.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import drift as dr
from lendscope.operators import ranking
from lendscope.plans import drift, evaluation, modeling
from lendscope.session import job_dir
from lendscope.sources.sinks import commit_version, next_version, upsert_versioned
from lendscope.sources.tables import ID, Tables

NEEDS_LOOK = 0.3

REVIEW = ("current_rows bigint, distance double, retrain boolean, drift_share double, needs_look boolean, "
          "deployed_roc_auc double, candidate_cv_roc_auc double, candidate_holdout_roc_auc double, status string")


def live_drift(log: DataFrame, version: str = evaluation.EVALUATED_VERSION) -> tuple[int, float | None]:
    """Rows of the last seven days of live scores, and their distance from out-of-fold scores."""
    scores = log.filter((F.col("model_version") == version) & F.col("probability").isNotNull()).dropDuplicates(
        ["prediction_id"])
    live = F.col("source") == "live"
    latest = scores.filter(live).agg(F.max("scored_at").alias("latest"))
    recent = scores.filter(live).join(F.broadcast(latest), F.col("scored_at") > F.col("latest") - F.expr("INTERVAL 7 DAYS"))
    sides = recent.select("probability", F.lit("current").alias("side")).union(
        scores.filter(F.col("source") == "oof").select("probability", F.lit("baseline")))
    counts = sides.groupBy("probability", "side").agg(F.count(F.lit(1)).alias("n"))
    measured = dr.wasserstein(dr.side_counts(counts, [], "probability"), [], "probability").first()
    return measured.current_rows or 0, measured.distance


def train_candidate(t: Tables, path: str, recipe: modeling.Recipe = modeling.BOOSTED) -> tuple[float, float]:
    """Fit, evaluate and save a candidate under ``path``: (mean fold ROC-AUC, holdout ROC-AUC)."""
    data = modeling.model_data(t)
    validated = modeling.validate_and_fit(data, [recipe], [recipe])
    folds = t.spark.createDataFrame(validated.rows, modeling.CV_SCHEMA)
    cv = folds.agg(F.avg("roc_auc")).first()[0]
    version = next_version(t.spark, path)
    saved = os.path.join(path, f"v={version}")
    modeling.train_final(data, saved, recipe, validated)
    scored = modeling.Fitted(recipe, PipelineModel.load(saved)).score(data.holdout()).select(ID, "label", "probability")
    holdout = ranking.roc_auc(ranking.score_counts(scored, [], "label", "probability"), []).first().roc_auc
    upsert_versioned(t.spark.createDataFrame([(version, cv, holdout)],
                                             "version int, cv_roc_auc double, holdout_roc_auc double"),
                     os.path.join(path, "metrics"), ["version"])
    commit_version(t.spark, path, version)
    return cv, holdout


def retraining_review(spark: SparkSession, data_dir: str, candidates_path: str | None = None) -> DataFrame:
    """One row: how far live scores and applications drifted, and the candidate fitted if they did."""
    current_rows, distance = live_drift(Tables(spark, data_dir)["prediction_log"])
    retrain = distance is not None and distance >= dr.DRIFT_LIMIT
    share = drift.dataset_drift(spark, data_dir).first().drift_share
    deployed = evaluation.roc_auc(spark, data_dir).first().roc_auc
    cv = holdout = None
    if retrain:
        cv, holdout = train_candidate(Tables(spark, data_dir), candidates_path or job_dir(spark, "candidates"))
    return spark.createDataFrame(
        [(current_rows, distance, retrain, share, share is not None and share >= NEEDS_LOOK, deployed, cv, holdout,
          "awaiting_review" if retrain else "no_action")], REVIEW)
