"""Continuous scoring of requests as they arrive.

The request stream (declared schema) holds copies of requests, some arriving days
late. Each micro-batch leaves out the requests that already have a result, looked up
among the results of the same span of event time; so each request is scored once,
however late it is, and the stream keeps no state. The rest is scored with the current model: 'score' requests look up the
feature store, 'apply' requests are validated and mapped from their form. Invalid
requests are quarantined with their reasons. Results are appended per
micro-batch exactly once (``sinks.commit_batch``), and the query checkpoint lets
a stopped run resume without loss or repeats. The model is looked up again
before every micro-batch, so a newly saved version takes over between batches.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import DEFAULT_THRESHOLD, decide
from lendscope.plans import modeling
from lendscope.plans.scoring import predict, score_applications
from lendscope.plans.store import build_store, lookup
from lendscope.session import job_dir
from lendscope.sources.sinks import commit_batch, commit_version, current_version, next_version, read_batches
from lendscope.sources.tables import ID, Tables
from lendscope.streaming.sources import read_stream

RESULT_SCHEMA = (
    "request_id string, kind string, event_time timestamp, SK_ID_CURR bigint, probability double, "
    "is_high_risk boolean, threshold double, error string"
)
QUARANTINE_SCHEMA = "request_id string, received_at timestamp, payload string, reasons array<string>"


class ModelRegistry:
    """Saved models as versions of one folder; the highest committed version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._version: int | None = None
        self._model: PipelineModel | None = None

    def publish(self, model: PipelineModel) -> int:
        version = next_version(self.spark, self.path)
        model.save(os.path.join(self.path, f"v={version}"))
        commit_version(self.spark, self.path, version)
        return version

    def current(self) -> PipelineModel:
        version = current_version(self.spark, self.path)
        if version is None:
            raise RuntimeError(f"no model saved under {self.path}")
        if version != self._version:
            self._model = PipelineModel.load(os.path.join(self.path, f"v={version}"))
            self._version = version
        return self._model


def score_micro_batch(batch: DataFrame, model: PipelineModel, store: DataFrame,
                      threshold: float = DEFAULT_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """(results, quarantined) for one micro-batch of requests."""
    known = batch.filter(F.col("kind") == "score")
    found = lookup(store, known.select(ID).filter(F.col(ID).isNotNull()))
    scored = predict(model, found.filter(F.col("found")).drop("found")).select(ID, "probability")
    known_out = known.join(scored, ID, "left").select(
        "request_id", "kind", "event_time", ID, "probability",
        decide("probability", threshold).alias("is_high_risk"),
        F.lit(float(threshold)).alias("threshold"),
        F.when(F.col("probability").isNull(), F.lit("not_found")).alias("error"),
    )
    apply = batch.filter(F.col("kind") == "apply")
    applied = score_applications(model, apply, threshold)
    apply_out = apply.select("request_id", "kind", "event_time", ID, "received_at", "payload").join(
        applied, "request_id")
    results = known_out.unionByName(apply_out.select(
        "request_id", "kind", "event_time", ID, "probability", "is_high_risk", "threshold",
        F.when(~F.col("valid"), F.lit("invalid")).alias("error"),
    ))
    quarantined = apply_out.filter(~F.col("valid")).select("request_id", "received_at", "payload", "reasons")
    return results, quarantined


def unanswered(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Requests without a result yet. Copies of a request carry the same event time, so only
    results from the requests' own span of time are read."""
    low, high = requests.agg(F.min("event_time"), F.max("event_time")).first()
    if low is None:
        return requests
    answered = results.filter(F.col("event_time").between(F.lit(low), F.lit(high))).select("request_id")
    return requests.join(answered, "request_id", "left_anti")


def run_score_stream(spark: SparkSession, data_dir: str, registry: ModelRegistry, store: DataFrame,
                     output_path: str, checkpoint_path: str, source_path: str | None = None,
                     max_files_per_trigger: int | None = None) -> None:
    """Process every request available now, then stop; rerun to pick up new arrivals."""
    requests = read_stream(spark, data_dir, "score_requests", max_files_per_trigger, source_path)

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = unanswered(batch.dropDuplicates(["request_id"]), stream_results(spark, output_path)).persist()
        try:
            results, quarantined = score_micro_batch(fresh, registry.current(), store)
            commit_batch(quarantined, os.path.join(output_path, "quarantine"), batch_id)
            commit_batch(results, os.path.join(output_path, "results"), batch_id)
        finally:
            fresh.unpersist()

    query = (requests.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_results(spark: SparkSession, output_path: str) -> DataFrame:
    return read_batches(spark, os.path.join(output_path, "results"), RESULT_SCHEMA)


def quarantined_requests(spark: SparkSession, output_path: str) -> DataFrame:
    return read_batches(spark, os.path.join(output_path, "quarantine"), QUARANTINE_SCHEMA)


def score_stream(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Score the request table read as a stream; returns the appended results."""
    t = Tables(spark, data_dir)
    base = work_path or job_dir(spark, "score_stream")
    store = build_store(t, os.path.join(base, "store"))
    registry = ModelRegistry(spark, os.path.join(base, "models"))
    if current_version(spark, registry.path) is None:
        data = modeling.model_data(t)
        registry.publish(modeling.fit(modeling.BOOSTED, data.development(), data.numeric, data.categorical).model)
    run_score_stream(spark, data_dir, registry, store, os.path.join(base, "output"), os.path.join(base, "checkpoint"))
    return stream_results(spark, os.path.join(base, "output"))


