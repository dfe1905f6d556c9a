"""Rows that arrive in pieces give the results of all rows together."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lendscope.plans import features
from lendscope.sources.tables import Tables
from lendscope.streaming.history_features import current_features, history_stream, update_history
from lendscope.streaming.windowed_drift import run_windowed_counts, stored_counts

HISTORY = ["bureau", "bureau_balance", "previous_application", "installments_payments", "pos_cash_balance",
           "credit_card_balance"]


def by_id(df):
    # NULL becomes an impossible number, so that approximate comparison takes it.
    return {r[0]: [-1e99 if x is None else x for x in r[1:]] for r in df.collect()}


def equal(found, expected):
    return found.keys() == expected.keys() and all(found[i] == pytest.approx(expected[i], rel=1e-9) for i in expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_arriving_history_equals_a_full_rebuild(spark, data_root, folder):
    source = Tables(spark, os.path.join(data_root, folder))
    data_dir, path = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    applicants = features.spine(source)

    def arrive(name, part):
        source.raw(name).filter(F.pmod(F.xxhash64("*"), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(
            os.path.join(data_dir, f"{name}.parquet"))

    def rebuilt():
        return features.attach_history(applicants, features.history_rollup(
            features.history_contributions(Tables(spark, data_dir)))).select(features.ID, *features.HISTORY_FEATURES)

    # Monthly rows come before most of the credits they name.
    for name in HISTORY:
        arrive(name, 0)
    update_history(history_stream(spark, data_dir), applicants, path)
    assert equal(by_id(current_features(spark, path)), by_id(rebuilt()))
    arrive("bureau_balance", 1)
    update_history(history_stream(spark, data_dir), applicants, path)
    for name in HISTORY:
        if name != "bureau_balance":
            arrive(name, 1)
    for _ in range(2):  # the second run finds nothing new
        update_history(history_stream(spark, data_dir), applicants, path)
        assert equal(by_id(current_features(spark, path)), by_id(rebuilt()))


def test_scores_fed_weeks_apart_count_once(spark):
    source, path = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def arrive(rows):
        spark.createDataFrame(
            [(i, 1, "v2", side, f"2026-03-{day:02} 12:00:00", p, 0.5) for i, side, day, p in rows],
            "prediction_id bigint, SK_ID_CURR bigint, model_version string, source string, scored_at string, "
            "probability double, threshold double",
        ).withColumn("scored_at", F.to_timestamp("scored_at")).coalesce(1).write.mode("append").parquet(source)
        run_windowed_counts(spark, "", path, source)

    # Made-up scores: later files repeat rows of weeks before, and bring late ones.
    arrive([(1, "oof", 2, 0.25), (2, "live", 3, 0.5), (2, "live", 3, 0.5)])
    arrive([(3, "live", 17, 0.5), (2, "live", 3, 0.5)])
    arrive([(4, "live", 4, 0.5), (1, "oof", 2, 0.25), (3, "live", 17, 0.5), (5, "live", 30, None)])
    counts = {(r.side, r.window_start and r.window_start.day, r.bucket): (r.n, r.s1) for r in stored_counts(spark, path).collect()}
    assert counts == {("baseline", None, 250): (1, 0.25), ("current", 2, 500): (2, 1.0), ("current", 16, 500): (1, 0.5)}
