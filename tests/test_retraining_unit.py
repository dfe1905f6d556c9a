"""Live drift on small logs, and a candidate that is saved beside its metrics."""

import os
from datetime import datetime, timedelta

import pytest

from lendscope.plans import retraining
from lendscope.sources.tables import Tables

LOG = "prediction_id string, model_version string, source string, scored_at timestamp, probability double"


def test_live_drift_compares_the_last_seven_days(spark):
    end = datetime(2024, 5, 20, 12)
    live = [("a", 0, 0.6), ("a", 0, 0.6), ("b", 6.9, 0.8), ("c", 7, 0.0), ("d", 1, None)]
    rows = [(i, "v2", "live", end - timedelta(days=age), p) for i, age, p in live]
    rows += [("e", "v2", "oof", end, 0.2), ("f", "v2", "oof", end, 0.4), ("g", "v1", "live", end, 0.0)]
    # The sides lie 0.4 apart; the baseline's standard deviation is 0.1.
    assert retraining.live_drift(spark.createDataFrame(rows, LOG)) == (2, pytest.approx(4.0))
    assert retraining.live_drift(spark.createDataFrame([], LOG)) == (0, None)
