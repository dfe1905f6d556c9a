"""Jobs that must fail loudly: landing without a declared column, a failed leakage
audit, and a store whose grain is broken."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lendscope.plans import features, quality
from lendscope.sources.landing import LandingError, land_all, landed as landed_table


def test_landing_fails_on_missing_declared_column(spark, data_root):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "column_descriptions.parquet"))
    table.drop("special").write.parquet(os.path.join(source, "column_descriptions.parquet"))
    with pytest.raises(LandingError, match="special"):
        land_all(spark, source, os.path.join(source, "landed"), ["column_descriptions"])


def test_landing_resumes_and_reports_the_same(spark, data_root):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "landed")
    source = os.path.join(data_root, "odd")
    first = sorted(land_all(spark, source, target, ["bureau", "prediction_log"]).collect())
    again = sorted(land_all(spark, source, target, ["bureau", "prediction_log"]).collect())
    assert first == again
    landed = landed_table(spark, target, "bureau")
    assert landed.count() == [r for r in first if r.table_name == "bureau"][0].row_count
    assert landed.filter(F.isnan("AMT_CREDIT_SUM_DEBT")).count() == 0


def test_future_date_audit_can_fail_the_job(spark, data_root):
    rows = quality.future_date_audit(spark, os.path.join(data_root, "sf0.01"))
    if all(r.passed for r in rows.collect()):
        pytest.skip("no future-dated rows in these tables")
    with pytest.raises(quality.AuditFailed):
        quality.future_date_audit(spark, os.path.join(data_root, "sf0.01"), fail=True)


def test_feature_matrix_grain_check(spark):
    applications = spark.createDataFrame([(1,), (2,)], "SK_ID_CURR bigint")
    # History that holds an applicant twice adds a row in the join.
    history = spark.createDataFrame([(1, 5), (1, 6)], "SK_ID_CURR bigint, loans int")
    with pytest.raises(features.GrainBroken):
        features.matrix_grain(applications, applications.join(history, "SK_ID_CURR", "left"))
    assert features.matrix_grain(applications, applications.join(history.limit(1), "SK_ID_CURR", "left")).first().passed
