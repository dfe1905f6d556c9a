"""The same results under different shuffle partition counts."""

import os

import pytest

from lendscope.plans import evaluation, features, quality


@pytest.mark.parametrize("job", [features.historical_features, quality.column_profile, evaluation.roc_auc])
def test_partition_count_does_not_change_results(spark, data_root, job):
    data_dir = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("2", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            rows = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in job(spark, data_dir).collect())
            results.append(rows)
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("job", [features.historical_features, features.training_feature_matrix,
                                 quality.column_profile, evaluation.threshold_sweep])
def test_no_python_in_the_plan(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
