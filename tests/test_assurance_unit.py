"""Calibration, fairness, confidence and recency on small tables built here."""

import numpy as np
import pytest

from lendscope.plans import assurance, recency

SCORED = "SK_ID_CURR bigint, label bigint, probability double"


def test_correction_pools_and_interpolates(spark, tmp_path):
    reference = spark.createDataFrame([(1, 0, 0.1), (2, 1, 0.2), (3, 0, 0.3)], SCORED)
    scored = spark.createDataFrame([(4, 1, 0.05), (5, 0, 0.15), (6, 1, 0.9), (7, 0, 1.0)], SCORED)
    fixed = assurance.corrected(scored, reference, str(tmp_path / "a"))
    assert [r.corrected for r in fixed.orderBy("SK_ID_CURR").collect()] == pytest.approx([0.0, 0.25, 0.5, 0.5])
    bins = {r.bin: r for r in assurance.reliability(fixed).collect()}
    assert {k: r.rows for k, r in bins.items()} == {0: 1, 1: 1, 9: 2}
    assert bins[9].brier == pytest.approx((0.95**2 + 0.15**2 + 0.1**2 + 1) / 4)
    assert bins[0].brier_corrected == pytest.approx((1 + 0.0625 + 0.25 + 0.25) / 4)


def test_no_reference_scores_leave_corrections_null(spark, tmp_path):
    scored = spark.createDataFrame([(4, 1, 0.7)], SCORED)
    row = assurance.reliability(assurance.corrected(scored, scored.limit(0), str(tmp_path / "a"))).first()
    assert (row.bin, row.mean_corrected, row.brier_corrected) == (7, None, None)


def test_group_outcomes(spark):
    rows = [(1, 0.9, "a"), (1, 0.1, "a"), (0, 0.9, "a"), (0, 0.2, "a"), (0, 0.3, "b"), (0, 0.1, None)]
    scored = spark.createDataFrame(rows, "label bigint, probability double, kind string")
    got = {r.group_value: r for r in assurance.group_outcomes(scored, ["kind"], 0.5).collect()}
    a, b = got["a"], got["b"]
    assert (a.rows, a.approval_rate, a.impact_ratio, a.recall, a.false_positive_rate) == (4, 0.5, 0.5, 0.5, 0.5)
    assert (b.impact_ratio, b.recall, b.false_positive_rate) == (1.0, None, 0.0)
    assert {r.odds_gap for r in got.values()} == {0.5} and sum(r.rows for r in got.values()) == 6


def _metrics(label, score, threshold):
    pos, neg = score[label == 1], score[label == 0]
    auc = ((pos[:, None] > neg).mean() + (pos[:, None] == neg).mean() / 2)
    steps = [((pos == s).sum() / len(pos)) * (pos >= s).sum() / (score >= s).sum() for s in np.unique(pos)]
    return auc, sum(steps), (pos >= threshold).mean()


def test_intervals_match_row_by_row_resampling(spark, monkeypatch):
    rng = np.random.default_rng(3)
    label = (rng.random(150) < 0.3).astype(int)
    score = np.round(np.clip(rng.normal(0.4 + 0.15 * label, 0.2), 0, 1), 2)
    scored = spark.createDataFrame([(i, int(y), float(p)) for i, (y, p) in enumerate(zip(label, score))], SCORED)
    monkeypatch.setattr(assurance, "SCORES_PER_BLOCK", 7)
    monkeypatch.setattr(assurance, "BLOCKS_PER_GROUP", 3)
    got = assurance.metric_intervals(scored, 0.485).collect()
    again = assurance.metric_intervals(scored.repartition(5), 0.485).collect()
    draws = np.array([_metrics(label[i], score[i], 0.485) for i in rng.integers(0, 150, (4000, 150))])
    for row, same, value, column in zip(got, again, _metrics(label, score, 0.485), draws.T):
        assert row.value == pytest.approx(value)
        assert np.quantile(column, 0.01) <= row.lower <= np.quantile(column, 0.04)
        assert np.quantile(column, 0.96) <= row.upper <= np.quantile(column, 0.99)
        assert (row.lower, row.upper) == pytest.approx((same.lower, same.upper), abs=1e-12)


def test_intervals_of_nothing_are_null(spark):
    rows = assurance.metric_intervals(spark.createDataFrame([], SCORED), 0.5).collect()
    assert [(r.metric, r.value, r.lower, r.upper) for r in rows] == [
        (m, None, None, None) for m in ("roc_auc", "average_precision", "recall")]


def test_recent_history(spark):
    late = recency.lateness(spark.createDataFrame(
        [(1, -365.0, -360.0), (1, -20.0, None), (1, -366.0, -366.0), (1, -3.0, 2.0)],
        "SK_ID_CURR bigint, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double"))
    monthly = "SK_ID_CURR bigint, MONTHS_BALANCE bigint, SK_DPD bigint"
    months = recency.past_due_months(
        spark.createDataFrame([(10, 1), (10, 1)], "SK_ID_BUREAU bigint, SK_ID_CURR bigint"),
        spark.createDataFrame([(10, -5, "2"), (10, -4, "0"), (99, -1, "5")],
                              "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string"),
        spark.createDataFrame([(1, -7, 3), (1, -6, 1), (1, -6, 1), (1, 1, 9)], monthly),
        spark.createDataFrame([(1, -2, 4), (1, -3, 0)], monthly))
    people = spark.createDataFrame([(1,), (2,)], "SK_ID_CURR bigint")
    rows = recency.with_recent_history(people, late, months).orderBy("SK_ID_CURR").collect()
    assert [tuple(r) for r in rows] == [(1, 0.5, 0.0, 4, 2, 3), (2, None, None, 0, None, 0)]
