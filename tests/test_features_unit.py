"""Hand-computed history and application features on small tables built here."""

import math

import pytest
from pyspark.sql import functions as F

from lendscope.functions.columns import safe_divide
from lendscope.plans import features as fx


@pytest.fixture(scope="module")
def history(spark):
    """Applicant 7 borrows elsewhere and by card, 8 at this lender, 9 not at all."""
    bureau = spark.createDataFrame(
        [(31, 7, "Active", 8000.0, 2000.0, 0, 2), (32, 7, "Active", 4000.0, None, 45, 0),
         (33, 7, "Sold", None, 1000.0, 0, 0), (34, 8, "Closed", 0.0, 0.0, 0, 0)],
        "SK_ID_BUREAU bigint, SK_ID_CURR bigint, CREDIT_ACTIVE string, AMT_CREDIT_SUM double, "
        "AMT_CREDIT_SUM_DEBT double, CREDIT_DAY_OVERDUE bigint, CNT_CREDIT_PROLONG bigint")
    balance = spark.createDataFrame([(31, "3"), (31, "3"), (32, "X"), (33, "5"), (34, "0"), (77, "2")],
                                    "SK_ID_BUREAU bigint, STATUS string")
    previous = spark.createDataFrame(
        [(8, "Refused", 1000.0, 4000.0), (8, "Refused", 3000.0, 0.0), (8, "Canceled", 600.0, 800.0)],
        "SK_ID_CURR bigint, NAME_CONTRACT_STATUS string, AMT_APPLICATION double, AMT_CREDIT double")
    installments = spark.createDataFrame(
        [(8, -30.0, -30.0, 200.0, 50.0), (8, -60.0, -59.0, 400.0, 400.0), (8, -90.0, None, 100.0, None),
         (8, -10.0, -1.0, 0.0, 70.0)],
        "SK_ID_CURR bigint, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, "
        "AMT_PAYMENT double")
    pos = spark.createDataFrame([(7, 3), (7, None)], "SK_ID_CURR bigint, SK_DPD bigint")
    card = spark.createDataFrame([(7, 300.0, 400.0, 0), (7, 100.0, 0.0, 8)],
                                 "SK_ID_CURR bigint, AMT_BALANCE double, AMT_CREDIT_LIMIT_ACTUAL double, SK_DPD bigint")
    sources = [
        fx.bureau_contribution(bureau), fx.bad_month_contribution(bureau, balance), fx.previous_contribution(previous),
        fx.installment_contribution(installments), fx.pos_contribution(pos), fx.card_contribution(card),
    ]
    applicants = spark.createDataFrame([(7,), (8,), (9,)], "SK_ID_CURR bigint")
    rows = fx.attach_history(applicants, fx.history_rollup(sources)).collect()
    assert len(rows) == 3
    return {r.SK_ID_CURR: r.asDict() for r in rows}


BORROWER_ELSEWHERE = {
    "bureau_credit_count": 3, "bureau_active_credit_count": 2, "bureau_total_credit_sum": 12000.0,
    "bureau_total_debt_sum": 3000.0, "bureau_debt_to_credit_ratio": 0.25, "bureau_max_days_overdue": 45,
    "bureau_credit_prolong_count": 2, "bureau_balance_bad_month_count": 3, "prev_application_count": 0,
    "prev_refused_rate": None, "pos_max_dpd": 3, "cc_max_dpd": 8, "cc_mean_utilization": 0.75,
}
RETURNING_CUSTOMER = {
    "bureau_credit_count": 1, "bureau_debt_to_credit_ratio": None, "bureau_balance_bad_month_count": 0,
    "prev_application_count": 3, "prev_refused_count": 2, "prev_refused_rate": 2 / 3, "prev_mean_credit": 1600.0,
    "prev_max_credit": 4000.0, "prev_application_to_credit_ratio": 0.5, "installment_count": 4,
    "late_payment_count": 2, "late_payment_rate": 0.5, "mean_payment_ratio": 0.625, "pos_max_dpd": None,
}


@pytest.mark.parametrize("applicant, expected", [(7, BORROWER_ELSEWHERE), (8, RETURNING_CUSTOMER)])
def test_history_features(history, applicant, expected):
    got = history[applicant]
    for name, value in expected.items():
        assert got[name] == (value if value is None else pytest.approx(value)), name


def test_without_history_only_counts_are_zero(history):
    known = {name: value for name, value in history[9].items() if value is not None}
    assert known == {"SK_ID_CURR": 9} | dict.fromkeys(fx.ZERO_FILLED, 0)


def test_application_features(spark):
    apps = spark.createDataFrame(
        [("worker", 90000.0, 120000.0, 4500.0, 72000.0, -7305, -1461),
         ("pensioner", 50000.0, 0.0, None, 25000.0, -25000, 365243),
         ("unstated", 0.0, 40000.0, 800.0, 10.0, -14610, None)],
        "who string, AMT_CREDIT double, AMT_INCOME_TOTAL double, AMT_ANNUITY double, AMT_GOODS_PRICE double, "
        "DAYS_BIRTH bigint, DAYS_EMPLOYED bigint")
    columns = ["credit_to_income", "annuity_to_income", "credit_to_annuity", "goods_price_to_credit",
               "employment_years", "employment_to_age_ratio", "is_employment_unknown"]
    got = {r.who: [r[c] for c in columns] for r in fx.with_application_features(apps).collect()}
    assert got["worker"] == pytest.approx([0.75, 0.0375, 20.0, 0.8, 4.0, 0.2, 0])
    assert got["pensioner"] == [None, None, None, 0.5, None, None, 1]
    assert got["unstated"] == [0.0, 0.02, 0.0, None, None, None, 0]


def test_safe_divide(spark):
    cases = [(7.0, -4.0, -1.75), (0.0, 3.0, 0.0), (5.0, 0.0, None), (0.0, 0.0, None), (5.0, None, None),
             (None, 5.0, None), (float("nan"), 2.0, None), (1e300, 1e-300, None)]
    df = spark.createDataFrame(cases, "n double, d double, expected double")
    assert [r.q for r in df.select(safe_divide("n", "d").alias("q")).collect()] == [c[2] for c in cases]


def test_label_never_read(spark):
    apps = spark.createDataFrame([(1, 1, 10.0, 5.0, 1.0, 1.0, -100, -10)],
                                 "SK_ID_CURR bigint, TARGET bigint, AMT_CREDIT double, AMT_INCOME_TOTAL double, "
                                 "AMT_ANNUITY double, AMT_GOODS_PRICE double, DAYS_BIRTH bigint, DAYS_EMPLOYED bigint")
    a = fx.with_application_features(apps).drop("TARGET").first()
    b = fx.with_application_features(apps.withColumn("TARGET", F.lit(0).cast("bigint"))).drop("TARGET").first()
    assert a == b
    assert not any(isinstance(v, float) and math.isinf(v) for v in a)
