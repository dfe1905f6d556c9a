"""Loan accounts, status moves and earlier loans as examples, on cases worked by hand."""

import pytest

from lendscope.plans.loans import ledger, loan_examples, migration
from lendscope.sources.tables import RAW_SCHEMAS


def _table(spark, name, rows):
    """Rows given as dicts; all other columns are NULL."""
    columns = [c.split(" ")[0] for c in RAW_SCHEMAS[name].split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], RAW_SCHEMAS[name])


def _payment(loan, number, due_day, due, day, paid, applicant=1):
    return {"SK_ID_PREV": loan, "SK_ID_CURR": applicant, "NUM_INSTALMENT_VERSION": 1.0, "NUM_INSTALMENT_NUMBER": number,
            "DAYS_INSTALMENT": due_day, "AMT_INSTALMENT": due, "DAYS_ENTRY_PAYMENT": day, "AMT_PAYMENT": paid}


def test_partial_payments_settle_an_instalment(spark):
    late = _payment(1, 1, -50.0, 100.0, -45.0, 40.0)
    payments = _table(spark, "installments_payments", [
        _payment(1, 1, -50.0, 100.0, -55.0, 60.0), late, late,   # settled late; the repeated row counts once
        _payment(1, 2, -20.0, 100.0, -20.0, 99.9999),            # settled but for rounding
        _payment(1, 3, -10.0, 100.0, -9.0, 30.0), _payment(1, 3, -10.0, 100.0, 5.0, 70.0),  # paid after day 0
        _payment(2, 1, -10.0, 0.0, None, None)])
    loans = _table(spark, "previous_application", [{"SK_ID_PREV": 1, "DAYS_TERMINATION": 365243.0}])
    one, two = sorted(ledger(payments, loans).collect())
    assert (one.instalments, one.settled_late, one.unsettled, one.termination_day) == (3, 1, 1, None)
    assert (one.amount_due, one.amount_paid, one.amount_owed) == pytest.approx((300.0, 229.9999, 70.0))
    assert tuple(two) == (2, 1, 0, 0, 0.0, 0.0, 0.0, None)


def test_status_moves(spark):
    rows = [(1, -5, "0"), (1, -4, "1"), (1, -4, "C"), (1, -3, "0"), (1, -1, "5"), (2, -2, "0"), (2, -1, "0"), (2, 0, "?")]
    got = {(r.from_status, r.to_status): r for r in migration(
        spark.createDataFrame(rows + rows, "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string")).collect()}
    assert len(got) == 64
    assert {k: r.moves for k, r in got.items() if r.moves} == {("0", "1"): 1, ("1", "0"): 1, ("0", "0"): 1}
    assert got["0", "1"].share == 0.5 and got["5", "5"].share == 1.0
    for status in "XC012345":
        assert sum(r.share_12_months for (f, _), r in got.items() if f == status) == pytest.approx(1.0)


def test_examples_know_nothing_of_the_decision_day_or_later(spark):
    loan = {"SK_ID_PREV": 10, "SK_ID_CURR": 1, "NAME_CONTRACT_STATUS": "Approved", "DAYS_DECISION": -100, "AMT_APPLICATION": 5.0}
    loans = [loan, loan | {"SK_ID_PREV": 11, "NAME_CONTRACT_STATUS": "Refused", "DAYS_DECISION": -101}]
    credits = [{"SK_ID_BUREAU": 1, "SK_ID_CURR": 1, "DAYS_CREDIT": -200, "DAYS_ENDDATE_FACT": -100.0},
               {"SK_ID_BUREAU": 2, "SK_ID_CURR": 1, "DAYS_CREDIT": -200, "DAYS_ENDDATE_FACT": -150.0}]
    payments = [_payment(9, 1, -101.0, 5.0, -50.0, 5.0), _payment(9, 2, -102.0, 5.0, -102.0, 5.0),
                _payment(10, 1, -110.0, 5.0, None, None), _payment(10, 4, -90.0, 5.0, -90.0, 5.0)]
    later_loans = [loan | {"SK_ID_PREV": 12, "NAME_CONTRACT_STATUS": "Refused"}]
    later_credits = [{"SK_ID_BUREAU": 3, "SK_ID_CURR": 1, "DAYS_CREDIT": -100}]
    later_payments = [_payment(9, 3, -100.0, 5.0, None, None)]
    for more in (False, True):
        got = loan_examples(
            _table(spark, "previous_application", loans + later_loans * more), _table(spark, "bureau", credits + later_credits * more),
            _table(spark, "installments_payments", payments + later_payments * more)).collect()
        assert [tuple(r) for r in got] == [(10, 1, 5.0, 1, 1, 2, 1, 2, 1, 1)]
