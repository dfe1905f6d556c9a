"""Jobs on loans already granted: their accounts, how statuses move, and what they teach about new ones.

Applicants, loans and instalments with very many rows are first reduced to one row per day or
month. Days and months are few, so the windows that follow stay small whatever the table's size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.sources.tables import ID, Tables

LOAN = "SK_ID_PREV"
#: Payments may miss the amount due by less than this and still settle it.
ROUNDING = 0.0005
#: Stands in DAYS_TERMINATION for a loan that has not ended.
NOT_ENDED = 365243

#: Payment statuses from the one that yields to all others to the one that wins: unknown, closed, then months past due.
STATUSES = ["X", "C", "0", "1", "2", "3", "4", "5"]

FIRST_INSTALMENTS = 3
DEFAULT_DAYS = 30


# --------------------------------------------------------------------------- accounts


def settled_instalments(payments: DataFrame) -> DataFrame:
    """One row per instalment: its keys, due, paid and settled_day, the first day by which payments cover it (or NULL).

    Rows repeated in full count once. A payment without amount or day, or after day 0, pays nothing.
    """
    keys = [LOAN, "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT"]
    valid = F.col("AMT_PAYMENT").isNotNull() & (F.col("DAYS_ENTRY_PAYMENT") <= 0)
    by_day = payments.distinct().groupBy(*keys, F.when(valid, F.col("DAYS_ENTRY_PAYMENT")).alias("day")).agg(
        F.max("AMT_INSTALMENT").alias("due"), F.sum(F.when(valid, F.col("AMT_PAYMENT"))).alias("paid"))
    whole = Window.partitionBy(*keys)
    until = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = by_day.select(*keys, "day", "paid", F.coalesce(F.max("due").over(whole), F.lit(0.0)).alias("due"),
                            F.sum("paid").over(until).alias("so_far"))
    covered = F.min(F.when(F.col("so_far") >= F.col("due") - ROUNDING, F.col("day")))
    return running.groupBy(*keys).agg(
        F.first("due").alias("due"), F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid"), covered.alias("covered")
    ).select(*keys, "due", "paid", F.when(F.col("due") <= 0, F.col("DAYS_INSTALMENT")).otherwise(
        F.col("covered")).alias("settled_day"))


def ledger(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per loan in ``payments``: how its instalments were settled, and what is still owed."""
    open_ = F.col("settled_day").isNull()
    accounts = settled_instalments(payments).groupBy(LOAN).agg(
        F.count(F.lit(1)).alias("instalments"),
        F.count_if(F.col("settled_day") > F.col("DAYS_INSTALMENT")).alias("settled_late"),
        F.count_if(open_).alias("unsettled"),
        F.sum("due").alias("amount_due"),
        F.sum("paid").alias("amount_paid"),
        F.sum(F.when(open_, F.col("due") - F.col("paid")).otherwise(F.lit(0.0))).alias("amount_owed"))
    ends = loans.select(LOAN, F.nullif("DAYS_TERMINATION", F.lit(float(NOT_ENDED))).alias("termination_day"))
    return accounts.join(ends, LOAN, "left")


def loan_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settled account of every earlier loan: late and open instalments, amounts due, paid and owed."""
    t = Tables(spark, data_dir)
    return ledger(t["installments_payments"], t["previous_application"])


# --------------------------------------------------------------------------- status moves


def status_moves(balances: DataFrame) -> DataFrame:
    """(from, to, moves): how often a credit went from one status to another in the next month.

    ``from`` and ``to`` are places in STATUSES. Where a month has several statuses, the highest place counts.
    """
    place = F.array_position(F.array(*[F.lit(s) for s in STATUSES]), F.col("STATUS")) - 1
    monthly = balances.select("SK_ID_BUREAU", "MONTHS_BALANCE", place.alias("place")).filter(
        F.col("place") >= 0).groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(F.max("place").alias("from"))
    credit = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    following = monthly.select("from", F.lead("from").over(credit).alias("to"),
                               (F.lead("MONTHS_BALANCE").over(credit) - F.col("MONTHS_BALANCE")).alias("gap"))
    return following.filter(F.col("gap") == 1).groupBy("from", "to").agg(F.count(F.lit(1)).alias("moves"))


def migration(balances: DataFrame, months: int = 12) -> DataFrame:
    """Moves between all pairs of statuses, as counts, shares, and shares after ``months`` months.

    The moves are counted by Spark; the driver multiplies one 8 by 8 matrix. A status that no credit left stays.
    """
    n = len(STATUSES)
    moves = np.zeros((n, n), np.int64)
    for row in status_moves(balances).collect():
        moves[row["from"], row["to"]] = row.moves
    left = moves.sum(axis=1, keepdims=True)
    shares = np.where(left > 0, moves / np.maximum(left, 1), np.eye(n))
    later = np.linalg.matrix_power(shares, months)
    rows = [(STATUSES[i], STATUSES[j], int(moves[i, j]), float(shares[i, j]), float(later[i, j]))
            for i in range(n) for j in range(n)]
    return balances.sparkSession.createDataFrame(
        rows, f"from_status string, to_status string, moves bigint, share double, share_{months}_months double")


def delinquency_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll rates of credits at other lenders: monthly moves between payment statuses, and where they lead in a year."""
    return migration(Tables(spark, data_dir)["bureau_balance"])


# --------------------------------------------------------------------------- earlier loans as examples


def _events(rows: DataFrame, day: Column, **counts: Column) -> DataFrame:
    """(applicant, day, counts): what ``rows`` add to an applicant's history on each day."""
    return rows.select(ID, day.cast("double").alias("day"), *[c.cast("bigint").alias(n) for n, c in counts.items()])


def loan_examples(loans: DataFrame, credits: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per approved loan: the applicant's history before its decision day, and whether it went unpaid.

    History is summed per applicant and day, then over days, and each loan takes the sums before its own day. So an
    applicant's loans are never paired with all of that applicant's history.
    """
    one = F.lit(1)
    approved = loans.filter(F.col("NAME_CONTRACT_STATUS") == "Approved").select(
        LOAN, ID, "AMT_APPLICATION", F.col("DAYS_DECISION").cast("double").alias("day"))

    due, paid = F.col("DAYS_INSTALMENT"), F.col("DAYS_ENTRY_PAYMENT")
    known_paid = F.when(paid <= 0, paid).otherwise(F.lit(0.0))
    daily = payments.groupBy(LOAN, ID, due.alias("day")).agg(
        F.count(one).alias("due"), F.count_if(paid.isNull() | (paid > due)).alias("late"),
        F.max(F.when(F.col("NUM_INSTALMENT_NUMBER").between(1, FIRST_INSTALMENTS),
                     (known_paid - due > DEFAULT_DAYS).cast("int"))).alias("unpaid"))

    events = [
        _events(loans, F.col("DAYS_DECISION"), applications=one,
                refusals=F.coalesce(F.col("NAME_CONTRACT_STATUS") == "Refused", F.lit(False)).cast("int")),
        _events(credits, F.col("DAYS_CREDIT"), credits=one),
        # A credit counts as closed once it has both begun and ended.
        _events(credits.filter(F.col("DAYS_ENDDATE_FACT").isNotNull()),
                F.greatest(F.col("DAYS_CREDIT").cast("double"), "DAYS_ENDDATE_FACT"), closed=one),
        _events(daily, F.col("day"), due=F.col("due"), late=F.col("late")),
    ]
    stacked = events[0]
    for more in events[1:]:
        stacked = stacked.unionByName(more, allowMissingColumns=True)
    names = [c for c in stacked.columns if c not in (ID, "day")]
    before = Window.partitionBy(ID).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # Every loan's decision day is among the days, since the decision itself is an event.
    history = stacked.filter(F.col("day").isNotNull()).groupBy(ID, "day").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]).select(
        ID, "day", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(n) for n in names])

    owned = approved.select(LOAN, F.col(ID).alias("_owner"), F.col("day").alias("_decided"))
    counted = (F.col(ID) == F.col("_owner")) & (F.col("day") < F.col("_decided"))
    own = daily.join(owned, LOAN).groupBy(LOAN).agg(
        F.sum(F.when(counted, F.col("due"))).alias("own_due"), F.sum(F.when(counted, F.col("late"))).alias("own_late"),
        F.max("unpaid").alias("label"))
    others = lambda n: (F.col(n) - F.coalesce(F.col(f"own_{n}"), F.lit(0))).alias(f"{n}_instalments")
    return approved.join(history, [ID, "day"]).join(own, LOAN, "left").select(
        LOAN, ID, "AMT_APPLICATION", F.col("applications").alias("earlier_applications"),
        F.col("refusals").alias("earlier_refusals"), F.col("credits").alias("earlier_credits"),
        (F.col("credits") - F.col("closed")).alias("open_credits"), others("due"), others("late"), "label")


def earlier_loan_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Further training examples from the lender's own earlier loans, each with what was known on its decision day."""
    t = Tables(spark, data_dir)
    return loan_examples(t["previous_application"], t["bureau"], t["installments_payments"])
