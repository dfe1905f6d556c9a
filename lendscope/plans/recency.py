"""When an applicant was in arrears: recent against earlier lateness, and runs of past-due months.

Every source contributes rows of (applicant, lateness flags, past-due month); one aggregation
per applicant combines them. Past-due months are gathered as a set of distinct months, which
stays small however many monthly rows or loans an applicant has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.plans.features import DELINQUENT_STATUSES, spine
from lendscope.sources.tables import ID, Tables

RECENT_DAYS = 365


def _not_after_application(*offsets: str) -> Column:
    """No offset lies after the application day; a missing one does not count as later."""
    later = F.lit(False)
    for c in offsets:
        later = later | F.coalesce(F.col(c) > 0, F.lit(False))
    return ~later


def lateness(installments: DataFrame) -> DataFrame:
    """(applicant, recent, earlier): 1 for a late instalment, 0 for one that was not."""
    late = F.coalesce(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT"), F.lit(False)).cast("int")
    due = F.col("DAYS_INSTALMENT")
    return installments.filter(_not_after_application("DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT")).select(
        ID, F.when(due >= -RECENT_DAYS, late).alias("recent"), F.when(due < -RECENT_DAYS, late).alias("earlier"))


def past_due_months(bureau: DataFrame, bureau_balance: DataFrame, pos: DataFrame, card: DataFrame) -> DataFrame:
    """(applicant, month) for every month with a past-due loan of any kind; pairs may repeat."""
    month = F.col("MONTHS_BALANCE").cast("bigint").alias("month")
    until_application = F.col("MONTHS_BALANCE") <= 0
    own = [loans.filter((F.col("SK_DPD") > 0) & until_application).select(ID, month) for loans in (pos, card)]
    elsewhere = bureau_balance.filter(F.col("STATUS").isin(DELINQUENT_STATUSES) & until_application).select(
        "SK_ID_BUREAU", month).distinct().join(bureau.select("SK_ID_BUREAU", ID).distinct(), "SK_ID_BUREAU")
    return own[0].union(own[1]).union(elsewhere.select(ID, "month"))


def longest_run(months: Column) -> Column:
    """Length of the longest stretch of successive numbers in a sorted array of distinct ones."""
    number = lambda n: F.lit(n).cast("bigint")
    start = F.struct(number(None).alias("last"), number(0).alias("run"), number(0).alias("best"))

    def step(state: Column, month: Column) -> Column:
        run = F.when(month == state["last"] + 1, state["run"] + 1).otherwise(number(1))
        return F.struct(month.alias("last"), run.alias("run"), F.greatest(state["best"], run).alias("best"))

    return F.aggregate(months, start, step, lambda state: state["best"])


def with_recent_history(applicants: DataFrame, late: DataFrame, months: DataFrame) -> DataFrame:
    """One row per applicant of ``applicants`` with the five recency features."""
    history = late.unionByName(months, allowMissingColumns=True).groupBy(ID).agg(
        F.avg("recent").alias("recent_late_rate"), F.avg("earlier").alias("earlier_late_rate"),
        F.sort_array(F.collect_set("month")).alias("months"))
    months_of = F.coalesce("months", F.array().cast("array<bigint>"))
    return applicants.join(history, ID, "left").select(
        ID, "recent_late_rate", "earlier_late_rate", F.size(months_of).cast("bigint").alias("past_due_months"),
        (-F.array_max("months")).alias("months_since_past_due"), longest_run(months_of).alias("longest_past_due_run"))


def recent_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent and earlier late-payment rates, time since the last past-due month, and the
    longest run of past-due months, for every applicant. Rows dated after the application
    are ignored."""
    t = Tables(spark, data_dir)
    months = past_due_months(t["bureau"], t["bureau_balance"], t["pos_cash_balance"], t["credit_card_balance"])
    return with_recent_history(spine(t), lateness(t["installments_payments"]), months)
