"""History features kept current as history rows arrive.

The six history tables are read as one stream. Every feature follows from counts, sums and maxima
that can be added to, so each batch is reduced to those per applicant and merged into the stored
ones; rows of earlier batches are never read again. Monthly bureau rows name a credit, not an
applicant: months are also counted per credit, and reach the applicant once the credit is known.

Each batch stores its own state, made from the state of the batch before it and the batch's rows
alone. A batch that is delivered again after a stop finds its result in place.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import safe_divide
from lendscope.plans import features as f
from lendscope.session import job_dir
from lendscope.sources.sinks import commit_batch, last_batch, read_batch
from lendscope.sources.tables import ID, Tables, nan_to_null
from lendscope.streaming.sources import read_stream

CREDIT = "SK_ID_BUREAU"

#: Columns of the history rows whose counts, sums or maxima the features need.
COUNTED = ["_bureau", "_prev", "_inst", "_prev_credit", "_app_to_credit", "_pay_ratio", "_util"]
SUMMED = ["_active", "_credit_sum", "_debt_sum", "_prolong", "_bad", "_refused", "_late", "_prev_credit", "_app_to_credit",
          "_pay_ratio", "_util"]
LARGEST = ["_overdue", "_prev_credit", "_pos_dpd", "_card_dpd"]


def history_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """What each arriving history row adds, all tables in one stream."""
    def rows(name: str) -> DataFrame:
        return nan_to_null(read_stream(spark, data_dir, name, max_files_per_trigger))

    bureau = rows("bureau")
    months = rows("bureau_balance").filter(F.col("STATUS").isin(f.DELINQUENT_STATUSES))
    return f.union_contributions([
        f.bureau_contribution(bureau),
        bureau.select(CREDIT, F.col(ID).alias("_owner")),
        months.select(CREDIT, F.lit(1).alias("_month")),
        f.previous_contribution(rows("previous_application")),
        f.installment_contribution(rows("installments_payments")),
        f.pos_contribution(rows("pos_cash_balance")),
        f.card_contribution(rows("credit_card_balance")),
    ])


def _summary(rows: DataFrame) -> DataFrame:
    """Counts, sums and maxima of new rows per applicant."""
    return rows.filter(F.col(ID).isNotNull()).groupBy(ID).agg(
        *[F.count(c).alias(f"n{c}") for c in COUNTED], *[F.sum(c).cast("double").alias(f"sum{c}") for c in SUMMED],
        *[F.max(c).cast("double").alias(f"max{c}") for c in LARGEST])


def _merged(old: DataFrame | None, new: DataFrame) -> DataFrame:
    if old is None:
        return new
    return old.unionByName(new).groupBy(ID).agg(
        *[(F.max(c) if c.startswith("max") else F.sum(c)).alias(c) for c in new.columns if c != ID])


def _credits(old: DataFrame | None, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The credits after this batch (credit, owner, months), and the delinquent months (id, _bad) that
    applicants gain in it."""
    new = rows.filter(F.col(CREDIT).isNotNull()).groupBy(CREDIT).agg(
        F.max("_owner").alias("owner"), F.count("_month").alias("months"))
    if old is None:
        return new, new.filter("owner is not null").select(F.col("owner").alias(ID), F.col("months").alias("_bad"))
    before = old.select(CREDIT, F.col("owner").alias("old_owner"), F.col("months").alias("old_months"))
    owner = F.coalesce("old_owner", "owner")
    # Months that waited for their credit count in the batch that brings it.
    gained = F.col("months") + F.when(F.col("old_owner").isNull(), F.coalesce("old_months", F.lit(0))).otherwise(0)
    gains = new.join(before, CREDIT, "left").filter(owner.isNotNull()).select(owner.alias(ID), gained.alias("_bad"))
    return old.unionByName(new).groupBy(CREDIT).agg(F.max("owner").alias("owner"), F.sum("months").alias("months")), gains


def features_of(state: DataFrame) -> DataFrame:
    """The history features that the stored counts, sums and maxima give."""
    def total(name: str) -> Column:
        return F.coalesce(F.col(f"sum{name}"), F.lit(0)).cast("bigint")

    def mean(name: str) -> Column:
        return safe_divide(f"sum{name}", f"n{name}")

    return state.select(
        ID,
        F.col("n_bureau").alias("bureau_credit_count"), total("_active").alias("bureau_active_credit_count"),
        F.col("sum_credit_sum").alias("bureau_total_credit_sum"), F.col("sum_debt_sum").alias("bureau_total_debt_sum"),
        F.col("max_overdue").cast("bigint").alias("bureau_max_days_overdue"),
        total("_prolong").alias("bureau_credit_prolong_count"), total("_bad").alias("bureau_balance_bad_month_count"),
        safe_divide("sum_debt_sum", "sum_credit_sum").alias("bureau_debt_to_credit_ratio"),
        F.col("n_prev").alias("prev_application_count"), total("_refused").alias("prev_refused_count"),
        mean("_prev_credit").alias("prev_mean_credit"), F.col("max_prev_credit").alias("prev_max_credit"),
        mean("_app_to_credit").alias("prev_application_to_credit_ratio"),
        safe_divide("sum_refused", "n_prev").alias("prev_refused_rate"),
        F.col("n_inst").alias("installment_count"), total("_late").alias("late_payment_count"),
        mean("_pay_ratio").alias("mean_payment_ratio"), safe_divide("sum_late", "n_inst").alias("late_payment_rate"),
        F.col("max_pos_dpd").cast("bigint").alias("pos_max_dpd"), F.col("max_card_dpd").cast("bigint").alias("cc_max_dpd"),
        mean("_util").alias("cc_mean_utilization"),
    )


def update_history(history: DataFrame, applicants: DataFrame, path: str) -> None:
    """Bring the features stored under ``path`` up to date with all rows that have arrived in ``history``."""
    spark = applicants.sparkSession
    credits_path, state_path, features_path = (os.path.join(path, name) for name in ("credits", "state", "features"))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            credits, gains = _credits(read_batch(spark, credits_path, batch_id - 1), batch)
            new = _summary(batch.unionByName(gains, allowMissingColumns=True))
            commit_batch(credits, credits_path, batch_id)
            commit_batch(_merged(read_batch(spark, state_path, batch_id - 1), new), state_path, batch_id)
            current = f.attach_history(applicants, features_of(read_batch(spark, state_path, batch_id)))
            commit_batch(current.select(ID, *f.HISTORY_FEATURES), features_path, batch_id)
        finally:
            batch.unpersist()

    history.writeStream.foreachBatch(each).option("checkpointLocation", os.path.join(path, "checkpoint")).trigger(
        availableNow=True).start().awaitTermination()


def current_features(spark: SparkSession, path: str) -> DataFrame | None:
    """The features after the last batch, None before the first."""
    last = last_batch(spark, os.path.join(path, "features"))
    return None if last is None else read_batch(spark, os.path.join(path, "features"), last)


def incremental_history_features(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Take in the history rows that have arrived since the last run, and return every applicant's features."""
    path = path or job_dir(spark, "history-features")
    applicants = f.spine(Tables(spark, data_dir))
    update_history(history_stream(spark, data_dir), applicants, path)
    current = current_features(spark, path)
    if current is not None:
        return current
    empty = f.history_rollup(f.history_contributions(Tables(spark, data_dir))).limit(0)
    return f.attach_history(applicants, empty).select(ID, *f.HISTORY_FEATURES)
