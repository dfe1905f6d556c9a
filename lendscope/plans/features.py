"""Applicant features: row-level ratios and the history roll-up to one row per applicant.

History is aggregated first and joined second, never joined at its own grain.
Each history source is projected into a *contribution*: the applicant id plus
the few per-row values its features need. A single source's features are one
``groupBy`` over its contribution. All history features at once are one
``groupBy`` over the union of every contribution, so the whole roll-up costs one
shuffle (after map-side partial aggregation, which also absorbs applicants with
very long histories) instead of a chain of full outer joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import (
    DAYS_PER_YEAR,
    NOT_APPLICABLE_DAYS,
    safe_divide,
)
from lendscope.session import shared_dir
from lendscope.sources.tables import ID, LABEL, Tables

# Derived application columns, in output order.
APPLICATION_FEATURES = [
    "credit_to_income",
    "annuity_to_income",
    "credit_to_annuity",
    "goods_price_to_credit",
    "age_years",
    "employment_years",
    "is_employment_unknown",
    "employment_to_age_ratio",
]

BUREAU_FEATURES = [
    "bureau_credit_count",
    "bureau_active_credit_count",
    "bureau_total_credit_sum",
    "bureau_total_debt_sum",
    "bureau_max_days_overdue",
    "bureau_credit_prolong_count",
    "bureau_balance_bad_month_count",
    "bureau_debt_to_credit_ratio",
]
PREVIOUS_FEATURES = [
    "prev_application_count",
    "prev_refused_count",
    "prev_mean_credit",
    "prev_max_credit",
    "prev_application_to_credit_ratio",
    "prev_refused_rate",
]
INSTALLMENT_FEATURES = ["installment_count", "late_payment_count", "mean_payment_ratio", "late_payment_rate"]
POS_FEATURES = ["pos_max_dpd"]
CARD_FEATURES = ["cc_max_dpd", "cc_mean_utilization"]
PAYMENT_FEATURES = INSTALLMENT_FEATURES + POS_FEATURES + CARD_FEATURES
HISTORY_FEATURES = BUREAU_FEATURES + PREVIOUS_FEATURES + PAYMENT_FEATURES

# Counts that mean "none" rather than "unknown" when an applicant has no history.
ZERO_FILLED = [
    "bureau_credit_count",
    "bureau_active_credit_count",
    "bureau_credit_prolong_count",
    "bureau_balance_bad_month_count",
    "prev_application_count",
    "prev_refused_count",
    "late_payment_count",
    "installment_count",
]

# Monthly bureau statuses that mean one or more months past due.
DELINQUENT_STATUSES = ["1", "2", "3", "4", "5"]


# --------------------------------------------------------------------------- application rows


def with_application_features(df: DataFrame) -> DataFrame:
    """Append the eight derived application columns; never reads the label."""
    employed_days = F.when(
        F.col("DAYS_EMPLOYED") == NOT_APPLICABLE_DAYS, F.lit(None)
    ).otherwise(F.col("DAYS_EMPLOYED")).cast("double")
    df = df.withColumns(
        {
            "credit_to_income": safe_divide("AMT_CREDIT", "AMT_INCOME_TOTAL"),
            "annuity_to_income": safe_divide("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
            "credit_to_annuity": safe_divide("AMT_CREDIT", "AMT_ANNUITY"),
            "goods_price_to_credit": safe_divide("AMT_GOODS_PRICE", "AMT_CREDIT"),
            "age_years": -F.col("DAYS_BIRTH").cast("double") / F.lit(DAYS_PER_YEAR),
            "employment_years": -employed_days / F.lit(DAYS_PER_YEAR),
            "is_employment_unknown": F.coalesce(
                (F.col("DAYS_EMPLOYED") == NOT_APPLICABLE_DAYS).cast("int"), F.lit(0)
            ),
        }
    )
    return df.withColumn("employment_to_age_ratio", safe_divide("employment_years", "age_years"))


def stacked_applications(t: Tables) -> DataFrame:
    """Both application tables stacked by column name, tagged with split 'train' or 'test'.

    A column present on one side only is NULL on the other.
    """
    train = t["application_train"].withColumn("split", F.lit("train"))
    test = t["application_test"].withColumn("split", F.lit("test"))
    return train.unionByName(test, allowMissingColumns=True)


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived ratio, age and employment columns for every application, labelled or not."""
    t = Tables(spark, data_dir)
    apps = stacked_applications(t).drop(LABEL)
    return with_application_features(apps).select(ID, "split", *APPLICATION_FEATURES)


# --------------------------------------------------------------------------- history contributions


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def bureau_contribution(bureau: DataFrame) -> DataFrame:
    return bureau.select(
        F.col(ID),
        F.lit(1).alias("_bureau"),
        _flag(F.col("CREDIT_ACTIVE") == "Active").alias("_active"),
        F.col("AMT_CREDIT_SUM").alias("_credit_sum"),
        F.col("AMT_CREDIT_SUM_DEBT").alias("_debt_sum"),
        F.col("CREDIT_DAY_OVERDUE").alias("_overdue"),
        F.col("CNT_CREDIT_PROLONG").alias("_prolong"),
    )


def bad_month_contribution(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Delinquent months per applicant, through the bureau credit that owns them.

    Monthly rows are counted per credit before the bridge join, so the join sees
    one row per credit rather than one per month; months of credits missing from
    bureau are dropped by the inner join.
    """
    per_credit = (
        bureau_balance.filter(F.col("STATUS").isin(DELINQUENT_STATUSES))
        .groupBy("SK_ID_BUREAU")
        .agg(F.count(F.lit(1)).alias("_bad"))
    )
    owners = bureau.select("SK_ID_BUREAU", ID).filter(F.col("SK_ID_BUREAU").isNotNull()).distinct()
    return per_credit.join(owners, "SK_ID_BUREAU", "inner").select(ID, "_bad")


def previous_contribution(previous: DataFrame) -> DataFrame:
    return previous.select(
        F.col(ID),
        F.lit(1).alias("_prev"),
        _flag(F.col("NAME_CONTRACT_STATUS") == "Refused").alias("_refused"),
        F.col("AMT_CREDIT").alias("_prev_credit"),
        safe_divide("AMT_APPLICATION", "AMT_CREDIT").alias("_app_to_credit"),
    )


def installment_contribution(installments: DataFrame) -> DataFrame:
    return installments.select(
        F.col(ID),
        F.lit(1).alias("_inst"),
        _flag(F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")).alias("_late"),
        safe_divide("AMT_PAYMENT", "AMT_INSTALMENT").alias("_pay_ratio"),
    )


def pos_contribution(pos: DataFrame) -> DataFrame:
    return pos.select(F.col(ID), F.lit(1).alias("_pos"), F.col("SK_DPD").alias("_pos_dpd"))


def card_contribution(card: DataFrame) -> DataFrame:
    return card.select(
        F.col(ID),
        F.lit(1).alias("_card"),
        F.col("SK_DPD").alias("_card_dpd"),
        safe_divide("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL").alias("_util"),
    )


# --------------------------------------------------------------------------- aggregate expressions


def _present(flag: str) -> Column:
    return F.count(F.col(flag)) > 0


def _when_present(flag: str, value: Column, null_when_absent: bool) -> Column:
    return F.when(_present(flag), value) if null_when_absent else value


def bureau_aggregates(null_when_absent: bool = True) -> list[Column]:
    credits = F.count("_bureau")
    credit_sum = F.sum("_credit_sum")
    debt_sum = F.sum("_debt_sum")
    return [
        _when_present("_bureau", credits, null_when_absent).alias("bureau_credit_count"),
        _when_present("_bureau", F.coalesce(F.sum("_active"), F.lit(0)).cast("bigint"), null_when_absent)
        .alias("bureau_active_credit_count"),
        credit_sum.alias("bureau_total_credit_sum"),
        debt_sum.alias("bureau_total_debt_sum"),
        F.max("_overdue").cast("bigint").alias("bureau_max_days_overdue"),
        _when_present("_bureau", F.coalesce(F.sum("_prolong"), F.lit(0)).cast("bigint"), null_when_absent)
        .alias("bureau_credit_prolong_count"),
        _when_present("_bureau", F.coalesce(F.sum("_bad"), F.lit(0)).cast("bigint"), null_when_absent)
        .alias("bureau_balance_bad_month_count"),
        safe_divide(debt_sum, credit_sum).alias("bureau_debt_to_credit_ratio"),
    ]


def previous_aggregates(null_when_absent: bool = True) -> list[Column]:
    apps = F.count("_prev")
    refused = F.coalesce(F.sum("_refused"), F.lit(0)).cast("bigint")
    return [
        _when_present("_prev", apps, null_when_absent).alias("prev_application_count"),
        _when_present("_prev", refused, null_when_absent).alias("prev_refused_count"),
        F.avg("_prev_credit").alias("prev_mean_credit"),
        F.max("_prev_credit").alias("prev_max_credit"),
        F.avg("_app_to_credit").alias("prev_application_to_credit_ratio"),
        safe_divide(refused, apps).alias("prev_refused_rate"),
    ]


def installment_aggregates(null_when_absent: bool = True) -> list[Column]:
    rows = F.count("_inst")
    late = F.coalesce(F.sum("_late"), F.lit(0)).cast("bigint")
    return [
        _when_present("_inst", rows, null_when_absent).alias("installment_count"),
        _when_present("_inst", late, null_when_absent).alias("late_payment_count"),
        F.avg("_pay_ratio").alias("mean_payment_ratio"),
        safe_divide(late, rows).alias("late_payment_rate"),
    ]


def pos_aggregates() -> list[Column]:
    return [F.max("_pos_dpd").cast("bigint").alias("pos_max_dpd")]


def card_aggregates() -> list[Column]:
    return [
        F.max("_card_dpd").cast("bigint").alias("cc_max_dpd"),
        F.avg("_util").alias("cc_mean_utilization"),
    ]


def union_contributions(frames: list[DataFrame]) -> DataFrame:
    """Rows of several history tables, each with its own columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


# --------------------------------------------------------------------------- per-source rollups


def bureau_rollup(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    contrib = union_contributions([bureau_contribution(bureau), bad_month_contribution(bureau, bureau_balance)])
    out = contrib.groupBy(ID).agg(*bureau_aggregates(null_when_absent=True))
    # Applicants appear through their bureau rows; delinquent months alone never add one.
    return out.filter(F.col("bureau_credit_count").isNotNull())


def previous_rollup(previous: DataFrame) -> DataFrame:
    return previous_contribution(previous).groupBy(ID).agg(*previous_aggregates())


def installment_rollup(installments: DataFrame) -> DataFrame:
    return installment_contribution(installments).groupBy(ID).agg(*installment_aggregates())


def pos_rollup(pos: DataFrame) -> DataFrame:
    return pos_contribution(pos).groupBy(ID).agg(*pos_aggregates())


def card_rollup(card: DataFrame) -> DataFrame:
    return card_contribution(card).groupBy(ID).agg(*card_aggregates())


def payment_behavior_rollup(installments: DataFrame, pos: DataFrame, card: DataFrame) -> DataFrame:
    """Instalment, POS and card features for every applicant in any of the three tables.

    One union and one aggregation replace two full outer joins; a source's
    columns are NULL (counts included) for applicants without rows in it.
    """
    contrib = union_contributions([installment_contribution(installments), pos_contribution(pos), card_contribution(card)])
    return contrib.groupBy(ID).agg(
        *installment_aggregates(null_when_absent=True), *pos_aggregates(), *card_aggregates()
    )


def history_contributions(t: Tables) -> list[DataFrame]:
    bureau = t["bureau"]
    return [
        bureau_contribution(bureau),
        bad_month_contribution(bureau, t["bureau_balance"]),
        previous_contribution(t["previous_application"]),
        installment_contribution(t["installments_payments"]),
        pos_contribution(t["pos_cash_balance"]),
        card_contribution(t["credit_card_balance"]),
    ]


def history_rollup(contributions: list[DataFrame]) -> DataFrame:
    """All 21 history features per applicant found in any history table (before zero-fill)."""
    return union_contributions(contributions).groupBy(ID).agg(
        *bureau_aggregates(null_when_absent=False),
        *previous_aggregates(null_when_absent=False),
        *installment_aggregates(null_when_absent=False),
        *pos_aggregates(),
        *card_aggregates(),
    )


def zero_fill(df: DataFrame) -> DataFrame:
    """Counts become 0 for applicants without history; sums, ratios and maxima stay NULL."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in ZERO_FILLED})


def attach_history(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Left-join the per-applicant history onto rows keyed by applicant id; no fan-out,
    since ``history`` has one row per id."""
    return zero_fill(rows.join(history, ID, "left"))


# --------------------------------------------------------------------------- queries


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant in bureau: credit counts and sums, worst overdue, prolongations,
    delinquent months and the debt-to-credit ratio of sums."""
    t = Tables(spark, data_dir)
    return bureau_rollup(t["bureau"], t["bureau_balance"]).select(ID, *BUREAU_FEATURES)


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: earlier applications, refusals and credit amounts."""
    t = Tables(spark, data_dir)
    return previous_rollup(t["previous_application"]).select(ID, *PREVIOUS_FEATURES)


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: instalment counts, late payments and the mean paid-to-due ratio."""
    t = Tables(spark, data_dir)
    return installment_rollup(t["installments_payments"]).select(ID, *INSTALLMENT_FEATURES)


def pos_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: worst days past due on point-of-sale and cash loans."""
    t = Tables(spark, data_dir)
    return pos_rollup(t["pos_cash_balance"]).select(ID, *POS_FEATURES)


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: worst card days past due and mean balance-to-limit utilisation."""
    t = Tables(spark, data_dir)
    return card_rollup(t["credit_card_balance"]).select(ID, *CARD_FEATURES)


def payment_behavior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment, POS and card features merged per applicant found in any of the three."""
    t = Tables(spark, data_dir)
    out = payment_behavior_rollup(t["installments_payments"], t["pos_cash_balance"], t["credit_card_balance"])
    return out.select(ID, *PAYMENT_FEATURES)


def spine(t: Tables) -> DataFrame:
    """Distinct applicant ids of both application tables."""
    return t["application_train"].select(ID).union(t["application_test"].select(ID)).distinct()


def spine_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every applicant id of either application table, once, with where it appears."""
    t = Tables(spark, data_dir)
    tagged = (
        t["application_train"].select(ID, F.lit(True).alias("_train"), F.lit(False).alias("_test"))
        .union(t["application_test"].select(ID, F.lit(False).alias("_train"), F.lit(True).alias("_test")))
    )
    return tagged.groupBy(ID).agg(F.bool_or("_train").alias("in_train"), F.bool_or("_test").alias("in_test"))


def historical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 21 history features on the applicant spine, one row per applicant."""
    t = Tables(spark, data_dir)
    return attach_history(spine(t), history_rollup(history_contributions(t))).select(ID, *HISTORY_FEATURES)


def feature_matrix(t: Tables, applications: DataFrame) -> DataFrame:
    """Applications with their derived columns and history features, one row per input row."""
    return attach_history(with_application_features(applications), history_rollup(history_contributions(t)))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled applicants with no bureau, no previous-application and no usable
    instalment history."""
    t = Tables(spark, data_dir)
    ids = t["application_train"].select(ID).distinct()
    contrib = [
        bureau_contribution(t["bureau"]).select(ID, "_bureau"),
        previous_contribution(t["previous_application"]).select(ID, "_prev"),
        installment_contribution(t["installments_payments"]).select(ID, "_pay_ratio"),
    ]
    per_id = union_contributions(contrib).groupBy(ID).agg(
        F.count("_bureau").alias("n_bureau"),
        F.count("_prev").alias("n_prev"),
        F.avg("_pay_ratio").alias("mean_payment_ratio"),
    )
    joined = ids.join(per_id, ID, "left")
    return joined.agg(
        F.count(F.lit(1)).alias("applicants"),
        F.avg(F.coalesce(F.col("n_bureau"), F.lit(0)).eqNullSafe(0).cast("double")).alias("no_bureau_rate"),
        F.avg(F.coalesce(F.col("n_prev"), F.lit(0)).eqNullSafe(0).cast("double")).alias("no_previous_rate"),
        F.avg(F.col("mean_payment_ratio").isNull().cast("double")).alias("no_installment_rate"),
    )


class GrainBroken(RuntimeError):
    pass


def matrix_grain(applications: DataFrame, matrix: DataFrame) -> DataFrame:
    """Rows before and after, distinct keys after, and whether all three agree.

    The matrix is stored first: counting it as a plan would let the optimizer leave out the
    very joins that could add rows. Raises ``GrainBroken`` when they do not agree.
    """
    shared_dir(matrix.sparkSession)
    built = matrix.checkpoint(eager=True)
    before = applications.count()
    after, keys = built.agg(F.count(F.lit(1)), F.count_distinct(ID)).first()
    if not before == after == keys:
        raise GrainBroken(f"{before} applications became {after} feature rows with {keys} distinct ids")
    return matrix.sparkSession.createDataFrame(
        [(before, after, keys, True)],
        "rows_before bigint, rows_after bigint, distinct_keys_after bigint, passed boolean")


def grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove that building the training feature matrix neither adds nor loses applications."""
    t = Tables(spark, data_dir)
    apps = t["application_train"]
    return matrix_grain(apps, feature_matrix(t, apps))


def requested_ids(score_requests: DataFrame) -> DataFrame:
    """Distinct non-NULL applicant ids of 'score' requests."""
    return score_requests.filter((F.col("kind") == "score") & F.col(ID).isNotNull()).select(ID).distinct()


def on_demand_history(t: Tables, ids: DataFrame) -> DataFrame:
    """History features for the given ids only: each history table is semi-joined to the
    ids before aggregation, so the work follows the request, not the whole spine."""
    keep = ids.select(ID).distinct()
    bureau = t["bureau"].join(keep, ID, "left_semi")
    contributions = [
        bureau_contribution(bureau),
        bad_month_contribution(bureau, t["bureau_balance"].join(
            bureau.select("SK_ID_BUREAU").distinct(), "SK_ID_BUREAU", "left_semi")),
        previous_contribution(t["previous_application"].join(keep, ID, "left_semi")),
        installment_contribution(t["installments_payments"].join(keep, ID, "left_semi")),
        pos_contribution(t["pos_cash_balance"].join(keep, ID, "left_semi")),
        card_contribution(t["credit_card_balance"].join(keep, ID, "left_semi")),
    ]
    return attach_history(keep, history_rollup(contributions)).select(ID, *HISTORY_FEATURES)


def on_demand_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """History features for the applicants named in 'score' requests, known or not."""
    t = Tables(spark, data_dir)
    return on_demand_history(t, requested_ids(t["score_requests"]))


def training_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature matrix: application_train rows with derived and history columns."""
    t = Tables(spark, data_dir)
    return feature_matrix(t, t["application_train"])
