"""The credit tables: names, declared schemas, keys, relationships and a NaN-free reader.

Every table is flat and keyed around the applicant id ``SK_ID_CURR``. Missing
values arrive as NULL or as NaN in doubles; both mean "missing", so the reader
turns NaN into NULL once, at the scan, and every job downstream sees NULL only.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID = "SK_ID_CURR"
LABEL = "TARGET"

# The eight credit tables that profiling, quality and drift jobs cover, in report order.
CREDIT_TABLES = [
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
]

# The five applicant-history tables.
HISTORY_TABLES = [
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
]

# Declared primary keys; tables not listed have none.
PRIMARY_KEYS = {
    "application_train": "SK_ID_CURR",
    "application_test": "SK_ID_CURR",
    "bureau": "SK_ID_BUREAU",
    "previous_application": "SK_ID_PREV",
}

# Declared child-to-parent relationships: (child table, child column, parent table, parent column).
# The parent "spine" is the applicant ids of both application tables.
FOREIGN_KEYS = [
    ("bureau", "SK_ID_CURR", "spine", "SK_ID_CURR"),
    ("bureau_balance", "SK_ID_BUREAU", "bureau", "SK_ID_BUREAU"),
    ("previous_application", "SK_ID_CURR", "spine", "SK_ID_CURR"),
    ("pos_cash_balance", "SK_ID_CURR", "spine", "SK_ID_CURR"),
    ("pos_cash_balance", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
    ("credit_card_balance", "SK_ID_CURR", "spine", "SK_ID_CURR"),
    ("credit_card_balance", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
    ("installments_payments", "SK_ID_CURR", "spine", "SK_ID_CURR"),
    ("installments_payments", "SK_ID_PREV", "previous_application", "SK_ID_PREV"),
]

# Declared schemas of the eleven raw tables, as Spark DDL.
RAW_SCHEMAS = {
    "application_train": (
        "SK_ID_CURR BIGINT, TARGET BIGINT, NAME_CONTRACT_TYPE STRING, CODE_GENDER STRING, "
        "FLAG_OWN_CAR STRING, FLAG_OWN_REALTY STRING, CNT_CHILDREN BIGINT, AMT_INCOME_TOTAL DOUBLE, "
        "AMT_CREDIT DOUBLE, AMT_ANNUITY DOUBLE, AMT_GOODS_PRICE DOUBLE, NAME_TYPE_SUITE STRING, "
        "NAME_INCOME_TYPE STRING, NAME_EDUCATION_TYPE STRING, NAME_FAMILY_STATUS STRING, "
        "NAME_HOUSING_TYPE STRING, REGION_POPULATION_RELATIVE DOUBLE, DAYS_BIRTH BIGINT, "
        "DAYS_EMPLOYED BIGINT, DAYS_REGISTRATION DOUBLE, DAYS_ID_PUBLISH BIGINT, OWN_CAR_AGE DOUBLE, "
        "FLAG_MOBIL BIGINT, FLAG_EMP_PHONE BIGINT, OCCUPATION_TYPE STRING, CNT_FAM_MEMBERS DOUBLE, "
        "REGION_RATING_CLIENT BIGINT, WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START BIGINT, "
        "ORGANIZATION_TYPE STRING, EXT_SOURCE_1 DOUBLE, EXT_SOURCE_2 DOUBLE, EXT_SOURCE_3 DOUBLE, "
        "APARTMENTS_AVG DOUBLE, DAYS_LAST_PHONE_CHANGE DOUBLE, FLAG_DOCUMENT_2 BIGINT, "
        "AMT_REQ_CREDIT_BUREAU_YEAR DOUBLE"
    ),
    "application_test": (
        "SK_ID_CURR BIGINT, NAME_CONTRACT_TYPE STRING, CODE_GENDER STRING, "
        "FLAG_OWN_CAR STRING, FLAG_OWN_REALTY STRING, CNT_CHILDREN BIGINT, AMT_INCOME_TOTAL DOUBLE, "
        "AMT_CREDIT DOUBLE, AMT_ANNUITY DOUBLE, AMT_GOODS_PRICE DOUBLE, NAME_TYPE_SUITE STRING, "
        "NAME_INCOME_TYPE STRING, NAME_EDUCATION_TYPE STRING, NAME_FAMILY_STATUS STRING, "
        "NAME_HOUSING_TYPE STRING, REGION_POPULATION_RELATIVE DOUBLE, DAYS_BIRTH BIGINT, "
        "DAYS_EMPLOYED BIGINT, DAYS_REGISTRATION DOUBLE, DAYS_ID_PUBLISH BIGINT, OWN_CAR_AGE DOUBLE, "
        "FLAG_MOBIL BIGINT, FLAG_EMP_PHONE BIGINT, OCCUPATION_TYPE STRING, CNT_FAM_MEMBERS DOUBLE, "
        "REGION_RATING_CLIENT BIGINT, WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START BIGINT, "
        "ORGANIZATION_TYPE STRING, EXT_SOURCE_1 DOUBLE, EXT_SOURCE_2 DOUBLE, EXT_SOURCE_3 DOUBLE, "
        "APARTMENTS_AVG DOUBLE, DAYS_LAST_PHONE_CHANGE DOUBLE, FLAG_DOCUMENT_2 BIGINT, "
        "AMT_REQ_CREDIT_BUREAU_YEAR DOUBLE"
    ),
    "bureau": (
        "SK_ID_CURR BIGINT, SK_ID_BUREAU BIGINT, CREDIT_ACTIVE STRING, CREDIT_CURRENCY STRING, "
        "DAYS_CREDIT BIGINT, CREDIT_DAY_OVERDUE BIGINT, DAYS_CREDIT_ENDDATE DOUBLE, "
        "DAYS_ENDDATE_FACT DOUBLE, AMT_CREDIT_MAX_OVERDUE DOUBLE, CNT_CREDIT_PROLONG BIGINT, "
        "AMT_CREDIT_SUM DOUBLE, AMT_CREDIT_SUM_DEBT DOUBLE, AMT_CREDIT_SUM_LIMIT DOUBLE, "
        "AMT_CREDIT_SUM_OVERDUE DOUBLE, CREDIT_TYPE STRING, DAYS_CREDIT_UPDATE BIGINT, AMT_ANNUITY DOUBLE"
    ),
    "bureau_balance": "SK_ID_BUREAU BIGINT, MONTHS_BALANCE BIGINT, STATUS STRING",
    "previous_application": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NAME_CONTRACT_TYPE STRING, AMT_ANNUITY DOUBLE, "
        "AMT_APPLICATION DOUBLE, AMT_CREDIT DOUBLE, AMT_DOWN_PAYMENT DOUBLE, AMT_GOODS_PRICE DOUBLE, "
        "WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START BIGINT, "
        "FLAG_LAST_APPL_PER_CONTRACT STRING, NFLAG_LAST_APPL_IN_DAY BIGINT, RATE_DOWN_PAYMENT DOUBLE, "
        "NAME_CASH_LOAN_PURPOSE STRING, NAME_CONTRACT_STATUS STRING, DAYS_DECISION BIGINT, "
        "NAME_PAYMENT_TYPE STRING, CODE_REJECT_REASON STRING, NAME_TYPE_SUITE STRING, "
        "NAME_CLIENT_TYPE STRING, NAME_GOODS_CATEGORY STRING, CHANNEL_TYPE STRING, "
        "SELLERPLACE_AREA BIGINT, CNT_PAYMENT DOUBLE, NAME_YIELD_GROUP STRING, "
        "PRODUCT_COMBINATION STRING, DAYS_FIRST_DUE DOUBLE, DAYS_LAST_DUE DOUBLE, DAYS_TERMINATION DOUBLE"
    ),
    "pos_cash_balance": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE BIGINT, CNT_INSTALMENT DOUBLE, "
        "CNT_INSTALMENT_FUTURE DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD BIGINT, SK_DPD_DEF BIGINT"
    ),
    "credit_card_balance": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE BIGINT, AMT_BALANCE DOUBLE, "
        "AMT_CREDIT_LIMIT_ACTUAL BIGINT, AMT_DRAWINGS_ATM_CURRENT DOUBLE, AMT_DRAWINGS_CURRENT DOUBLE, "
        "AMT_DRAWINGS_POS_CURRENT DOUBLE, AMT_INST_MIN_REGULARITY DOUBLE, AMT_PAYMENT_CURRENT DOUBLE, "
        "AMT_PAYMENT_TOTAL_CURRENT DOUBLE, AMT_TOTAL_RECEIVABLE DOUBLE, CNT_DRAWINGS_CURRENT BIGINT, "
        "NAME_CONTRACT_STATUS STRING, SK_DPD BIGINT, SK_DPD_DEF BIGINT"
    ),
    "installments_payments": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NUM_INSTALMENT_VERSION DOUBLE, "
        "NUM_INSTALMENT_NUMBER BIGINT, DAYS_INSTALMENT DOUBLE, DAYS_ENTRY_PAYMENT DOUBLE, "
        "AMT_INSTALMENT DOUBLE, AMT_PAYMENT DOUBLE"
    ),
    "score_requests": (
        "request_id STRING, kind STRING, event_time TIMESTAMP, received_at TIMESTAMP, "
        "SK_ID_CURR BIGINT, payload STRING"
    ),
    "prediction_log": (
        "prediction_id BIGINT, SK_ID_CURR BIGINT, model_version STRING, source STRING, "
        "scored_at TIMESTAMP, probability DOUBLE, threshold DOUBLE"
    ),
    "column_descriptions": (
        "desc_id BIGINT, table_label STRING, column_name STRING, description STRING, special STRING"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column; other columns pass through."""
    cols: list[Column] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as stored, NaN included."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table with NaN turned into NULL, the form every job reads."""
    return nan_to_null(read_raw(spark, data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)
