SELECT 'application_train' AS table_name, COUNT(*) AS row_count, CAST(37 AS INTEGER) AS column_count, CAST(COUNT(*) FILTER (WHERE isnan(AMT_INCOME_TOTAL)) + COUNT(*) FILTER (WHERE isnan(AMT_CREDIT)) + COUNT(*) FILTER (WHERE isnan(AMT_ANNUITY)) + COUNT(*) FILTER (WHERE isnan(AMT_GOODS_PRICE)) + COUNT(*) FILTER (WHERE isnan(REGION_POPULATION_RELATIVE)) + COUNT(*) FILTER (WHERE isnan(DAYS_REGISTRATION)) + COUNT(*) FILTER (WHERE isnan(OWN_CAR_AGE)) + COUNT(*) FILTER (WHERE isnan(CNT_FAM_MEMBERS)) + COUNT(*) FILTER (WHERE isnan(EXT_SOURCE_1)) + COUNT(*) FILTER (WHERE isnan(EXT_SOURCE_2)) + COUNT(*) FILTER (WHERE isnan(EXT_SOURCE_3)) + COUNT(*) FILTER (WHERE isnan(APARTMENTS_AVG)) + COUNT(*) FILTER (WHERE isnan(DAYS_LAST_PHONE_CHANGE)) + COUNT(*) FILTER (WHERE isnan(AMT_REQ_CREDIT_BUREAU_YEAR)) AS BIGINT) AS nan_nulled FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, COUNT(*) AS row_count, CAST(36 AS INTEGER) AS column_count, CAST(COUNT(*) FILTER (WHERE isnan(AMT_INCOME_TOTAL)) + COUNT(*) FILTER (WHERE isnan(AMT_CREDIT)) + COUNT(*) FILTER (WHERE isnan(AMT_ANNUITY)) + COUNT(*) FILTER (WHERE isnan(AMT_GOODS_PRICE)) + COUNT(*) FILTER (WHERE isnan(REGION_POPULATION_RELATIVE)) + COUNT(*) FILTER (WHERE isnan(DAYS_REGISTRATION)) + COUNT(*) FILTER (WHERE isnan(OWN_CAR_AGE)) + COUNT(*) FILTER (WHERE isnan(CNT_FAM_MEMBERS)) + COUNT(*) FILTER (WHERE isnan(EXT_SOURCE_1)) + COUNT(*) FILTER (WHERE isnan(EXT_SOURCE_2)) + COUNT(*) FILTER (WHERE isnan(EXT_SOURCE_3)) + COUNT(*) FILTER (WHERE isnan(APARTMENTS_AVG)) + COUNT(*) FILTER (WHERE isnan(DAYS_LAST_PHONE_CHANGE)) + COUNT(*) FILTER (WHERE isnan(AMT_REQ_CREDIT_BUREAU_YEAR)) AS BIGINT) AS nan_nulled FROM application_test
UNION ALL
SELECT 'bureau' AS table_name, COUNT(*) AS row_count, CAST(17 AS INTEGER) AS column_count, CAST(COUNT(*) FILTER (WHERE isnan(DAYS_CREDIT_ENDDATE)) + COUNT(*) FILTER (WHERE isnan(DAYS_ENDDATE_FACT)) + COUNT(*) FILTER (WHERE isnan(AMT_CREDIT_MAX_OVERDUE)) + COUNT(*) FILTER (WHERE isnan(AMT_CREDIT_SUM)) + COUNT(*) FILTER (WHERE isnan(AMT_CREDIT_SUM_DEBT)) + COUNT(*) FILTER (WHERE isnan(AMT_CREDIT_SUM_LIMIT)) + COUNT(*) FILTER (WHERE isnan(AMT_CREDIT_SUM_OVERDUE)) + COUNT(*) FILTER (WHERE isnan(AMT_ANNUITY)) AS BIGINT) AS nan_nulled FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, COUNT(*) AS row_count, CAST(3 AS INTEGER) AS column_count, CAST(0 AS BIGINT) AS nan_nulled FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, COUNT(*) AS row_count, CAST(29 AS INTEGER) AS column_count, CAST(COUNT(*) FILTER (WHERE isnan(AMT_ANNUITY)) + COUNT(*) FILTER (WHERE isnan(AMT_APPLICATION)) + COUNT(*) FILTER (WHERE isnan(AMT_CREDIT)) + COUNT(*) FILTER (WHERE isnan(AMT_DOWN_PAYMENT)) + COUNT(*) FILTER (WHERE isnan(AMT_GOODS_PRICE)) + COUNT(*) FILTER (WHERE isnan(RATE_DOWN_PAYMENT)) + COUNT(*) FILTER (WHERE isnan(CNT_PAYMENT)) + COUNT(*) FILTER (WHERE isnan(DAYS_FIRST_DUE)) + COUNT(*) FILTER (WHERE isnan(DAYS_LAST_DUE)) + COUNT(*) FILTER (WHERE isnan(DAYS_TERMINATION)) AS BIGINT) AS nan_nulled FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, COUNT(*) AS row_count, CAST(8 AS INTEGER) AS column_count, CAST(COUNT(*) FILTER (WHERE isnan(CNT_INSTALMENT)) + COUNT(*) FILTER (WHERE isnan(CNT_INSTALMENT_FUTURE)) AS BIGINT) AS nan_nulled FROM pos_cash_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, COUNT(*) AS row_count, CAST(16 AS INTEGER) AS column_count, CAST(COUNT(*) FILTER (WHERE isnan(AMT_BALANCE)) + COUNT(*) FILTER (WHERE isnan(AMT_DRAWINGS_ATM_CURRENT)) + COUNT(*) FILTER (WHERE isnan(AMT_DRAWINGS_CURRENT)) + COUNT(*) FILTER (WHERE isnan(AMT_DRAWINGS_POS_CURRENT)) + COUNT(*) FILTER (WHERE isnan(AMT_INST_MIN_REGULARITY)) + COUNT(*) FILTER (WHERE isnan(AMT_PAYMENT_CURRENT)) + COUNT(*) FILTER (WHERE isnan(AMT_PAYMENT_TOTAL_CURRENT)) + COUNT(*) FILTER (WHERE isnan(AMT_TOTAL_RECEIVABLE)) AS BIGINT) AS nan_nulled FROM credit_card_balance
UNION ALL
SELECT 'installments_payments' AS table_name, COUNT(*) AS row_count, CAST(8 AS INTEGER) AS column_count, CAST(COUNT(*) FILTER (WHERE isnan(NUM_INSTALMENT_VERSION)) + COUNT(*) FILTER (WHERE isnan(DAYS_INSTALMENT)) + COUNT(*) FILTER (WHERE isnan(DAYS_ENTRY_PAYMENT)) + COUNT(*) FILTER (WHERE isnan(AMT_INSTALMENT)) + COUNT(*) FILTER (WHERE isnan(AMT_PAYMENT)) AS BIGINT) AS nan_nulled FROM installments_payments
UNION ALL
SELECT 'score_requests' AS table_name, COUNT(*) AS row_count, CAST(6 AS INTEGER) AS column_count, CAST(0 AS BIGINT) AS nan_nulled FROM score_requests
UNION ALL
SELECT 'prediction_log' AS table_name, COUNT(*) AS row_count, CAST(7 AS INTEGER) AS column_count, CAST(COUNT(*) FILTER (WHERE isnan(probability)) + COUNT(*) FILTER (WHERE isnan(threshold)) AS BIGINT) AS nan_nulled FROM prediction_log
UNION ALL
SELECT 'column_descriptions' AS table_name, COUNT(*) AS row_count, CAST(5 AS INTEGER) AS column_count, CAST(0 AS BIGINT) AS nan_nulled FROM column_descriptions
