WITH c_application_train AS (SELECT SK_ID_CURR AS SK_ID_CURR, TARGET AS TARGET, NAME_CONTRACT_TYPE AS NAME_CONTRACT_TYPE, CODE_GENDER AS CODE_GENDER, FLAG_OWN_CAR AS FLAG_OWN_CAR, FLAG_OWN_REALTY AS FLAG_OWN_REALTY, CNT_CHILDREN AS CNT_CHILDREN, CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL, CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY, CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE, NAME_TYPE_SUITE AS NAME_TYPE_SUITE, NAME_INCOME_TYPE AS NAME_INCOME_TYPE, NAME_EDUCATION_TYPE AS NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS AS NAME_FAMILY_STATUS, NAME_HOUSING_TYPE AS NAME_HOUSING_TYPE, CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS REGION_POPULATION_RELATIVE, DAYS_BIRTH AS DAYS_BIRTH, DAYS_EMPLOYED AS DAYS_EMPLOYED, CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DAYS_REGISTRATION, DAYS_ID_PUBLISH AS DAYS_ID_PUBLISH, CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS OWN_CAR_AGE, FLAG_MOBIL AS FLAG_MOBIL, FLAG_EMP_PHONE AS FLAG_EMP_PHONE, OCCUPATION_TYPE AS OCCUPATION_TYPE, CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS, REGION_RATING_CLIENT AS REGION_RATING_CLIENT, WEEKDAY_APPR_PROCESS_START AS WEEKDAY_APPR_PROCESS_START, HOUR_APPR_PROCESS_START AS HOUR_APPR_PROCESS_START, ORGANIZATION_TYPE AS ORGANIZATION_TYPE, CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS EXT_SOURCE_1, CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2, CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3, CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS APARTMENTS_AVG, CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE, FLAG_DOCUMENT_2 AS FLAG_DOCUMENT_2, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR FROM application_train),
c_application_test AS (SELECT SK_ID_CURR AS SK_ID_CURR, NAME_CONTRACT_TYPE AS NAME_CONTRACT_TYPE, CODE_GENDER AS CODE_GENDER, FLAG_OWN_CAR AS FLAG_OWN_CAR, FLAG_OWN_REALTY AS FLAG_OWN_REALTY, CNT_CHILDREN AS CNT_CHILDREN, CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL, CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY, CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE, NAME_TYPE_SUITE AS NAME_TYPE_SUITE, NAME_INCOME_TYPE AS NAME_INCOME_TYPE, NAME_EDUCATION_TYPE AS NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS AS NAME_FAMILY_STATUS, NAME_HOUSING_TYPE AS NAME_HOUSING_TYPE, CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS REGION_POPULATION_RELATIVE, DAYS_BIRTH AS DAYS_BIRTH, DAYS_EMPLOYED AS DAYS_EMPLOYED, CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DAYS_REGISTRATION, DAYS_ID_PUBLISH AS DAYS_ID_PUBLISH, CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS OWN_CAR_AGE, FLAG_MOBIL AS FLAG_MOBIL, FLAG_EMP_PHONE AS FLAG_EMP_PHONE, OCCUPATION_TYPE AS OCCUPATION_TYPE, CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS, REGION_RATING_CLIENT AS REGION_RATING_CLIENT, WEEKDAY_APPR_PROCESS_START AS WEEKDAY_APPR_PROCESS_START, HOUR_APPR_PROCESS_START AS HOUR_APPR_PROCESS_START, ORGANIZATION_TYPE AS ORGANIZATION_TYPE, CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS EXT_SOURCE_1, CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2, CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3, CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS APARTMENTS_AVG, CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE, FLAG_DOCUMENT_2 AS FLAG_DOCUMENT_2, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR FROM application_test),
c_bureau AS (SELECT SK_ID_CURR AS SK_ID_CURR, SK_ID_BUREAU AS SK_ID_BUREAU, CREDIT_ACTIVE AS CREDIT_ACTIVE, CREDIT_CURRENCY AS CREDIT_CURRENCY, DAYS_CREDIT AS DAYS_CREDIT, CREDIT_DAY_OVERDUE AS CREDIT_DAY_OVERDUE, CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END AS DAYS_CREDIT_ENDDATE, CASE WHEN isnan(DAYS_ENDDATE_FACT) THEN NULL ELSE DAYS_ENDDATE_FACT END AS DAYS_ENDDATE_FACT, CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END AS AMT_CREDIT_MAX_OVERDUE, CNT_CREDIT_PROLONG AS CNT_CREDIT_PROLONG, CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS AMT_CREDIT_SUM, CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS AMT_CREDIT_SUM_DEBT, CASE WHEN isnan(AMT_CREDIT_SUM_LIMIT) THEN NULL ELSE AMT_CREDIT_SUM_LIMIT END AS AMT_CREDIT_SUM_LIMIT, CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END AS AMT_CREDIT_SUM_OVERDUE, CREDIT_TYPE AS CREDIT_TYPE, DAYS_CREDIT_UPDATE AS DAYS_CREDIT_UPDATE, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY FROM bureau),
c_bureau_balance AS (SELECT SK_ID_BUREAU AS SK_ID_BUREAU, MONTHS_BALANCE AS MONTHS_BALANCE, STATUS AS STATUS FROM bureau_balance),
c_previous_application AS (SELECT SK_ID_PREV AS SK_ID_PREV, SK_ID_CURR AS SK_ID_CURR, NAME_CONTRACT_TYPE AS NAME_CONTRACT_TYPE, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY, CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS AMT_APPLICATION, CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT, CASE WHEN isnan(AMT_DOWN_PAYMENT) THEN NULL ELSE AMT_DOWN_PAYMENT END AS AMT_DOWN_PAYMENT, CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE, WEEKDAY_APPR_PROCESS_START AS WEEKDAY_APPR_PROCESS_START, HOUR_APPR_PROCESS_START AS HOUR_APPR_PROCESS_START, FLAG_LAST_APPL_PER_CONTRACT AS FLAG_LAST_APPL_PER_CONTRACT, NFLAG_LAST_APPL_IN_DAY AS NFLAG_LAST_APPL_IN_DAY, CASE WHEN isnan(RATE_DOWN_PAYMENT) THEN NULL ELSE RATE_DOWN_PAYMENT END AS RATE_DOWN_PAYMENT, NAME_CASH_LOAN_PURPOSE AS NAME_CASH_LOAN_PURPOSE, NAME_CONTRACT_STATUS AS NAME_CONTRACT_STATUS, DAYS_DECISION AS DAYS_DECISION, NAME_PAYMENT_TYPE AS NAME_PAYMENT_TYPE, CODE_REJECT_REASON AS CODE_REJECT_REASON, NAME_TYPE_SUITE AS NAME_TYPE_SUITE, NAME_CLIENT_TYPE AS NAME_CLIENT_TYPE, NAME_GOODS_CATEGORY AS NAME_GOODS_CATEGORY, CHANNEL_TYPE AS CHANNEL_TYPE, SELLERPLACE_AREA AS SELLERPLACE_AREA, CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END AS CNT_PAYMENT, NAME_YIELD_GROUP AS NAME_YIELD_GROUP, PRODUCT_COMBINATION AS PRODUCT_COMBINATION, CASE WHEN isnan(DAYS_FIRST_DUE) THEN NULL ELSE DAYS_FIRST_DUE END AS DAYS_FIRST_DUE, CASE WHEN isnan(DAYS_LAST_DUE) THEN NULL ELSE DAYS_LAST_DUE END AS DAYS_LAST_DUE, CASE WHEN isnan(DAYS_TERMINATION) THEN NULL ELSE DAYS_TERMINATION END AS DAYS_TERMINATION FROM previous_application),
c_pos_cash_balance AS (SELECT SK_ID_PREV AS SK_ID_PREV, SK_ID_CURR AS SK_ID_CURR, MONTHS_BALANCE AS MONTHS_BALANCE, CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END AS CNT_INSTALMENT, CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END AS CNT_INSTALMENT_FUTURE, NAME_CONTRACT_STATUS AS NAME_CONTRACT_STATUS, SK_DPD AS SK_DPD, SK_DPD_DEF AS SK_DPD_DEF FROM pos_cash_balance),
c_credit_card_balance AS (SELECT SK_ID_PREV AS SK_ID_PREV, SK_ID_CURR AS SK_ID_CURR, MONTHS_BALANCE AS MONTHS_BALANCE, CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END AS AMT_BALANCE, AMT_CREDIT_LIMIT_ACTUAL AS AMT_CREDIT_LIMIT_ACTUAL, CASE WHEN isnan(AMT_DRAWINGS_ATM_CURRENT) THEN NULL ELSE AMT_DRAWINGS_ATM_CURRENT END AS AMT_DRAWINGS_ATM_CURRENT, CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END AS AMT_DRAWINGS_CURRENT, CASE WHEN isnan(AMT_DRAWINGS_POS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_POS_CURRENT END AS AMT_DRAWINGS_POS_CURRENT, CASE WHEN isnan(AMT_INST_MIN_REGULARITY) THEN NULL ELSE AMT_INST_MIN_REGULARITY END AS AMT_INST_MIN_REGULARITY, CASE WHEN isnan(AMT_PAYMENT_CURRENT) THEN NULL ELSE AMT_PAYMENT_CURRENT END AS AMT_PAYMENT_CURRENT, CASE WHEN isnan(AMT_PAYMENT_TOTAL_CURRENT) THEN NULL ELSE AMT_PAYMENT_TOTAL_CURRENT END AS AMT_PAYMENT_TOTAL_CURRENT, CASE WHEN isnan(AMT_TOTAL_RECEIVABLE) THEN NULL ELSE AMT_TOTAL_RECEIVABLE END AS AMT_TOTAL_RECEIVABLE, CNT_DRAWINGS_CURRENT AS CNT_DRAWINGS_CURRENT, NAME_CONTRACT_STATUS AS NAME_CONTRACT_STATUS, SK_DPD AS SK_DPD, SK_DPD_DEF AS SK_DPD_DEF FROM credit_card_balance),
c_installments_payments AS (SELECT SK_ID_PREV AS SK_ID_PREV, SK_ID_CURR AS SK_ID_CURR, CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END AS NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER AS NUM_INSTALMENT_NUMBER, CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS DAYS_INSTALMENT, CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS DAYS_ENTRY_PAYMENT, CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS AMT_INSTALMENT, CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS AMT_PAYMENT FROM installments_payments)
, stats AS (
SELECT 0 AS position, 'application_train' AS table_name, 'SK_ID_CURR' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_ID_CURR) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, MIN(CAST(SK_ID_CURR AS DOUBLE)) AS min_value, MAX(CAST(SK_ID_CURR AS DOUBLE)) AS max_value, AVG(CAST(SK_ID_CURR AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_ID_CURR AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 1 AS position, 'application_train' AS table_name, 'TARGET' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(TARGET) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(TARGET)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT TARGET) AS distinct_count, MIN(CAST(TARGET AS DOUBLE)) AS min_value, MAX(CAST(TARGET AS DOUBLE)) AS max_value, AVG(CAST(TARGET AS DOUBLE)) AS mean_value, quantile_cont(CAST(TARGET AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 2 AS position, 'application_train' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_CONTRACT_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CONTRACT_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CONTRACT_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 3 AS position, 'application_train' AS table_name, 'CODE_GENDER' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CODE_GENDER) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CODE_GENDER)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CODE_GENDER) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 4 AS position, 'application_train' AS table_name, 'FLAG_OWN_CAR' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(FLAG_OWN_CAR) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_OWN_CAR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_OWN_CAR) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 5 AS position, 'application_train' AS table_name, 'FLAG_OWN_REALTY' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(FLAG_OWN_REALTY) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_OWN_REALTY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_OWN_REALTY) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 6 AS position, 'application_train' AS table_name, 'CNT_CHILDREN' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CNT_CHILDREN) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CNT_CHILDREN)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CNT_CHILDREN) AS distinct_count, MIN(CAST(CNT_CHILDREN AS DOUBLE)) AS min_value, MAX(CAST(CNT_CHILDREN AS DOUBLE)) AS max_value, AVG(CAST(CNT_CHILDREN AS DOUBLE)) AS mean_value, quantile_cont(CAST(CNT_CHILDREN AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 7 AS position, 'application_train' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_INCOME_TOTAL) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_INCOME_TOTAL)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_INCOME_TOTAL) AS distinct_count, MIN(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS min_value, MAX(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS max_value, AVG(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_INCOME_TOTAL AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 8 AS position, 'application_train' AS table_name, 'AMT_CREDIT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_CREDIT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_CREDIT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_CREDIT) AS distinct_count, MIN(CAST(AMT_CREDIT AS DOUBLE)) AS min_value, MAX(CAST(AMT_CREDIT AS DOUBLE)) AS max_value, AVG(CAST(AMT_CREDIT AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_CREDIT AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 9 AS position, 'application_train' AS table_name, 'AMT_ANNUITY' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_ANNUITY) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_ANNUITY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_ANNUITY) AS distinct_count, MIN(CAST(AMT_ANNUITY AS DOUBLE)) AS min_value, MAX(CAST(AMT_ANNUITY AS DOUBLE)) AS max_value, AVG(CAST(AMT_ANNUITY AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_ANNUITY AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 10 AS position, 'application_train' AS table_name, 'AMT_GOODS_PRICE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_GOODS_PRICE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_GOODS_PRICE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_GOODS_PRICE) AS distinct_count, MIN(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS min_value, MAX(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS max_value, AVG(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_GOODS_PRICE AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 11 AS position, 'application_train' AS table_name, 'NAME_TYPE_SUITE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_TYPE_SUITE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_TYPE_SUITE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_TYPE_SUITE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 12 AS position, 'application_train' AS table_name, 'NAME_INCOME_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_INCOME_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_INCOME_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_INCOME_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 13 AS position, 'application_train' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_EDUCATION_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_EDUCATION_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_EDUCATION_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 14 AS position, 'application_train' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_FAMILY_STATUS) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_FAMILY_STATUS)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_FAMILY_STATUS) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 15 AS position, 'application_train' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_HOUSING_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_HOUSING_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_HOUSING_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 16 AS position, 'application_train' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(REGION_POPULATION_RELATIVE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(REGION_POPULATION_RELATIVE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT REGION_POPULATION_RELATIVE) AS distinct_count, MIN(CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) AS min_value, MAX(CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) AS max_value, AVG(CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) AS mean_value, quantile_cont(CAST(REGION_POPULATION_RELATIVE AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 17 AS position, 'application_train' AS table_name, 'DAYS_BIRTH' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_BIRTH) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_BIRTH)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_BIRTH) AS distinct_count, MIN(CAST(DAYS_BIRTH AS DOUBLE)) AS min_value, MAX(CAST(DAYS_BIRTH AS DOUBLE)) AS max_value, AVG(CAST(DAYS_BIRTH AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_BIRTH AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 18 AS position, 'application_train' AS table_name, 'DAYS_EMPLOYED' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_EMPLOYED) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_EMPLOYED)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_EMPLOYED) AS distinct_count, MIN(CAST(DAYS_EMPLOYED AS DOUBLE)) AS min_value, MAX(CAST(DAYS_EMPLOYED AS DOUBLE)) AS max_value, AVG(CAST(DAYS_EMPLOYED AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_EMPLOYED AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 19 AS position, 'application_train' AS table_name, 'DAYS_REGISTRATION' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_REGISTRATION) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_REGISTRATION)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_REGISTRATION) AS distinct_count, MIN(CAST(DAYS_REGISTRATION AS DOUBLE)) AS min_value, MAX(CAST(DAYS_REGISTRATION AS DOUBLE)) AS max_value, AVG(CAST(DAYS_REGISTRATION AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_REGISTRATION AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 20 AS position, 'application_train' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_ID_PUBLISH) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_ID_PUBLISH)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_ID_PUBLISH) AS distinct_count, MIN(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS min_value, MAX(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS max_value, AVG(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_ID_PUBLISH AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 21 AS position, 'application_train' AS table_name, 'OWN_CAR_AGE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(OWN_CAR_AGE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(OWN_CAR_AGE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT OWN_CAR_AGE) AS distinct_count, MIN(CAST(OWN_CAR_AGE AS DOUBLE)) AS min_value, MAX(CAST(OWN_CAR_AGE AS DOUBLE)) AS max_value, AVG(CAST(OWN_CAR_AGE AS DOUBLE)) AS mean_value, quantile_cont(CAST(OWN_CAR_AGE AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 22 AS position, 'application_train' AS table_name, 'FLAG_MOBIL' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(FLAG_MOBIL) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_MOBIL)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_MOBIL) AS distinct_count, MIN(CAST(FLAG_MOBIL AS DOUBLE)) AS min_value, MAX(CAST(FLAG_MOBIL AS DOUBLE)) AS max_value, AVG(CAST(FLAG_MOBIL AS DOUBLE)) AS mean_value, quantile_cont(CAST(FLAG_MOBIL AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 23 AS position, 'application_train' AS table_name, 'FLAG_EMP_PHONE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(FLAG_EMP_PHONE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_EMP_PHONE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_EMP_PHONE) AS distinct_count, MIN(CAST(FLAG_EMP_PHONE AS DOUBLE)) AS min_value, MAX(CAST(FLAG_EMP_PHONE AS DOUBLE)) AS max_value, AVG(CAST(FLAG_EMP_PHONE AS DOUBLE)) AS mean_value, quantile_cont(CAST(FLAG_EMP_PHONE AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 24 AS position, 'application_train' AS table_name, 'OCCUPATION_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(OCCUPATION_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(OCCUPATION_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT OCCUPATION_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 25 AS position, 'application_train' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CNT_FAM_MEMBERS) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CNT_FAM_MEMBERS)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CNT_FAM_MEMBERS) AS distinct_count, MIN(CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS min_value, MAX(CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS max_value, AVG(CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS mean_value, quantile_cont(CAST(CNT_FAM_MEMBERS AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 26 AS position, 'application_train' AS table_name, 'REGION_RATING_CLIENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(REGION_RATING_CLIENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(REGION_RATING_CLIENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT REGION_RATING_CLIENT) AS distinct_count, MIN(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS min_value, MAX(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS max_value, AVG(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(REGION_RATING_CLIENT AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 27 AS position, 'application_train' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(WEEKDAY_APPR_PROCESS_START) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(WEEKDAY_APPR_PROCESS_START)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT WEEKDAY_APPR_PROCESS_START) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 28 AS position, 'application_train' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(HOUR_APPR_PROCESS_START) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(HOUR_APPR_PROCESS_START)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT HOUR_APPR_PROCESS_START) AS distinct_count, MIN(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS min_value, MAX(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS max_value, AVG(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS mean_value, quantile_cont(CAST(HOUR_APPR_PROCESS_START AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 29 AS position, 'application_train' AS table_name, 'ORGANIZATION_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(ORGANIZATION_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(ORGANIZATION_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT ORGANIZATION_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 30 AS position, 'application_train' AS table_name, 'EXT_SOURCE_1' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(EXT_SOURCE_1) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(EXT_SOURCE_1)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT EXT_SOURCE_1) AS distinct_count, MIN(CAST(EXT_SOURCE_1 AS DOUBLE)) AS min_value, MAX(CAST(EXT_SOURCE_1 AS DOUBLE)) AS max_value, AVG(CAST(EXT_SOURCE_1 AS DOUBLE)) AS mean_value, quantile_cont(CAST(EXT_SOURCE_1 AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 31 AS position, 'application_train' AS table_name, 'EXT_SOURCE_2' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(EXT_SOURCE_2) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(EXT_SOURCE_2)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT EXT_SOURCE_2) AS distinct_count, MIN(CAST(EXT_SOURCE_2 AS DOUBLE)) AS min_value, MAX(CAST(EXT_SOURCE_2 AS DOUBLE)) AS max_value, AVG(CAST(EXT_SOURCE_2 AS DOUBLE)) AS mean_value, quantile_cont(CAST(EXT_SOURCE_2 AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 32 AS position, 'application_train' AS table_name, 'EXT_SOURCE_3' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(EXT_SOURCE_3) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(EXT_SOURCE_3)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT EXT_SOURCE_3) AS distinct_count, MIN(CAST(EXT_SOURCE_3 AS DOUBLE)) AS min_value, MAX(CAST(EXT_SOURCE_3 AS DOUBLE)) AS max_value, AVG(CAST(EXT_SOURCE_3 AS DOUBLE)) AS mean_value, quantile_cont(CAST(EXT_SOURCE_3 AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 33 AS position, 'application_train' AS table_name, 'APARTMENTS_AVG' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(APARTMENTS_AVG) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(APARTMENTS_AVG)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT APARTMENTS_AVG) AS distinct_count, MIN(CAST(APARTMENTS_AVG AS DOUBLE)) AS min_value, MAX(CAST(APARTMENTS_AVG AS DOUBLE)) AS max_value, AVG(CAST(APARTMENTS_AVG AS DOUBLE)) AS mean_value, quantile_cont(CAST(APARTMENTS_AVG AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 34 AS position, 'application_train' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_LAST_PHONE_CHANGE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_LAST_PHONE_CHANGE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_LAST_PHONE_CHANGE) AS distinct_count, MIN(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) AS min_value, MAX(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) AS max_value, AVG(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 35 AS position, 'application_train' AS table_name, 'FLAG_DOCUMENT_2' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(FLAG_DOCUMENT_2) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_DOCUMENT_2)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_DOCUMENT_2) AS distinct_count, MIN(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) AS min_value, MAX(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) AS max_value, AVG(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) AS mean_value, quantile_cont(CAST(FLAG_DOCUMENT_2 AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 36 AS position, 'application_train' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_REQ_CREDIT_BUREAU_YEAR) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_REQ_CREDIT_BUREAU_YEAR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_REQ_CREDIT_BUREAU_YEAR) AS distinct_count, MIN(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS min_value, MAX(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS max_value, AVG(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 0 AS position, 'application_test' AS table_name, 'SK_ID_CURR' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_ID_CURR) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, MIN(CAST(SK_ID_CURR AS DOUBLE)) AS min_value, MAX(CAST(SK_ID_CURR AS DOUBLE)) AS max_value, AVG(CAST(SK_ID_CURR AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_ID_CURR AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 1 AS position, 'application_test' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_CONTRACT_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CONTRACT_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CONTRACT_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_test
UNION ALL
SELECT 2 AS position, 'application_test' AS table_name, 'CODE_GENDER' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CODE_GENDER) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CODE_GENDER)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CODE_GENDER) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_test
UNION ALL
SELECT 3 AS position, 'application_test' AS table_name, 'FLAG_OWN_CAR' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(FLAG_OWN_CAR) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_OWN_CAR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_OWN_CAR) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_test
UNION ALL
SELECT 4 AS position, 'application_test' AS table_name, 'FLAG_OWN_REALTY' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(FLAG_OWN_REALTY) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_OWN_REALTY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_OWN_REALTY) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_test
UNION ALL
SELECT 5 AS position, 'application_test' AS table_name, 'CNT_CHILDREN' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CNT_CHILDREN) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CNT_CHILDREN)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CNT_CHILDREN) AS distinct_count, MIN(CAST(CNT_CHILDREN AS DOUBLE)) AS min_value, MAX(CAST(CNT_CHILDREN AS DOUBLE)) AS max_value, AVG(CAST(CNT_CHILDREN AS DOUBLE)) AS mean_value, quantile_cont(CAST(CNT_CHILDREN AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 6 AS position, 'application_test' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_INCOME_TOTAL) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_INCOME_TOTAL)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_INCOME_TOTAL) AS distinct_count, MIN(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS min_value, MAX(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS max_value, AVG(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_INCOME_TOTAL AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 7 AS position, 'application_test' AS table_name, 'AMT_CREDIT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_CREDIT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_CREDIT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_CREDIT) AS distinct_count, MIN(CAST(AMT_CREDIT AS DOUBLE)) AS min_value, MAX(CAST(AMT_CREDIT AS DOUBLE)) AS max_value, AVG(CAST(AMT_CREDIT AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_CREDIT AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 8 AS position, 'application_test' AS table_name, 'AMT_ANNUITY' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_ANNUITY) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_ANNUITY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_ANNUITY) AS distinct_count, MIN(CAST(AMT_ANNUITY AS DOUBLE)) AS min_value, MAX(CAST(AMT_ANNUITY AS DOUBLE)) AS max_value, AVG(CAST(AMT_ANNUITY AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_ANNUITY AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 9 AS position, 'application_test' AS table_name, 'AMT_GOODS_PRICE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_GOODS_PRICE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_GOODS_PRICE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_GOODS_PRICE) AS distinct_count, MIN(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS min_value, MAX(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS max_value, AVG(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_GOODS_PRICE AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 10 AS position, 'application_test' AS table_name, 'NAME_TYPE_SUITE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_TYPE_SUITE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_TYPE_SUITE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_TYPE_SUITE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_test
UNION ALL
SELECT 11 AS position, 'application_test' AS table_name, 'NAME_INCOME_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_INCOME_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_INCOME_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_INCOME_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_test
UNION ALL
SELECT 12 AS position, 'application_test' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_EDUCATION_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_EDUCATION_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_EDUCATION_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_test
UNION ALL
SELECT 13 AS position, 'application_test' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_FAMILY_STATUS) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_FAMILY_STATUS)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_FAMILY_STATUS) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_test
UNION ALL
SELECT 14 AS position, 'application_test' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_HOUSING_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_HOUSING_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_HOUSING_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_test
UNION ALL
SELECT 15 AS position, 'application_test' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(REGION_POPULATION_RELATIVE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(REGION_POPULATION_RELATIVE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT REGION_POPULATION_RELATIVE) AS distinct_count, MIN(CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) AS min_value, MAX(CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) AS max_value, AVG(CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) AS mean_value, quantile_cont(CAST(REGION_POPULATION_RELATIVE AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 16 AS position, 'application_test' AS table_name, 'DAYS_BIRTH' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_BIRTH) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_BIRTH)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_BIRTH) AS distinct_count, MIN(CAST(DAYS_BIRTH AS DOUBLE)) AS min_value, MAX(CAST(DAYS_BIRTH AS DOUBLE)) AS max_value, AVG(CAST(DAYS_BIRTH AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_BIRTH AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 17 AS position, 'application_test' AS table_name, 'DAYS_EMPLOYED' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_EMPLOYED) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_EMPLOYED)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_EMPLOYED) AS distinct_count, MIN(CAST(DAYS_EMPLOYED AS DOUBLE)) AS min_value, MAX(CAST(DAYS_EMPLOYED AS DOUBLE)) AS max_value, AVG(CAST(DAYS_EMPLOYED AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_EMPLOYED AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 18 AS position, 'application_test' AS table_name, 'DAYS_REGISTRATION' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_REGISTRATION) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_REGISTRATION)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_REGISTRATION) AS distinct_count, MIN(CAST(DAYS_REGISTRATION AS DOUBLE)) AS min_value, MAX(CAST(DAYS_REGISTRATION AS DOUBLE)) AS max_value, AVG(CAST(DAYS_REGISTRATION AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_REGISTRATION AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 19 AS position, 'application_test' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_ID_PUBLISH) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_ID_PUBLISH)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_ID_PUBLISH) AS distinct_count, MIN(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS min_value, MAX(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS max_value, AVG(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_ID_PUBLISH AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 20 AS position, 'application_test' AS table_name, 'OWN_CAR_AGE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(OWN_CAR_AGE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(OWN_CAR_AGE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT OWN_CAR_AGE) AS distinct_count, MIN(CAST(OWN_CAR_AGE AS DOUBLE)) AS min_value, MAX(CAST(OWN_CAR_AGE AS DOUBLE)) AS max_value, AVG(CAST(OWN_CAR_AGE AS DOUBLE)) AS mean_value, quantile_cont(CAST(OWN_CAR_AGE AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 21 AS position, 'application_test' AS table_name, 'FLAG_MOBIL' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(FLAG_MOBIL) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_MOBIL)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_MOBIL) AS distinct_count, MIN(CAST(FLAG_MOBIL AS DOUBLE)) AS min_value, MAX(CAST(FLAG_MOBIL AS DOUBLE)) AS max_value, AVG(CAST(FLAG_MOBIL AS DOUBLE)) AS mean_value, quantile_cont(CAST(FLAG_MOBIL AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 22 AS position, 'application_test' AS table_name, 'FLAG_EMP_PHONE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(FLAG_EMP_PHONE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_EMP_PHONE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_EMP_PHONE) AS distinct_count, MIN(CAST(FLAG_EMP_PHONE AS DOUBLE)) AS min_value, MAX(CAST(FLAG_EMP_PHONE AS DOUBLE)) AS max_value, AVG(CAST(FLAG_EMP_PHONE AS DOUBLE)) AS mean_value, quantile_cont(CAST(FLAG_EMP_PHONE AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 23 AS position, 'application_test' AS table_name, 'OCCUPATION_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(OCCUPATION_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(OCCUPATION_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT OCCUPATION_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_test
UNION ALL
SELECT 24 AS position, 'application_test' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CNT_FAM_MEMBERS) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CNT_FAM_MEMBERS)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CNT_FAM_MEMBERS) AS distinct_count, MIN(CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS min_value, MAX(CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS max_value, AVG(CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS mean_value, quantile_cont(CAST(CNT_FAM_MEMBERS AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 25 AS position, 'application_test' AS table_name, 'REGION_RATING_CLIENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(REGION_RATING_CLIENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(REGION_RATING_CLIENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT REGION_RATING_CLIENT) AS distinct_count, MIN(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS min_value, MAX(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS max_value, AVG(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(REGION_RATING_CLIENT AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 26 AS position, 'application_test' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(WEEKDAY_APPR_PROCESS_START) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(WEEKDAY_APPR_PROCESS_START)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT WEEKDAY_APPR_PROCESS_START) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_test
UNION ALL
SELECT 27 AS position, 'application_test' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(HOUR_APPR_PROCESS_START) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(HOUR_APPR_PROCESS_START)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT HOUR_APPR_PROCESS_START) AS distinct_count, MIN(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS min_value, MAX(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS max_value, AVG(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS mean_value, quantile_cont(CAST(HOUR_APPR_PROCESS_START AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 28 AS position, 'application_test' AS table_name, 'ORGANIZATION_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(ORGANIZATION_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(ORGANIZATION_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT ORGANIZATION_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_test
UNION ALL
SELECT 29 AS position, 'application_test' AS table_name, 'EXT_SOURCE_1' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(EXT_SOURCE_1) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(EXT_SOURCE_1)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT EXT_SOURCE_1) AS distinct_count, MIN(CAST(EXT_SOURCE_1 AS DOUBLE)) AS min_value, MAX(CAST(EXT_SOURCE_1 AS DOUBLE)) AS max_value, AVG(CAST(EXT_SOURCE_1 AS DOUBLE)) AS mean_value, quantile_cont(CAST(EXT_SOURCE_1 AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 30 AS position, 'application_test' AS table_name, 'EXT_SOURCE_2' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(EXT_SOURCE_2) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(EXT_SOURCE_2)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT EXT_SOURCE_2) AS distinct_count, MIN(CAST(EXT_SOURCE_2 AS DOUBLE)) AS min_value, MAX(CAST(EXT_SOURCE_2 AS DOUBLE)) AS max_value, AVG(CAST(EXT_SOURCE_2 AS DOUBLE)) AS mean_value, quantile_cont(CAST(EXT_SOURCE_2 AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 31 AS position, 'application_test' AS table_name, 'EXT_SOURCE_3' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(EXT_SOURCE_3) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(EXT_SOURCE_3)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT EXT_SOURCE_3) AS distinct_count, MIN(CAST(EXT_SOURCE_3 AS DOUBLE)) AS min_value, MAX(CAST(EXT_SOURCE_3 AS DOUBLE)) AS max_value, AVG(CAST(EXT_SOURCE_3 AS DOUBLE)) AS mean_value, quantile_cont(CAST(EXT_SOURCE_3 AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 32 AS position, 'application_test' AS table_name, 'APARTMENTS_AVG' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(APARTMENTS_AVG) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(APARTMENTS_AVG)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT APARTMENTS_AVG) AS distinct_count, MIN(CAST(APARTMENTS_AVG AS DOUBLE)) AS min_value, MAX(CAST(APARTMENTS_AVG AS DOUBLE)) AS max_value, AVG(CAST(APARTMENTS_AVG AS DOUBLE)) AS mean_value, quantile_cont(CAST(APARTMENTS_AVG AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 33 AS position, 'application_test' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_LAST_PHONE_CHANGE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_LAST_PHONE_CHANGE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_LAST_PHONE_CHANGE) AS distinct_count, MIN(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) AS min_value, MAX(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) AS max_value, AVG(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 34 AS position, 'application_test' AS table_name, 'FLAG_DOCUMENT_2' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(FLAG_DOCUMENT_2) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_DOCUMENT_2)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_DOCUMENT_2) AS distinct_count, MIN(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) AS min_value, MAX(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) AS max_value, AVG(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) AS mean_value, quantile_cont(CAST(FLAG_DOCUMENT_2 AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 35 AS position, 'application_test' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_REQ_CREDIT_BUREAU_YEAR) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_REQ_CREDIT_BUREAU_YEAR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_REQ_CREDIT_BUREAU_YEAR) AS distinct_count, MIN(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS min_value, MAX(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS max_value, AVG(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE), 0.5) AS median_value FROM c_application_test
UNION ALL
SELECT 0 AS position, 'bureau' AS table_name, 'SK_ID_CURR' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_ID_CURR) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, MIN(CAST(SK_ID_CURR AS DOUBLE)) AS min_value, MAX(CAST(SK_ID_CURR AS DOUBLE)) AS max_value, AVG(CAST(SK_ID_CURR AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_ID_CURR AS DOUBLE), 0.5) AS median_value FROM c_bureau
UNION ALL
SELECT 1 AS position, 'bureau' AS table_name, 'SK_ID_BUREAU' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_ID_BUREAU) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_BUREAU)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_BUREAU) AS distinct_count, MIN(CAST(SK_ID_BUREAU AS DOUBLE)) AS min_value, MAX(CAST(SK_ID_BUREAU AS DOUBLE)) AS max_value, AVG(CAST(SK_ID_BUREAU AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_ID_BUREAU AS DOUBLE), 0.5) AS median_value FROM c_bureau
UNION ALL
SELECT 2 AS position, 'bureau' AS table_name, 'CREDIT_ACTIVE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CREDIT_ACTIVE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CREDIT_ACTIVE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CREDIT_ACTIVE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_bureau
UNION ALL
SELECT 3 AS position, 'bureau' AS table_name, 'CREDIT_CURRENCY' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CREDIT_CURRENCY) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CREDIT_CURRENCY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CREDIT_CURRENCY) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_bureau
UNION ALL
SELECT 4 AS position, 'bureau' AS table_name, 'DAYS_CREDIT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_CREDIT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_CREDIT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_CREDIT) AS distinct_count, MIN(CAST(DAYS_CREDIT AS DOUBLE)) AS min_value, MAX(CAST(DAYS_CREDIT AS DOUBLE)) AS max_value, AVG(CAST(DAYS_CREDIT AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_CREDIT AS DOUBLE), 0.5) AS median_value FROM c_bureau
UNION ALL
SELECT 5 AS position, 'bureau' AS table_name, 'CREDIT_DAY_OVERDUE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CREDIT_DAY_OVERDUE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CREDIT_DAY_OVERDUE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CREDIT_DAY_OVERDUE) AS distinct_count, MIN(CAST(CREDIT_DAY_OVERDUE AS DOUBLE)) AS min_value, MAX(CAST(CREDIT_DAY_OVERDUE AS DOUBLE)) AS max_value, AVG(CAST(CREDIT_DAY_OVERDUE AS DOUBLE)) AS mean_value, quantile_cont(CAST(CREDIT_DAY_OVERDUE AS DOUBLE), 0.5) AS median_value FROM c_bureau
UNION ALL
SELECT 6 AS position, 'bureau' AS table_name, 'DAYS_CREDIT_ENDDATE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_CREDIT_ENDDATE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_CREDIT_ENDDATE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_CREDIT_ENDDATE) AS distinct_count, MIN(CAST(DAYS_CREDIT_ENDDATE AS DOUBLE)) AS min_value, MAX(CAST(DAYS_CREDIT_ENDDATE AS DOUBLE)) AS max_value, AVG(CAST(DAYS_CREDIT_ENDDATE AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_CREDIT_ENDDATE AS DOUBLE), 0.5) AS median_value FROM c_bureau
UNION ALL
SELECT 7 AS position, 'bureau' AS table_name, 'DAYS_ENDDATE_FACT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_ENDDATE_FACT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_ENDDATE_FACT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_ENDDATE_FACT) AS distinct_count, MIN(CAST(DAYS_ENDDATE_FACT AS DOUBLE)) AS min_value, MAX(CAST(DAYS_ENDDATE_FACT AS DOUBLE)) AS max_value, AVG(CAST(DAYS_ENDDATE_FACT AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_ENDDATE_FACT AS DOUBLE), 0.5) AS median_value FROM c_bureau
UNION ALL
SELECT 8 AS position, 'bureau' AS table_name, 'AMT_CREDIT_MAX_OVERDUE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_CREDIT_MAX_OVERDUE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_CREDIT_MAX_OVERDUE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_CREDIT_MAX_OVERDUE) AS distinct_count, MIN(CAST(AMT_CREDIT_MAX_OVERDUE AS DOUBLE)) AS min_value, MAX(CAST(AMT_CREDIT_MAX_OVERDUE AS DOUBLE)) AS max_value, AVG(CAST(AMT_CREDIT_MAX_OVERDUE AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_CREDIT_MAX_OVERDUE AS DOUBLE), 0.5) AS median_value FROM c_bureau
UNION ALL
SELECT 9 AS position, 'bureau' AS table_name, 'CNT_CREDIT_PROLONG' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CNT_CREDIT_PROLONG) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CNT_CREDIT_PROLONG)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CNT_CREDIT_PROLONG) AS distinct_count, MIN(CAST(CNT_CREDIT_PROLONG AS DOUBLE)) AS min_value, MAX(CAST(CNT_CREDIT_PROLONG AS DOUBLE)) AS max_value, AVG(CAST(CNT_CREDIT_PROLONG AS DOUBLE)) AS mean_value, quantile_cont(CAST(CNT_CREDIT_PROLONG AS DOUBLE), 0.5) AS median_value FROM c_bureau
UNION ALL
SELECT 10 AS position, 'bureau' AS table_name, 'AMT_CREDIT_SUM' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_CREDIT_SUM) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_CREDIT_SUM)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_CREDIT_SUM) AS distinct_count, MIN(CAST(AMT_CREDIT_SUM AS DOUBLE)) AS min_value, MAX(CAST(AMT_CREDIT_SUM AS DOUBLE)) AS max_value, AVG(CAST(AMT_CREDIT_SUM AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_CREDIT_SUM AS DOUBLE), 0.5) AS median_value FROM c_bureau
UNION ALL
SELECT 11 AS position, 'bureau' AS table_name, 'AMT_CREDIT_SUM_DEBT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_CREDIT_SUM_DEBT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_CREDIT_SUM_DEBT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_CREDIT_SUM_DEBT) AS distinct_count, MIN(CAST(AMT_CREDIT_SUM_DEBT AS DOUBLE)) AS min_value, MAX(CAST(AMT_CREDIT_SUM_DEBT AS DOUBLE)) AS max_value, AVG(CAST(AMT_CREDIT_SUM_DEBT AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_CREDIT_SUM_DEBT AS DOUBLE), 0.5) AS median_value FROM c_bureau
UNION ALL
SELECT 12 AS position, 'bureau' AS table_name, 'AMT_CREDIT_SUM_LIMIT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_CREDIT_SUM_LIMIT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_CREDIT_SUM_LIMIT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_CREDIT_SUM_LIMIT) AS distinct_count, MIN(CAST(AMT_CREDIT_SUM_LIMIT AS DOUBLE)) AS min_value, MAX(CAST(AMT_CREDIT_SUM_LIMIT AS DOUBLE)) AS max_value, AVG(CAST(AMT_CREDIT_SUM_LIMIT AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_CREDIT_SUM_LIMIT AS DOUBLE), 0.5) AS median_value FROM c_bureau
UNION ALL
SELECT 13 AS position, 'bureau' AS table_name, 'AMT_CREDIT_SUM_OVERDUE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_CREDIT_SUM_OVERDUE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_CREDIT_SUM_OVERDUE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_CREDIT_SUM_OVERDUE) AS distinct_count, MIN(CAST(AMT_CREDIT_SUM_OVERDUE AS DOUBLE)) AS min_value, MAX(CAST(AMT_CREDIT_SUM_OVERDUE AS DOUBLE)) AS max_value, AVG(CAST(AMT_CREDIT_SUM_OVERDUE AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_CREDIT_SUM_OVERDUE AS DOUBLE), 0.5) AS median_value FROM c_bureau
UNION ALL
SELECT 14 AS position, 'bureau' AS table_name, 'CREDIT_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CREDIT_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CREDIT_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CREDIT_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_bureau
UNION ALL
SELECT 15 AS position, 'bureau' AS table_name, 'DAYS_CREDIT_UPDATE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_CREDIT_UPDATE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_CREDIT_UPDATE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_CREDIT_UPDATE) AS distinct_count, MIN(CAST(DAYS_CREDIT_UPDATE AS DOUBLE)) AS min_value, MAX(CAST(DAYS_CREDIT_UPDATE AS DOUBLE)) AS max_value, AVG(CAST(DAYS_CREDIT_UPDATE AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_CREDIT_UPDATE AS DOUBLE), 0.5) AS median_value FROM c_bureau
UNION ALL
SELECT 16 AS position, 'bureau' AS table_name, 'AMT_ANNUITY' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_ANNUITY) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_ANNUITY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_ANNUITY) AS distinct_count, MIN(CAST(AMT_ANNUITY AS DOUBLE)) AS min_value, MAX(CAST(AMT_ANNUITY AS DOUBLE)) AS max_value, AVG(CAST(AMT_ANNUITY AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_ANNUITY AS DOUBLE), 0.5) AS median_value FROM c_bureau
UNION ALL
SELECT 0 AS position, 'bureau_balance' AS table_name, 'SK_ID_BUREAU' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_ID_BUREAU) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_BUREAU)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_BUREAU) AS distinct_count, MIN(CAST(SK_ID_BUREAU AS DOUBLE)) AS min_value, MAX(CAST(SK_ID_BUREAU AS DOUBLE)) AS max_value, AVG(CAST(SK_ID_BUREAU AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_ID_BUREAU AS DOUBLE), 0.5) AS median_value FROM c_bureau_balance
UNION ALL
SELECT 1 AS position, 'bureau_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(MONTHS_BALANCE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(MONTHS_BALANCE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT MONTHS_BALANCE) AS distinct_count, MIN(CAST(MONTHS_BALANCE AS DOUBLE)) AS min_value, MAX(CAST(MONTHS_BALANCE AS DOUBLE)) AS max_value, AVG(CAST(MONTHS_BALANCE AS DOUBLE)) AS mean_value, quantile_cont(CAST(MONTHS_BALANCE AS DOUBLE), 0.5) AS median_value FROM c_bureau_balance
UNION ALL
SELECT 2 AS position, 'bureau_balance' AS table_name, 'STATUS' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(STATUS) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(STATUS)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT STATUS) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_bureau_balance
UNION ALL
SELECT 0 AS position, 'previous_application' AS table_name, 'SK_ID_PREV' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_ID_PREV) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_PREV)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_PREV) AS distinct_count, MIN(CAST(SK_ID_PREV AS DOUBLE)) AS min_value, MAX(CAST(SK_ID_PREV AS DOUBLE)) AS max_value, AVG(CAST(SK_ID_PREV AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_ID_PREV AS DOUBLE), 0.5) AS median_value FROM c_previous_application
UNION ALL
SELECT 1 AS position, 'previous_application' AS table_name, 'SK_ID_CURR' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_ID_CURR) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, MIN(CAST(SK_ID_CURR AS DOUBLE)) AS min_value, MAX(CAST(SK_ID_CURR AS DOUBLE)) AS max_value, AVG(CAST(SK_ID_CURR AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_ID_CURR AS DOUBLE), 0.5) AS median_value FROM c_previous_application
UNION ALL
SELECT 2 AS position, 'previous_application' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_CONTRACT_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CONTRACT_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CONTRACT_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_previous_application
UNION ALL
SELECT 3 AS position, 'previous_application' AS table_name, 'AMT_ANNUITY' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_ANNUITY) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_ANNUITY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_ANNUITY) AS distinct_count, MIN(CAST(AMT_ANNUITY AS DOUBLE)) AS min_value, MAX(CAST(AMT_ANNUITY AS DOUBLE)) AS max_value, AVG(CAST(AMT_ANNUITY AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_ANNUITY AS DOUBLE), 0.5) AS median_value FROM c_previous_application
UNION ALL
SELECT 4 AS position, 'previous_application' AS table_name, 'AMT_APPLICATION' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_APPLICATION) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_APPLICATION)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_APPLICATION) AS distinct_count, MIN(CAST(AMT_APPLICATION AS DOUBLE)) AS min_value, MAX(CAST(AMT_APPLICATION AS DOUBLE)) AS max_value, AVG(CAST(AMT_APPLICATION AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_APPLICATION AS DOUBLE), 0.5) AS median_value FROM c_previous_application
UNION ALL
SELECT 5 AS position, 'previous_application' AS table_name, 'AMT_CREDIT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_CREDIT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_CREDIT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_CREDIT) AS distinct_count, MIN(CAST(AMT_CREDIT AS DOUBLE)) AS min_value, MAX(CAST(AMT_CREDIT AS DOUBLE)) AS max_value, AVG(CAST(AMT_CREDIT AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_CREDIT AS DOUBLE), 0.5) AS median_value FROM c_previous_application
UNION ALL
SELECT 6 AS position, 'previous_application' AS table_name, 'AMT_DOWN_PAYMENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_DOWN_PAYMENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_DOWN_PAYMENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_DOWN_PAYMENT) AS distinct_count, MIN(CAST(AMT_DOWN_PAYMENT AS DOUBLE)) AS min_value, MAX(CAST(AMT_DOWN_PAYMENT AS DOUBLE)) AS max_value, AVG(CAST(AMT_DOWN_PAYMENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_DOWN_PAYMENT AS DOUBLE), 0.5) AS median_value FROM c_previous_application
UNION ALL
SELECT 7 AS position, 'previous_application' AS table_name, 'AMT_GOODS_PRICE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_GOODS_PRICE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_GOODS_PRICE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_GOODS_PRICE) AS distinct_count, MIN(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS min_value, MAX(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS max_value, AVG(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_GOODS_PRICE AS DOUBLE), 0.5) AS median_value FROM c_previous_application
UNION ALL
SELECT 8 AS position, 'previous_application' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(WEEKDAY_APPR_PROCESS_START) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(WEEKDAY_APPR_PROCESS_START)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT WEEKDAY_APPR_PROCESS_START) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_previous_application
UNION ALL
SELECT 9 AS position, 'previous_application' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(HOUR_APPR_PROCESS_START) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(HOUR_APPR_PROCESS_START)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT HOUR_APPR_PROCESS_START) AS distinct_count, MIN(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS min_value, MAX(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS max_value, AVG(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS mean_value, quantile_cont(CAST(HOUR_APPR_PROCESS_START AS DOUBLE), 0.5) AS median_value FROM c_previous_application
UNION ALL
SELECT 10 AS position, 'previous_application' AS table_name, 'FLAG_LAST_APPL_PER_CONTRACT' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(FLAG_LAST_APPL_PER_CONTRACT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_LAST_APPL_PER_CONTRACT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_LAST_APPL_PER_CONTRACT) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_previous_application
UNION ALL
SELECT 11 AS position, 'previous_application' AS table_name, 'NFLAG_LAST_APPL_IN_DAY' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NFLAG_LAST_APPL_IN_DAY) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NFLAG_LAST_APPL_IN_DAY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NFLAG_LAST_APPL_IN_DAY) AS distinct_count, MIN(CAST(NFLAG_LAST_APPL_IN_DAY AS DOUBLE)) AS min_value, MAX(CAST(NFLAG_LAST_APPL_IN_DAY AS DOUBLE)) AS max_value, AVG(CAST(NFLAG_LAST_APPL_IN_DAY AS DOUBLE)) AS mean_value, quantile_cont(CAST(NFLAG_LAST_APPL_IN_DAY AS DOUBLE), 0.5) AS median_value FROM c_previous_application
UNION ALL
SELECT 12 AS position, 'previous_application' AS table_name, 'RATE_DOWN_PAYMENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(RATE_DOWN_PAYMENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(RATE_DOWN_PAYMENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT RATE_DOWN_PAYMENT) AS distinct_count, MIN(CAST(RATE_DOWN_PAYMENT AS DOUBLE)) AS min_value, MAX(CAST(RATE_DOWN_PAYMENT AS DOUBLE)) AS max_value, AVG(CAST(RATE_DOWN_PAYMENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(RATE_DOWN_PAYMENT AS DOUBLE), 0.5) AS median_value FROM c_previous_application
UNION ALL
SELECT 13 AS position, 'previous_application' AS table_name, 'NAME_CASH_LOAN_PURPOSE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_CASH_LOAN_PURPOSE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CASH_LOAN_PURPOSE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CASH_LOAN_PURPOSE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_previous_application
UNION ALL
SELECT 14 AS position, 'previous_application' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_CONTRACT_STATUS) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CONTRACT_STATUS)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CONTRACT_STATUS) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_previous_application
UNION ALL
SELECT 15 AS position, 'previous_application' AS table_name, 'DAYS_DECISION' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_DECISION) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_DECISION)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_DECISION) AS distinct_count, MIN(CAST(DAYS_DECISION AS DOUBLE)) AS min_value, MAX(CAST(DAYS_DECISION AS DOUBLE)) AS max_value, AVG(CAST(DAYS_DECISION AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_DECISION AS DOUBLE), 0.5) AS median_value FROM c_previous_application
UNION ALL
SELECT 16 AS position, 'previous_application' AS table_name, 'NAME_PAYMENT_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_PAYMENT_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_PAYMENT_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_PAYMENT_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_previous_application
UNION ALL
SELECT 17 AS position, 'previous_application' AS table_name, 'CODE_REJECT_REASON' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CODE_REJECT_REASON) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CODE_REJECT_REASON)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CODE_REJECT_REASON) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_previous_application
UNION ALL
SELECT 18 AS position, 'previous_application' AS table_name, 'NAME_TYPE_SUITE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_TYPE_SUITE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_TYPE_SUITE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_TYPE_SUITE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_previous_application
UNION ALL
SELECT 19 AS position, 'previous_application' AS table_name, 'NAME_CLIENT_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_CLIENT_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CLIENT_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CLIENT_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_previous_application
UNION ALL
SELECT 20 AS position, 'previous_application' AS table_name, 'NAME_GOODS_CATEGORY' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_GOODS_CATEGORY) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_GOODS_CATEGORY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_GOODS_CATEGORY) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_previous_application
UNION ALL
SELECT 21 AS position, 'previous_application' AS table_name, 'CHANNEL_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CHANNEL_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CHANNEL_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CHANNEL_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_previous_application
UNION ALL
SELECT 22 AS position, 'previous_application' AS table_name, 'SELLERPLACE_AREA' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SELLERPLACE_AREA) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SELLERPLACE_AREA)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SELLERPLACE_AREA) AS distinct_count, MIN(CAST(SELLERPLACE_AREA AS DOUBLE)) AS min_value, MAX(CAST(SELLERPLACE_AREA AS DOUBLE)) AS max_value, AVG(CAST(SELLERPLACE_AREA AS DOUBLE)) AS mean_value, quantile_cont(CAST(SELLERPLACE_AREA AS DOUBLE), 0.5) AS median_value FROM c_previous_application
UNION ALL
SELECT 23 AS position, 'previous_application' AS table_name, 'CNT_PAYMENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CNT_PAYMENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CNT_PAYMENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CNT_PAYMENT) AS distinct_count, MIN(CAST(CNT_PAYMENT AS DOUBLE)) AS min_value, MAX(CAST(CNT_PAYMENT AS DOUBLE)) AS max_value, AVG(CAST(CNT_PAYMENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(CNT_PAYMENT AS DOUBLE), 0.5) AS median_value FROM c_previous_application
UNION ALL
SELECT 24 AS position, 'previous_application' AS table_name, 'NAME_YIELD_GROUP' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_YIELD_GROUP) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_YIELD_GROUP)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_YIELD_GROUP) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_previous_application
UNION ALL
SELECT 25 AS position, 'previous_application' AS table_name, 'PRODUCT_COMBINATION' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(PRODUCT_COMBINATION) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(PRODUCT_COMBINATION)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT PRODUCT_COMBINATION) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_previous_application
UNION ALL
SELECT 26 AS position, 'previous_application' AS table_name, 'DAYS_FIRST_DUE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_FIRST_DUE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_FIRST_DUE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_FIRST_DUE) AS distinct_count, MIN(CAST(DAYS_FIRST_DUE AS DOUBLE)) AS min_value, MAX(CAST(DAYS_FIRST_DUE AS DOUBLE)) AS max_value, AVG(CAST(DAYS_FIRST_DUE AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_FIRST_DUE AS DOUBLE), 0.5) AS median_value FROM c_previous_application
UNION ALL
SELECT 27 AS position, 'previous_application' AS table_name, 'DAYS_LAST_DUE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_LAST_DUE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_LAST_DUE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_LAST_DUE) AS distinct_count, MIN(CAST(DAYS_LAST_DUE AS DOUBLE)) AS min_value, MAX(CAST(DAYS_LAST_DUE AS DOUBLE)) AS max_value, AVG(CAST(DAYS_LAST_DUE AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_LAST_DUE AS DOUBLE), 0.5) AS median_value FROM c_previous_application
UNION ALL
SELECT 28 AS position, 'previous_application' AS table_name, 'DAYS_TERMINATION' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_TERMINATION) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_TERMINATION)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_TERMINATION) AS distinct_count, MIN(CAST(DAYS_TERMINATION AS DOUBLE)) AS min_value, MAX(CAST(DAYS_TERMINATION AS DOUBLE)) AS max_value, AVG(CAST(DAYS_TERMINATION AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_TERMINATION AS DOUBLE), 0.5) AS median_value FROM c_previous_application
UNION ALL
SELECT 0 AS position, 'pos_cash_balance' AS table_name, 'SK_ID_PREV' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_ID_PREV) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_PREV)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_PREV) AS distinct_count, MIN(CAST(SK_ID_PREV AS DOUBLE)) AS min_value, MAX(CAST(SK_ID_PREV AS DOUBLE)) AS max_value, AVG(CAST(SK_ID_PREV AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_ID_PREV AS DOUBLE), 0.5) AS median_value FROM c_pos_cash_balance
UNION ALL
SELECT 1 AS position, 'pos_cash_balance' AS table_name, 'SK_ID_CURR' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_ID_CURR) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, MIN(CAST(SK_ID_CURR AS DOUBLE)) AS min_value, MAX(CAST(SK_ID_CURR AS DOUBLE)) AS max_value, AVG(CAST(SK_ID_CURR AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_ID_CURR AS DOUBLE), 0.5) AS median_value FROM c_pos_cash_balance
UNION ALL
SELECT 2 AS position, 'pos_cash_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(MONTHS_BALANCE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(MONTHS_BALANCE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT MONTHS_BALANCE) AS distinct_count, MIN(CAST(MONTHS_BALANCE AS DOUBLE)) AS min_value, MAX(CAST(MONTHS_BALANCE AS DOUBLE)) AS max_value, AVG(CAST(MONTHS_BALANCE AS DOUBLE)) AS mean_value, quantile_cont(CAST(MONTHS_BALANCE AS DOUBLE), 0.5) AS median_value FROM c_pos_cash_balance
UNION ALL
SELECT 3 AS position, 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CNT_INSTALMENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CNT_INSTALMENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CNT_INSTALMENT) AS distinct_count, MIN(CAST(CNT_INSTALMENT AS DOUBLE)) AS min_value, MAX(CAST(CNT_INSTALMENT AS DOUBLE)) AS max_value, AVG(CAST(CNT_INSTALMENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(CNT_INSTALMENT AS DOUBLE), 0.5) AS median_value FROM c_pos_cash_balance
UNION ALL
SELECT 4 AS position, 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT_FUTURE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CNT_INSTALMENT_FUTURE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CNT_INSTALMENT_FUTURE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CNT_INSTALMENT_FUTURE) AS distinct_count, MIN(CAST(CNT_INSTALMENT_FUTURE AS DOUBLE)) AS min_value, MAX(CAST(CNT_INSTALMENT_FUTURE AS DOUBLE)) AS max_value, AVG(CAST(CNT_INSTALMENT_FUTURE AS DOUBLE)) AS mean_value, quantile_cont(CAST(CNT_INSTALMENT_FUTURE AS DOUBLE), 0.5) AS median_value FROM c_pos_cash_balance
UNION ALL
SELECT 5 AS position, 'pos_cash_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_CONTRACT_STATUS) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CONTRACT_STATUS)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CONTRACT_STATUS) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_pos_cash_balance
UNION ALL
SELECT 6 AS position, 'pos_cash_balance' AS table_name, 'SK_DPD' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_DPD) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_DPD)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_DPD) AS distinct_count, MIN(CAST(SK_DPD AS DOUBLE)) AS min_value, MAX(CAST(SK_DPD AS DOUBLE)) AS max_value, AVG(CAST(SK_DPD AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_DPD AS DOUBLE), 0.5) AS median_value FROM c_pos_cash_balance
UNION ALL
SELECT 7 AS position, 'pos_cash_balance' AS table_name, 'SK_DPD_DEF' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_DPD_DEF) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_DPD_DEF)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_DPD_DEF) AS distinct_count, MIN(CAST(SK_DPD_DEF AS DOUBLE)) AS min_value, MAX(CAST(SK_DPD_DEF AS DOUBLE)) AS max_value, AVG(CAST(SK_DPD_DEF AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_DPD_DEF AS DOUBLE), 0.5) AS median_value FROM c_pos_cash_balance
UNION ALL
SELECT 0 AS position, 'credit_card_balance' AS table_name, 'SK_ID_PREV' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_ID_PREV) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_PREV)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_PREV) AS distinct_count, MIN(CAST(SK_ID_PREV AS DOUBLE)) AS min_value, MAX(CAST(SK_ID_PREV AS DOUBLE)) AS max_value, AVG(CAST(SK_ID_PREV AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_ID_PREV AS DOUBLE), 0.5) AS median_value FROM c_credit_card_balance
UNION ALL
SELECT 1 AS position, 'credit_card_balance' AS table_name, 'SK_ID_CURR' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_ID_CURR) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, MIN(CAST(SK_ID_CURR AS DOUBLE)) AS min_value, MAX(CAST(SK_ID_CURR AS DOUBLE)) AS max_value, AVG(CAST(SK_ID_CURR AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_ID_CURR AS DOUBLE), 0.5) AS median_value FROM c_credit_card_balance
UNION ALL
SELECT 2 AS position, 'credit_card_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(MONTHS_BALANCE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(MONTHS_BALANCE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT MONTHS_BALANCE) AS distinct_count, MIN(CAST(MONTHS_BALANCE AS DOUBLE)) AS min_value, MAX(CAST(MONTHS_BALANCE AS DOUBLE)) AS max_value, AVG(CAST(MONTHS_BALANCE AS DOUBLE)) AS mean_value, quantile_cont(CAST(MONTHS_BALANCE AS DOUBLE), 0.5) AS median_value FROM c_credit_card_balance
UNION ALL
SELECT 3 AS position, 'credit_card_balance' AS table_name, 'AMT_BALANCE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_BALANCE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_BALANCE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_BALANCE) AS distinct_count, MIN(CAST(AMT_BALANCE AS DOUBLE)) AS min_value, MAX(CAST(AMT_BALANCE AS DOUBLE)) AS max_value, AVG(CAST(AMT_BALANCE AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_BALANCE AS DOUBLE), 0.5) AS median_value FROM c_credit_card_balance
UNION ALL
SELECT 4 AS position, 'credit_card_balance' AS table_name, 'AMT_CREDIT_LIMIT_ACTUAL' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_CREDIT_LIMIT_ACTUAL) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_CREDIT_LIMIT_ACTUAL)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_CREDIT_LIMIT_ACTUAL) AS distinct_count, MIN(CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE)) AS min_value, MAX(CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE)) AS max_value, AVG(CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE), 0.5) AS median_value FROM c_credit_card_balance
UNION ALL
SELECT 5 AS position, 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_ATM_CURRENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_DRAWINGS_ATM_CURRENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_DRAWINGS_ATM_CURRENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_DRAWINGS_ATM_CURRENT) AS distinct_count, MIN(CAST(AMT_DRAWINGS_ATM_CURRENT AS DOUBLE)) AS min_value, MAX(CAST(AMT_DRAWINGS_ATM_CURRENT AS DOUBLE)) AS max_value, AVG(CAST(AMT_DRAWINGS_ATM_CURRENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_DRAWINGS_ATM_CURRENT AS DOUBLE), 0.5) AS median_value FROM c_credit_card_balance
UNION ALL
SELECT 6 AS position, 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_CURRENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_DRAWINGS_CURRENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_DRAWINGS_CURRENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_DRAWINGS_CURRENT) AS distinct_count, MIN(CAST(AMT_DRAWINGS_CURRENT AS DOUBLE)) AS min_value, MAX(CAST(AMT_DRAWINGS_CURRENT AS DOUBLE)) AS max_value, AVG(CAST(AMT_DRAWINGS_CURRENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_DRAWINGS_CURRENT AS DOUBLE), 0.5) AS median_value FROM c_credit_card_balance
UNION ALL
SELECT 7 AS position, 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_POS_CURRENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_DRAWINGS_POS_CURRENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_DRAWINGS_POS_CURRENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_DRAWINGS_POS_CURRENT) AS distinct_count, MIN(CAST(AMT_DRAWINGS_POS_CURRENT AS DOUBLE)) AS min_value, MAX(CAST(AMT_DRAWINGS_POS_CURRENT AS DOUBLE)) AS max_value, AVG(CAST(AMT_DRAWINGS_POS_CURRENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_DRAWINGS_POS_CURRENT AS DOUBLE), 0.5) AS median_value FROM c_credit_card_balance
UNION ALL
SELECT 8 AS position, 'credit_card_balance' AS table_name, 'AMT_INST_MIN_REGULARITY' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_INST_MIN_REGULARITY) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_INST_MIN_REGULARITY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_INST_MIN_REGULARITY) AS distinct_count, MIN(CAST(AMT_INST_MIN_REGULARITY AS DOUBLE)) AS min_value, MAX(CAST(AMT_INST_MIN_REGULARITY AS DOUBLE)) AS max_value, AVG(CAST(AMT_INST_MIN_REGULARITY AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_INST_MIN_REGULARITY AS DOUBLE), 0.5) AS median_value FROM c_credit_card_balance
UNION ALL
SELECT 9 AS position, 'credit_card_balance' AS table_name, 'AMT_PAYMENT_CURRENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_PAYMENT_CURRENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_PAYMENT_CURRENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_PAYMENT_CURRENT) AS distinct_count, MIN(CAST(AMT_PAYMENT_CURRENT AS DOUBLE)) AS min_value, MAX(CAST(AMT_PAYMENT_CURRENT AS DOUBLE)) AS max_value, AVG(CAST(AMT_PAYMENT_CURRENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_PAYMENT_CURRENT AS DOUBLE), 0.5) AS median_value FROM c_credit_card_balance
UNION ALL
SELECT 10 AS position, 'credit_card_balance' AS table_name, 'AMT_PAYMENT_TOTAL_CURRENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_PAYMENT_TOTAL_CURRENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_PAYMENT_TOTAL_CURRENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_PAYMENT_TOTAL_CURRENT) AS distinct_count, MIN(CAST(AMT_PAYMENT_TOTAL_CURRENT AS DOUBLE)) AS min_value, MAX(CAST(AMT_PAYMENT_TOTAL_CURRENT AS DOUBLE)) AS max_value, AVG(CAST(AMT_PAYMENT_TOTAL_CURRENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_PAYMENT_TOTAL_CURRENT AS DOUBLE), 0.5) AS median_value FROM c_credit_card_balance
UNION ALL
SELECT 11 AS position, 'credit_card_balance' AS table_name, 'AMT_TOTAL_RECEIVABLE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_TOTAL_RECEIVABLE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_TOTAL_RECEIVABLE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_TOTAL_RECEIVABLE) AS distinct_count, MIN(CAST(AMT_TOTAL_RECEIVABLE AS DOUBLE)) AS min_value, MAX(CAST(AMT_TOTAL_RECEIVABLE AS DOUBLE)) AS max_value, AVG(CAST(AMT_TOTAL_RECEIVABLE AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_TOTAL_RECEIVABLE AS DOUBLE), 0.5) AS median_value FROM c_credit_card_balance
UNION ALL
SELECT 12 AS position, 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_CURRENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CNT_DRAWINGS_CURRENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CNT_DRAWINGS_CURRENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CNT_DRAWINGS_CURRENT) AS distinct_count, MIN(CAST(CNT_DRAWINGS_CURRENT AS DOUBLE)) AS min_value, MAX(CAST(CNT_DRAWINGS_CURRENT AS DOUBLE)) AS max_value, AVG(CAST(CNT_DRAWINGS_CURRENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(CNT_DRAWINGS_CURRENT AS DOUBLE), 0.5) AS median_value FROM c_credit_card_balance
UNION ALL
SELECT 13 AS position, 'credit_card_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_CONTRACT_STATUS) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CONTRACT_STATUS)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CONTRACT_STATUS) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_credit_card_balance
UNION ALL
SELECT 14 AS position, 'credit_card_balance' AS table_name, 'SK_DPD' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_DPD) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_DPD)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_DPD) AS distinct_count, MIN(CAST(SK_DPD AS DOUBLE)) AS min_value, MAX(CAST(SK_DPD AS DOUBLE)) AS max_value, AVG(CAST(SK_DPD AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_DPD AS DOUBLE), 0.5) AS median_value FROM c_credit_card_balance
UNION ALL
SELECT 15 AS position, 'credit_card_balance' AS table_name, 'SK_DPD_DEF' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_DPD_DEF) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_DPD_DEF)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_DPD_DEF) AS distinct_count, MIN(CAST(SK_DPD_DEF AS DOUBLE)) AS min_value, MAX(CAST(SK_DPD_DEF AS DOUBLE)) AS max_value, AVG(CAST(SK_DPD_DEF AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_DPD_DEF AS DOUBLE), 0.5) AS median_value FROM c_credit_card_balance
UNION ALL
SELECT 0 AS position, 'installments_payments' AS table_name, 'SK_ID_PREV' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_ID_PREV) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_PREV)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_PREV) AS distinct_count, MIN(CAST(SK_ID_PREV AS DOUBLE)) AS min_value, MAX(CAST(SK_ID_PREV AS DOUBLE)) AS max_value, AVG(CAST(SK_ID_PREV AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_ID_PREV AS DOUBLE), 0.5) AS median_value FROM c_installments_payments
UNION ALL
SELECT 1 AS position, 'installments_payments' AS table_name, 'SK_ID_CURR' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_ID_CURR) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, MIN(CAST(SK_ID_CURR AS DOUBLE)) AS min_value, MAX(CAST(SK_ID_CURR AS DOUBLE)) AS max_value, AVG(CAST(SK_ID_CURR AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_ID_CURR AS DOUBLE), 0.5) AS median_value FROM c_installments_payments
UNION ALL
SELECT 2 AS position, 'installments_payments' AS table_name, 'NUM_INSTALMENT_VERSION' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NUM_INSTALMENT_VERSION) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NUM_INSTALMENT_VERSION)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NUM_INSTALMENT_VERSION) AS distinct_count, MIN(CAST(NUM_INSTALMENT_VERSION AS DOUBLE)) AS min_value, MAX(CAST(NUM_INSTALMENT_VERSION AS DOUBLE)) AS max_value, AVG(CAST(NUM_INSTALMENT_VERSION AS DOUBLE)) AS mean_value, quantile_cont(CAST(NUM_INSTALMENT_VERSION AS DOUBLE), 0.5) AS median_value FROM c_installments_payments
UNION ALL
SELECT 3 AS position, 'installments_payments' AS table_name, 'NUM_INSTALMENT_NUMBER' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NUM_INSTALMENT_NUMBER) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NUM_INSTALMENT_NUMBER)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NUM_INSTALMENT_NUMBER) AS distinct_count, MIN(CAST(NUM_INSTALMENT_NUMBER AS DOUBLE)) AS min_value, MAX(CAST(NUM_INSTALMENT_NUMBER AS DOUBLE)) AS max_value, AVG(CAST(NUM_INSTALMENT_NUMBER AS DOUBLE)) AS mean_value, quantile_cont(CAST(NUM_INSTALMENT_NUMBER AS DOUBLE), 0.5) AS median_value FROM c_installments_payments
UNION ALL
SELECT 4 AS position, 'installments_payments' AS table_name, 'DAYS_INSTALMENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_INSTALMENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_INSTALMENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_INSTALMENT) AS distinct_count, MIN(CAST(DAYS_INSTALMENT AS DOUBLE)) AS min_value, MAX(CAST(DAYS_INSTALMENT AS DOUBLE)) AS max_value, AVG(CAST(DAYS_INSTALMENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_INSTALMENT AS DOUBLE), 0.5) AS median_value FROM c_installments_payments
UNION ALL
SELECT 5 AS position, 'installments_payments' AS table_name, 'DAYS_ENTRY_PAYMENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_ENTRY_PAYMENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_ENTRY_PAYMENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_ENTRY_PAYMENT) AS distinct_count, MIN(CAST(DAYS_ENTRY_PAYMENT AS DOUBLE)) AS min_value, MAX(CAST(DAYS_ENTRY_PAYMENT AS DOUBLE)) AS max_value, AVG(CAST(DAYS_ENTRY_PAYMENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_ENTRY_PAYMENT AS DOUBLE), 0.5) AS median_value FROM c_installments_payments
UNION ALL
SELECT 6 AS position, 'installments_payments' AS table_name, 'AMT_INSTALMENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_INSTALMENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_INSTALMENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_INSTALMENT) AS distinct_count, MIN(CAST(AMT_INSTALMENT AS DOUBLE)) AS min_value, MAX(CAST(AMT_INSTALMENT AS DOUBLE)) AS max_value, AVG(CAST(AMT_INSTALMENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_INSTALMENT AS DOUBLE), 0.5) AS median_value FROM c_installments_payments
UNION ALL
SELECT 7 AS position, 'installments_payments' AS table_name, 'AMT_PAYMENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_PAYMENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_PAYMENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_PAYMENT) AS distinct_count, MIN(CAST(AMT_PAYMENT AS DOUBLE)) AS min_value, MAX(CAST(AMT_PAYMENT AS DOUBLE)) AS max_value, AVG(CAST(AMT_PAYMENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_PAYMENT AS DOUBLE), 0.5) AS median_value FROM c_installments_payments
)
SELECT table_name, column_name, distinct_count FROM stats WHERE distinct_count <= 1
