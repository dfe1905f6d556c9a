WITH c_application_train AS (SELECT SK_ID_CURR AS SK_ID_CURR, TARGET AS TARGET, NAME_CONTRACT_TYPE AS NAME_CONTRACT_TYPE, CODE_GENDER AS CODE_GENDER, FLAG_OWN_CAR AS FLAG_OWN_CAR, FLAG_OWN_REALTY AS FLAG_OWN_REALTY, CNT_CHILDREN AS CNT_CHILDREN, CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL, CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY, CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE, NAME_TYPE_SUITE AS NAME_TYPE_SUITE, NAME_INCOME_TYPE AS NAME_INCOME_TYPE, NAME_EDUCATION_TYPE AS NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS AS NAME_FAMILY_STATUS, NAME_HOUSING_TYPE AS NAME_HOUSING_TYPE, CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS REGION_POPULATION_RELATIVE, DAYS_BIRTH AS DAYS_BIRTH, DAYS_EMPLOYED AS DAYS_EMPLOYED, CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DAYS_REGISTRATION, DAYS_ID_PUBLISH AS DAYS_ID_PUBLISH, CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS OWN_CAR_AGE, FLAG_MOBIL AS FLAG_MOBIL, FLAG_EMP_PHONE AS FLAG_EMP_PHONE, OCCUPATION_TYPE AS OCCUPATION_TYPE, CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS, REGION_RATING_CLIENT AS REGION_RATING_CLIENT, WEEKDAY_APPR_PROCESS_START AS WEEKDAY_APPR_PROCESS_START, HOUR_APPR_PROCESS_START AS HOUR_APPR_PROCESS_START, ORGANIZATION_TYPE AS ORGANIZATION_TYPE, CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS EXT_SOURCE_1, CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2, CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3, CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS APARTMENTS_AVG, CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE, FLAG_DOCUMENT_2 AS FLAG_DOCUMENT_2, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR FROM application_train),
c_application_test AS (SELECT SK_ID_CURR AS SK_ID_CURR, NAME_CONTRACT_TYPE AS NAME_CONTRACT_TYPE, CODE_GENDER AS CODE_GENDER, FLAG_OWN_CAR AS FLAG_OWN_CAR, FLAG_OWN_REALTY AS FLAG_OWN_REALTY, CNT_CHILDREN AS CNT_CHILDREN, CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL, CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY, CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE, NAME_TYPE_SUITE AS NAME_TYPE_SUITE, NAME_INCOME_TYPE AS NAME_INCOME_TYPE, NAME_EDUCATION_TYPE AS NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS AS NAME_FAMILY_STATUS, NAME_HOUSING_TYPE AS NAME_HOUSING_TYPE, CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS REGION_POPULATION_RELATIVE, DAYS_BIRTH AS DAYS_BIRTH, DAYS_EMPLOYED AS DAYS_EMPLOYED, CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DAYS_REGISTRATION, DAYS_ID_PUBLISH AS DAYS_ID_PUBLISH, CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS OWN_CAR_AGE, FLAG_MOBIL AS FLAG_MOBIL, FLAG_EMP_PHONE AS FLAG_EMP_PHONE, OCCUPATION_TYPE AS OCCUPATION_TYPE, CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS, REGION_RATING_CLIENT AS REGION_RATING_CLIENT, WEEKDAY_APPR_PROCESS_START AS WEEKDAY_APPR_PROCESS_START, HOUR_APPR_PROCESS_START AS HOUR_APPR_PROCESS_START, ORGANIZATION_TYPE AS ORGANIZATION_TYPE, CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS EXT_SOURCE_1, CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2, CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3, CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS APARTMENTS_AVG, CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE, FLAG_DOCUMENT_2 AS FLAG_DOCUMENT_2, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR FROM application_test),
c_bureau AS (SELECT SK_ID_CURR AS SK_ID_CURR, SK_ID_BUREAU AS SK_ID_BUREAU, CREDIT_ACTIVE AS CREDIT_ACTIVE, CREDIT_CURRENCY AS CREDIT_CURRENCY, DAYS_CREDIT AS DAYS_CREDIT, CREDIT_DAY_OVERDUE AS CREDIT_DAY_OVERDUE, CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END AS DAYS_CREDIT_ENDDATE, CASE WHEN isnan(DAYS_ENDDATE_FACT) THEN NULL ELSE DAYS_ENDDATE_FACT END AS DAYS_ENDDATE_FACT, CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END AS AMT_CREDIT_MAX_OVERDUE, CNT_CREDIT_PROLONG AS CNT_CREDIT_PROLONG, CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS AMT_CREDIT_SUM, CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS AMT_CREDIT_SUM_DEBT, CASE WHEN isnan(AMT_CREDIT_SUM_LIMIT) THEN NULL ELSE AMT_CREDIT_SUM_LIMIT END AS AMT_CREDIT_SUM_LIMIT, CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END AS AMT_CREDIT_SUM_OVERDUE, CREDIT_TYPE AS CREDIT_TYPE, DAYS_CREDIT_UPDATE AS DAYS_CREDIT_UPDATE, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY FROM bureau),
c_bureau_balance AS (SELECT SK_ID_BUREAU AS SK_ID_BUREAU, MONTHS_BALANCE AS MONTHS_BALANCE, STATUS AS STATUS FROM bureau_balance),
c_previous_application AS (SELECT SK_ID_PREV AS SK_ID_PREV, SK_ID_CURR AS SK_ID_CURR, NAME_CONTRACT_TYPE AS NAME_CONTRACT_TYPE, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY, CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS AMT_APPLICATION, CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT, CASE WHEN isnan(AMT_DOWN_PAYMENT) THEN NULL ELSE AMT_DOWN_PAYMENT END AS AMT_DOWN_PAYMENT, CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE, WEEKDAY_APPR_PROCESS_START AS WEEKDAY_APPR_PROCESS_START, HOUR_APPR_PROCESS_START AS HOUR_APPR_PROCESS_START, FLAG_LAST_APPL_PER_CONTRACT AS FLAG_LAST_APPL_PER_CONTRACT, NFLAG_LAST_APPL_IN_DAY AS NFLAG_LAST_APPL_IN_DAY, CASE WHEN isnan(RATE_DOWN_PAYMENT) THEN NULL ELSE RATE_DOWN_PAYMENT END AS RATE_DOWN_PAYMENT, NAME_CASH_LOAN_PURPOSE AS NAME_CASH_LOAN_PURPOSE, NAME_CONTRACT_STATUS AS NAME_CONTRACT_STATUS, DAYS_DECISION AS DAYS_DECISION, NAME_PAYMENT_TYPE AS NAME_PAYMENT_TYPE, CODE_REJECT_REASON AS CODE_REJECT_REASON, NAME_TYPE_SUITE AS NAME_TYPE_SUITE, NAME_CLIENT_TYPE AS NAME_CLIENT_TYPE, NAME_GOODS_CATEGORY AS NAME_GOODS_CATEGORY, CHANNEL_TYPE AS CHANNEL_TYPE, SELLERPLACE_AREA AS SELLERPLACE_AREA, CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END AS CNT_PAYMENT, NAME_YIELD_GROUP AS NAME_YIELD_GROUP, PRODUCT_COMBINATION AS PRODUCT_COMBINATION, CASE WHEN isnan(DAYS_FIRST_DUE) THEN NULL ELSE DAYS_FIRST_DUE END AS DAYS_FIRST_DUE, CASE WHEN isnan(DAYS_LAST_DUE) THEN NULL ELSE DAYS_LAST_DUE END AS DAYS_LAST_DUE, CASE WHEN isnan(DAYS_TERMINATION) THEN NULL ELSE DAYS_TERMINATION END AS DAYS_TERMINATION FROM previous_application),
c_pos_cash_balance AS (SELECT SK_ID_PREV AS SK_ID_PREV, SK_ID_CURR AS SK_ID_CURR, MONTHS_BALANCE AS MONTHS_BALANCE, CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END AS CNT_INSTALMENT, CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END AS CNT_INSTALMENT_FUTURE, NAME_CONTRACT_STATUS AS NAME_CONTRACT_STATUS, SK_DPD AS SK_DPD, SK_DPD_DEF AS SK_DPD_DEF FROM pos_cash_balance),
c_credit_card_balance AS (SELECT SK_ID_PREV AS SK_ID_PREV, SK_ID_CURR AS SK_ID_CURR, MONTHS_BALANCE AS MONTHS_BALANCE, CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END AS AMT_BALANCE, AMT_CREDIT_LIMIT_ACTUAL AS AMT_CREDIT_LIMIT_ACTUAL, CASE WHEN isnan(AMT_DRAWINGS_ATM_CURRENT) THEN NULL ELSE AMT_DRAWINGS_ATM_CURRENT END AS AMT_DRAWINGS_ATM_CURRENT, CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END AS AMT_DRAWINGS_CURRENT, CASE WHEN isnan(AMT_DRAWINGS_POS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_POS_CURRENT END AS AMT_DRAWINGS_POS_CURRENT, CASE WHEN isnan(AMT_INST_MIN_REGULARITY) THEN NULL ELSE AMT_INST_MIN_REGULARITY END AS AMT_INST_MIN_REGULARITY, CASE WHEN isnan(AMT_PAYMENT_CURRENT) THEN NULL ELSE AMT_PAYMENT_CURRENT END AS AMT_PAYMENT_CURRENT, CASE WHEN isnan(AMT_PAYMENT_TOTAL_CURRENT) THEN NULL ELSE AMT_PAYMENT_TOTAL_CURRENT END AS AMT_PAYMENT_TOTAL_CURRENT, CASE WHEN isnan(AMT_TOTAL_RECEIVABLE) THEN NULL ELSE AMT_TOTAL_RECEIVABLE END AS AMT_TOTAL_RECEIVABLE, CNT_DRAWINGS_CURRENT AS CNT_DRAWINGS_CURRENT, NAME_CONTRACT_STATUS AS NAME_CONTRACT_STATUS, SK_DPD AS SK_DPD, SK_DPD_DEF AS SK_DPD_DEF FROM credit_card_balance),
c_installments_payments AS (SELECT SK_ID_PREV AS SK_ID_PREV, SK_ID_CURR AS SK_ID_CURR, CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END AS NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER AS NUM_INSTALMENT_NUMBER, CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS DAYS_INSTALMENT, CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS DAYS_ENTRY_PAYMENT, CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS AMT_INSTALMENT, CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS AMT_PAYMENT FROM installments_payments)
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS duplicate_rows FROM (
SELECT 'application_train' AS table_name, (SELECT COUNT(*) FROM c_application_train) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM c_application_train)) AS distinct_rows
UNION ALL
SELECT 'application_test' AS table_name, (SELECT COUNT(*) FROM c_application_test) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM c_application_test)) AS distinct_rows
UNION ALL
SELECT 'bureau' AS table_name, (SELECT COUNT(*) FROM c_bureau) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM c_bureau)) AS distinct_rows
UNION ALL
SELECT 'bureau_balance' AS table_name, (SELECT COUNT(*) FROM c_bureau_balance) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM c_bureau_balance)) AS distinct_rows
UNION ALL
SELECT 'previous_application' AS table_name, (SELECT COUNT(*) FROM c_previous_application) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM c_previous_application)) AS distinct_rows
UNION ALL
SELECT 'pos_cash_balance' AS table_name, (SELECT COUNT(*) FROM c_pos_cash_balance) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM c_pos_cash_balance)) AS distinct_rows
UNION ALL
SELECT 'credit_card_balance' AS table_name, (SELECT COUNT(*) FROM c_credit_card_balance) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM c_credit_card_balance)) AS distinct_rows
UNION ALL
SELECT 'installments_payments' AS table_name, (SELECT COUNT(*) FROM c_installments_payments) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM c_installments_payments)) AS distinct_rows
)
