WITH apps AS (
    SELECT a.SK_ID_CURR, a.NAME_CONTRACT_TYPE, a.CODE_GENDER, a.FLAG_OWN_CAR, a.FLAG_OWN_REALTY, a.CNT_CHILDREN, CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL, CASE WHEN isnan(a.AMT_CREDIT) THEN NULL ELSE a.AMT_CREDIT END AS AMT_CREDIT, CASE WHEN isnan(a.AMT_ANNUITY) THEN NULL ELSE a.AMT_ANNUITY END AS AMT_ANNUITY, CASE WHEN isnan(a.AMT_GOODS_PRICE) THEN NULL ELSE a.AMT_GOODS_PRICE END AS AMT_GOODS_PRICE, a.NAME_TYPE_SUITE, a.NAME_INCOME_TYPE, a.NAME_EDUCATION_TYPE, a.NAME_FAMILY_STATUS, a.NAME_HOUSING_TYPE, CASE WHEN isnan(a.REGION_POPULATION_RELATIVE) THEN NULL ELSE a.REGION_POPULATION_RELATIVE END AS REGION_POPULATION_RELATIVE, a.DAYS_BIRTH, a.DAYS_EMPLOYED, CASE WHEN isnan(a.DAYS_REGISTRATION) THEN NULL ELSE a.DAYS_REGISTRATION END AS DAYS_REGISTRATION, a.DAYS_ID_PUBLISH, CASE WHEN isnan(a.OWN_CAR_AGE) THEN NULL ELSE a.OWN_CAR_AGE END AS OWN_CAR_AGE, a.FLAG_MOBIL, a.FLAG_EMP_PHONE, a.OCCUPATION_TYPE, CASE WHEN isnan(a.CNT_FAM_MEMBERS) THEN NULL ELSE a.CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS, a.REGION_RATING_CLIENT, a.WEEKDAY_APPR_PROCESS_START, a.HOUR_APPR_PROCESS_START, a.ORGANIZATION_TYPE, CASE WHEN isnan(a.EXT_SOURCE_1) THEN NULL ELSE a.EXT_SOURCE_1 END AS EXT_SOURCE_1, CASE WHEN isnan(a.EXT_SOURCE_2) THEN NULL ELSE a.EXT_SOURCE_2 END AS EXT_SOURCE_2, CASE WHEN isnan(a.EXT_SOURCE_3) THEN NULL ELSE a.EXT_SOURCE_3 END AS EXT_SOURCE_3, CASE WHEN isnan(a.APARTMENTS_AVG) THEN NULL ELSE a.APARTMENTS_AVG END AS APARTMENTS_AVG, CASE WHEN isnan(a.DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE a.DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE, a.FLAG_DOCUMENT_2, CASE WHEN isnan(a.AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE a.AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR FROM application_train a
    UNION ALL
    SELECT a.SK_ID_CURR, a.NAME_CONTRACT_TYPE, a.CODE_GENDER, a.FLAG_OWN_CAR, a.FLAG_OWN_REALTY, a.CNT_CHILDREN, CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL, CASE WHEN isnan(a.AMT_CREDIT) THEN NULL ELSE a.AMT_CREDIT END AS AMT_CREDIT, CASE WHEN isnan(a.AMT_ANNUITY) THEN NULL ELSE a.AMT_ANNUITY END AS AMT_ANNUITY, CASE WHEN isnan(a.AMT_GOODS_PRICE) THEN NULL ELSE a.AMT_GOODS_PRICE END AS AMT_GOODS_PRICE, a.NAME_TYPE_SUITE, a.NAME_INCOME_TYPE, a.NAME_EDUCATION_TYPE, a.NAME_FAMILY_STATUS, a.NAME_HOUSING_TYPE, CASE WHEN isnan(a.REGION_POPULATION_RELATIVE) THEN NULL ELSE a.REGION_POPULATION_RELATIVE END AS REGION_POPULATION_RELATIVE, a.DAYS_BIRTH, a.DAYS_EMPLOYED, CASE WHEN isnan(a.DAYS_REGISTRATION) THEN NULL ELSE a.DAYS_REGISTRATION END AS DAYS_REGISTRATION, a.DAYS_ID_PUBLISH, CASE WHEN isnan(a.OWN_CAR_AGE) THEN NULL ELSE a.OWN_CAR_AGE END AS OWN_CAR_AGE, a.FLAG_MOBIL, a.FLAG_EMP_PHONE, a.OCCUPATION_TYPE, CASE WHEN isnan(a.CNT_FAM_MEMBERS) THEN NULL ELSE a.CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS, a.REGION_RATING_CLIENT, a.WEEKDAY_APPR_PROCESS_START, a.HOUR_APPR_PROCESS_START, a.ORGANIZATION_TYPE, CASE WHEN isnan(a.EXT_SOURCE_1) THEN NULL ELSE a.EXT_SOURCE_1 END AS EXT_SOURCE_1, CASE WHEN isnan(a.EXT_SOURCE_2) THEN NULL ELSE a.EXT_SOURCE_2 END AS EXT_SOURCE_2, CASE WHEN isnan(a.EXT_SOURCE_3) THEN NULL ELSE a.EXT_SOURCE_3 END AS EXT_SOURCE_3, CASE WHEN isnan(a.APARTMENTS_AVG) THEN NULL ELSE a.APARTMENTS_AVG END AS APARTMENTS_AVG, CASE WHEN isnan(a.DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE a.DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE, a.FLAG_DOCUMENT_2, CASE WHEN isnan(a.AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE a.AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR FROM application_test a
),
h AS {{historical_features}}
SELECT apps.*, h.bureau_credit_count, h.bureau_active_credit_count, h.bureau_total_credit_sum, h.bureau_total_debt_sum, h.bureau_max_days_overdue, h.bureau_credit_prolong_count, h.bureau_balance_bad_month_count, h.bureau_debt_to_credit_ratio, h.prev_application_count, h.prev_refused_count, h.prev_mean_credit, h.prev_max_credit, h.prev_application_to_credit_ratio, h.prev_refused_rate, h.installment_count, h.late_payment_count, h.mean_payment_ratio, h.late_payment_rate, h.pos_max_dpd, h.cc_max_dpd, h.cc_mean_utilization
FROM apps LEFT JOIN h ON apps.SK_ID_CURR = h.SK_ID_CURR
