WITH ids AS (SELECT DISTINCT SK_ID_CURR FROM score_requests WHERE kind = 'score' AND SK_ID_CURR IS NOT NULL),
store AS {{materialize_feature_store}}
SELECT ids.SK_ID_CURR, store.SK_ID_CURR IS NOT NULL AS found, store.NAME_CONTRACT_TYPE, store.CODE_GENDER, store.FLAG_OWN_CAR, store.FLAG_OWN_REALTY, store.CNT_CHILDREN, store.AMT_INCOME_TOTAL, store.AMT_CREDIT, store.AMT_ANNUITY, store.AMT_GOODS_PRICE, store.NAME_TYPE_SUITE, store.NAME_INCOME_TYPE, store.NAME_EDUCATION_TYPE, store.NAME_FAMILY_STATUS, store.NAME_HOUSING_TYPE, store.REGION_POPULATION_RELATIVE, store.DAYS_BIRTH, store.DAYS_EMPLOYED, store.DAYS_REGISTRATION, store.DAYS_ID_PUBLISH, store.OWN_CAR_AGE, store.FLAG_MOBIL, store.FLAG_EMP_PHONE, store.OCCUPATION_TYPE, store.CNT_FAM_MEMBERS, store.REGION_RATING_CLIENT, store.WEEKDAY_APPR_PROCESS_START, store.HOUR_APPR_PROCESS_START, store.ORGANIZATION_TYPE, store.EXT_SOURCE_1, store.EXT_SOURCE_2, store.EXT_SOURCE_3, store.APARTMENTS_AVG, store.DAYS_LAST_PHONE_CHANGE, store.FLAG_DOCUMENT_2, store.AMT_REQ_CREDIT_BUREAU_YEAR, store.bureau_credit_count, store.bureau_active_credit_count, store.bureau_total_credit_sum, store.bureau_total_debt_sum, store.bureau_max_days_overdue, store.bureau_credit_prolong_count, store.bureau_balance_bad_month_count, store.bureau_debt_to_credit_ratio, store.prev_application_count, store.prev_refused_count, store.prev_mean_credit, store.prev_max_credit, store.prev_application_to_credit_ratio, store.prev_refused_rate, store.installment_count, store.late_payment_count, store.mean_payment_ratio, store.late_payment_rate, store.pos_max_dpd, store.cc_max_dpd, store.cc_mean_utilization
FROM ids LEFT JOIN store ON ids.SK_ID_CURR = store.SK_ID_CURR
