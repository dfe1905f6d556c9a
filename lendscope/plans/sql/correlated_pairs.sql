WITH f AS (SELECT * FROM {{application_features}} WHERE split = 'train'),
h AS {{historical_features}},
fm AS (SELECT a.SK_ID_CURR, CAST(a.CNT_CHILDREN AS DOUBLE) AS CNT_CHILDREN, CAST(CASE WHEN isnan(CAST(a.AMT_INCOME_TOTAL AS DOUBLE)) THEN NULL ELSE a.AMT_INCOME_TOTAL END AS DOUBLE) AS AMT_INCOME_TOTAL, CAST(CASE WHEN isnan(CAST(a.AMT_CREDIT AS DOUBLE)) THEN NULL ELSE a.AMT_CREDIT END AS DOUBLE) AS AMT_CREDIT, CAST(CASE WHEN isnan(CAST(a.AMT_ANNUITY AS DOUBLE)) THEN NULL ELSE a.AMT_ANNUITY END AS DOUBLE) AS AMT_ANNUITY, CAST(CASE WHEN isnan(CAST(a.AMT_GOODS_PRICE AS DOUBLE)) THEN NULL ELSE a.AMT_GOODS_PRICE END AS DOUBLE) AS AMT_GOODS_PRICE, CAST(CASE WHEN isnan(CAST(a.REGION_POPULATION_RELATIVE AS DOUBLE)) THEN NULL ELSE a.REGION_POPULATION_RELATIVE END AS DOUBLE) AS REGION_POPULATION_RELATIVE, CAST(a.DAYS_BIRTH AS DOUBLE) AS DAYS_BIRTH, CAST(a.DAYS_EMPLOYED AS DOUBLE) AS DAYS_EMPLOYED, CAST(CASE WHEN isnan(CAST(a.DAYS_REGISTRATION AS DOUBLE)) THEN NULL ELSE a.DAYS_REGISTRATION END AS DOUBLE) AS DAYS_REGISTRATION, CAST(a.DAYS_ID_PUBLISH AS DOUBLE) AS DAYS_ID_PUBLISH, CAST(CASE WHEN isnan(CAST(a.OWN_CAR_AGE AS DOUBLE)) THEN NULL ELSE a.OWN_CAR_AGE END AS DOUBLE) AS OWN_CAR_AGE, CAST(a.FLAG_MOBIL AS DOUBLE) AS FLAG_MOBIL, CAST(a.FLAG_EMP_PHONE AS DOUBLE) AS FLAG_EMP_PHONE, CAST(CASE WHEN isnan(CAST(a.CNT_FAM_MEMBERS AS DOUBLE)) THEN NULL ELSE a.CNT_FAM_MEMBERS END AS DOUBLE) AS CNT_FAM_MEMBERS, CAST(a.REGION_RATING_CLIENT AS DOUBLE) AS REGION_RATING_CLIENT, CAST(a.HOUR_APPR_PROCESS_START AS DOUBLE) AS HOUR_APPR_PROCESS_START, CAST(CASE WHEN isnan(CAST(a.EXT_SOURCE_1 AS DOUBLE)) THEN NULL ELSE a.EXT_SOURCE_1 END AS DOUBLE) AS EXT_SOURCE_1, CAST(CASE WHEN isnan(CAST(a.EXT_SOURCE_2 AS DOUBLE)) THEN NULL ELSE a.EXT_SOURCE_2 END AS DOUBLE) AS EXT_SOURCE_2, CAST(CASE WHEN isnan(CAST(a.EXT_SOURCE_3 AS DOUBLE)) THEN NULL ELSE a.EXT_SOURCE_3 END AS DOUBLE) AS EXT_SOURCE_3, CAST(CASE WHEN isnan(CAST(a.APARTMENTS_AVG AS DOUBLE)) THEN NULL ELSE a.APARTMENTS_AVG END AS DOUBLE) AS APARTMENTS_AVG, CAST(CASE WHEN isnan(CAST(a.DAYS_LAST_PHONE_CHANGE AS DOUBLE)) THEN NULL ELSE a.DAYS_LAST_PHONE_CHANGE END AS DOUBLE) AS DAYS_LAST_PHONE_CHANGE, CAST(a.FLAG_DOCUMENT_2 AS DOUBLE) AS FLAG_DOCUMENT_2, CAST(CASE WHEN isnan(CAST(a.AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) THEN NULL ELSE a.AMT_REQ_CREDIT_BUREAU_YEAR END AS DOUBLE) AS AMT_REQ_CREDIT_BUREAU_YEAR, CAST(f.credit_to_income AS DOUBLE) AS credit_to_income, CAST(f.annuity_to_income AS DOUBLE) AS annuity_to_income, CAST(f.credit_to_annuity AS DOUBLE) AS credit_to_annuity, CAST(f.goods_price_to_credit AS DOUBLE) AS goods_price_to_credit, CAST(f.age_years AS DOUBLE) AS age_years, CAST(f.employment_years AS DOUBLE) AS employment_years, CAST(f.is_employment_unknown AS DOUBLE) AS is_employment_unknown, CAST(f.employment_to_age_ratio AS DOUBLE) AS employment_to_age_ratio, CAST(h.bureau_credit_count AS DOUBLE) AS bureau_credit_count, CAST(h.bureau_active_credit_count AS DOUBLE) AS bureau_active_credit_count, CAST(h.bureau_total_credit_sum AS DOUBLE) AS bureau_total_credit_sum, CAST(h.bureau_total_debt_sum AS DOUBLE) AS bureau_total_debt_sum, CAST(h.bureau_max_days_overdue AS DOUBLE) AS bureau_max_days_overdue, CAST(h.bureau_credit_prolong_count AS DOUBLE) AS bureau_credit_prolong_count, CAST(h.bureau_balance_bad_month_count AS DOUBLE) AS bureau_balance_bad_month_count, CAST(h.bureau_debt_to_credit_ratio AS DOUBLE) AS bureau_debt_to_credit_ratio, CAST(h.prev_application_count AS DOUBLE) AS prev_application_count, CAST(h.prev_refused_count AS DOUBLE) AS prev_refused_count, CAST(h.prev_mean_credit AS DOUBLE) AS prev_mean_credit, CAST(h.prev_max_credit AS DOUBLE) AS prev_max_credit, CAST(h.prev_application_to_credit_ratio AS DOUBLE) AS prev_application_to_credit_ratio, CAST(h.prev_refused_rate AS DOUBLE) AS prev_refused_rate, CAST(h.installment_count AS DOUBLE) AS installment_count, CAST(h.late_payment_count AS DOUBLE) AS late_payment_count, CAST(h.mean_payment_ratio AS DOUBLE) AS mean_payment_ratio, CAST(h.late_payment_rate AS DOUBLE) AS late_payment_rate, CAST(h.pos_max_dpd AS DOUBLE) AS pos_max_dpd, CAST(h.cc_max_dpd AS DOUBLE) AS cc_max_dpd, CAST(h.cc_mean_utilization AS DOUBLE) AS cc_mean_utilization
       FROM application_train a JOIN f ON a.SK_ID_CURR = f.SK_ID_CURR JOIN h ON a.SK_ID_CURR = h.SK_ID_CURR),
long AS (UNPIVOT fm ON CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, REGION_POPULATION_RELATIVE, DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, OWN_CAR_AGE, FLAG_MOBIL, FLAG_EMP_PHONE, CNT_FAM_MEMBERS, REGION_RATING_CLIENT, HOUR_APPR_PROCESS_START, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, APARTMENTS_AVG, DAYS_LAST_PHONE_CHANGE, FLAG_DOCUMENT_2, AMT_REQ_CREDIT_BUREAU_YEAR, credit_to_income, annuity_to_income, credit_to_annuity, goods_price_to_credit, age_years, employment_years, is_employment_unknown, employment_to_age_ratio, bureau_credit_count, bureau_active_credit_count, bureau_total_credit_sum, bureau_total_debt_sum, bureau_max_days_overdue, bureau_credit_prolong_count, bureau_balance_bad_month_count, bureau_debt_to_credit_ratio, prev_application_count, prev_refused_count, prev_mean_credit, prev_max_credit, prev_application_to_credit_ratio, prev_refused_rate, installment_count, late_payment_count, mean_payment_ratio, late_payment_rate, pos_max_dpd, cc_max_dpd, cc_mean_utilization INTO NAME col VALUE v),
pairs AS (
    SELECT x.col AS column_a, y.col AS column_b, COUNT(*) AS n,
           var_pop(x.v) AS va, var_pop(y.v) AS vb, corr(x.v, y.v) AS r, MIN(x.v) < MAX(x.v) AS xa, MIN(y.v) < MAX(y.v) AS yb
    FROM long x JOIN long y ON x.SK_ID_CURR = y.SK_ID_CURR AND x.col < y.col
    WHERE x.v IS NOT NULL AND y.v IS NOT NULL
    GROUP BY x.col, y.col
),
kept AS (SELECT column_a, column_b, abs(r) AS abs_r FROM pairs WHERE n >= 2 AND xa AND yb AND abs(r) > 0.85)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY round(abs_r, 10) DESC, column_a, column_b) AS INTEGER) AS rank, column_a, column_b, abs_r
FROM kept ORDER BY rank LIMIT 10
