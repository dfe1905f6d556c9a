WITH f AS (SELECT * FROM {{application_features}} WHERE split = 'train'),
h AS {{historical_features}},
fm AS (SELECT a.TARGET, CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL, CASE WHEN isnan(a.AMT_CREDIT) THEN NULL ELSE a.AMT_CREDIT END AS AMT_CREDIT, f.credit_to_income, f.age_years, f.employment_years, CASE WHEN isnan(a.EXT_SOURCE_1) THEN NULL ELSE a.EXT_SOURCE_1 END AS EXT_SOURCE_1, CASE WHEN isnan(a.EXT_SOURCE_2) THEN NULL ELSE a.EXT_SOURCE_2 END AS EXT_SOURCE_2, CASE WHEN isnan(a.EXT_SOURCE_3) THEN NULL ELSE a.EXT_SOURCE_3 END AS EXT_SOURCE_3, h.prev_refused_rate, h.late_payment_rate, h.bureau_debt_to_credit_ratio, h.cc_mean_utilization
       FROM application_train a JOIN f ON a.SK_ID_CURR = f.SK_ID_CURR JOIN h ON a.SK_ID_CURR = h.SK_ID_CURR)
SELECT 'AMT_INCOME_TOTAL' AS feature, COUNT(*) FILTER (WHERE AMT_INCOME_TOTAL IS NOT NULL AND TARGET IS NOT NULL) AS rows, CASE WHEN COUNT(*) FILTER (WHERE AMT_INCOME_TOTAL IS NOT NULL AND TARGET IS NOT NULL) >= 2 AND var_pop(AMT_INCOME_TOTAL) FILTER (WHERE AMT_INCOME_TOTAL IS NOT NULL AND TARGET IS NOT NULL) > 0 AND var_pop(CAST(TARGET AS DOUBLE)) FILTER (WHERE AMT_INCOME_TOTAL IS NOT NULL AND TARGET IS NOT NULL) > 0 THEN corr(AMT_INCOME_TOTAL, CAST(TARGET AS DOUBLE)) END AS r FROM fm
UNION ALL
SELECT 'AMT_CREDIT' AS feature, COUNT(*) FILTER (WHERE AMT_CREDIT IS NOT NULL AND TARGET IS NOT NULL) AS rows, CASE WHEN COUNT(*) FILTER (WHERE AMT_CREDIT IS NOT NULL AND TARGET IS NOT NULL) >= 2 AND var_pop(AMT_CREDIT) FILTER (WHERE AMT_CREDIT IS NOT NULL AND TARGET IS NOT NULL) > 0 AND var_pop(CAST(TARGET AS DOUBLE)) FILTER (WHERE AMT_CREDIT IS NOT NULL AND TARGET IS NOT NULL) > 0 THEN corr(AMT_CREDIT, CAST(TARGET AS DOUBLE)) END AS r FROM fm
UNION ALL
SELECT 'credit_to_income' AS feature, COUNT(*) FILTER (WHERE credit_to_income IS NOT NULL AND TARGET IS NOT NULL) AS rows, CASE WHEN COUNT(*) FILTER (WHERE credit_to_income IS NOT NULL AND TARGET IS NOT NULL) >= 2 AND var_pop(credit_to_income) FILTER (WHERE credit_to_income IS NOT NULL AND TARGET IS NOT NULL) > 0 AND var_pop(CAST(TARGET AS DOUBLE)) FILTER (WHERE credit_to_income IS NOT NULL AND TARGET IS NOT NULL) > 0 THEN corr(credit_to_income, CAST(TARGET AS DOUBLE)) END AS r FROM fm
UNION ALL
SELECT 'age_years' AS feature, COUNT(*) FILTER (WHERE age_years IS NOT NULL AND TARGET IS NOT NULL) AS rows, CASE WHEN COUNT(*) FILTER (WHERE age_years IS NOT NULL AND TARGET IS NOT NULL) >= 2 AND var_pop(age_years) FILTER (WHERE age_years IS NOT NULL AND TARGET IS NOT NULL) > 0 AND var_pop(CAST(TARGET AS DOUBLE)) FILTER (WHERE age_years IS NOT NULL AND TARGET IS NOT NULL) > 0 THEN corr(age_years, CAST(TARGET AS DOUBLE)) END AS r FROM fm
UNION ALL
SELECT 'employment_years' AS feature, COUNT(*) FILTER (WHERE employment_years IS NOT NULL AND TARGET IS NOT NULL) AS rows, CASE WHEN COUNT(*) FILTER (WHERE employment_years IS NOT NULL AND TARGET IS NOT NULL) >= 2 AND var_pop(employment_years) FILTER (WHERE employment_years IS NOT NULL AND TARGET IS NOT NULL) > 0 AND var_pop(CAST(TARGET AS DOUBLE)) FILTER (WHERE employment_years IS NOT NULL AND TARGET IS NOT NULL) > 0 THEN corr(employment_years, CAST(TARGET AS DOUBLE)) END AS r FROM fm
UNION ALL
SELECT 'EXT_SOURCE_1' AS feature, COUNT(*) FILTER (WHERE EXT_SOURCE_1 IS NOT NULL AND TARGET IS NOT NULL) AS rows, CASE WHEN COUNT(*) FILTER (WHERE EXT_SOURCE_1 IS NOT NULL AND TARGET IS NOT NULL) >= 2 AND var_pop(EXT_SOURCE_1) FILTER (WHERE EXT_SOURCE_1 IS NOT NULL AND TARGET IS NOT NULL) > 0 AND var_pop(CAST(TARGET AS DOUBLE)) FILTER (WHERE EXT_SOURCE_1 IS NOT NULL AND TARGET IS NOT NULL) > 0 THEN corr(EXT_SOURCE_1, CAST(TARGET AS DOUBLE)) END AS r FROM fm
UNION ALL
SELECT 'EXT_SOURCE_2' AS feature, COUNT(*) FILTER (WHERE EXT_SOURCE_2 IS NOT NULL AND TARGET IS NOT NULL) AS rows, CASE WHEN COUNT(*) FILTER (WHERE EXT_SOURCE_2 IS NOT NULL AND TARGET IS NOT NULL) >= 2 AND var_pop(EXT_SOURCE_2) FILTER (WHERE EXT_SOURCE_2 IS NOT NULL AND TARGET IS NOT NULL) > 0 AND var_pop(CAST(TARGET AS DOUBLE)) FILTER (WHERE EXT_SOURCE_2 IS NOT NULL AND TARGET IS NOT NULL) > 0 THEN corr(EXT_SOURCE_2, CAST(TARGET AS DOUBLE)) END AS r FROM fm
UNION ALL
SELECT 'EXT_SOURCE_3' AS feature, COUNT(*) FILTER (WHERE EXT_SOURCE_3 IS NOT NULL AND TARGET IS NOT NULL) AS rows, CASE WHEN COUNT(*) FILTER (WHERE EXT_SOURCE_3 IS NOT NULL AND TARGET IS NOT NULL) >= 2 AND var_pop(EXT_SOURCE_3) FILTER (WHERE EXT_SOURCE_3 IS NOT NULL AND TARGET IS NOT NULL) > 0 AND var_pop(CAST(TARGET AS DOUBLE)) FILTER (WHERE EXT_SOURCE_3 IS NOT NULL AND TARGET IS NOT NULL) > 0 THEN corr(EXT_SOURCE_3, CAST(TARGET AS DOUBLE)) END AS r FROM fm
UNION ALL
SELECT 'prev_refused_rate' AS feature, COUNT(*) FILTER (WHERE prev_refused_rate IS NOT NULL AND TARGET IS NOT NULL) AS rows, CASE WHEN COUNT(*) FILTER (WHERE prev_refused_rate IS NOT NULL AND TARGET IS NOT NULL) >= 2 AND var_pop(prev_refused_rate) FILTER (WHERE prev_refused_rate IS NOT NULL AND TARGET IS NOT NULL) > 0 AND var_pop(CAST(TARGET AS DOUBLE)) FILTER (WHERE prev_refused_rate IS NOT NULL AND TARGET IS NOT NULL) > 0 THEN corr(prev_refused_rate, CAST(TARGET AS DOUBLE)) END AS r FROM fm
UNION ALL
SELECT 'late_payment_rate' AS feature, COUNT(*) FILTER (WHERE late_payment_rate IS NOT NULL AND TARGET IS NOT NULL) AS rows, CASE WHEN COUNT(*) FILTER (WHERE late_payment_rate IS NOT NULL AND TARGET IS NOT NULL) >= 2 AND var_pop(late_payment_rate) FILTER (WHERE late_payment_rate IS NOT NULL AND TARGET IS NOT NULL) > 0 AND var_pop(CAST(TARGET AS DOUBLE)) FILTER (WHERE late_payment_rate IS NOT NULL AND TARGET IS NOT NULL) > 0 THEN corr(late_payment_rate, CAST(TARGET AS DOUBLE)) END AS r FROM fm
UNION ALL
SELECT 'bureau_debt_to_credit_ratio' AS feature, COUNT(*) FILTER (WHERE bureau_debt_to_credit_ratio IS NOT NULL AND TARGET IS NOT NULL) AS rows, CASE WHEN COUNT(*) FILTER (WHERE bureau_debt_to_credit_ratio IS NOT NULL AND TARGET IS NOT NULL) >= 2 AND var_pop(bureau_debt_to_credit_ratio) FILTER (WHERE bureau_debt_to_credit_ratio IS NOT NULL AND TARGET IS NOT NULL) > 0 AND var_pop(CAST(TARGET AS DOUBLE)) FILTER (WHERE bureau_debt_to_credit_ratio IS NOT NULL AND TARGET IS NOT NULL) > 0 THEN corr(bureau_debt_to_credit_ratio, CAST(TARGET AS DOUBLE)) END AS r FROM fm
UNION ALL
SELECT 'cc_mean_utilization' AS feature, COUNT(*) FILTER (WHERE cc_mean_utilization IS NOT NULL AND TARGET IS NOT NULL) AS rows, CASE WHEN COUNT(*) FILTER (WHERE cc_mean_utilization IS NOT NULL AND TARGET IS NOT NULL) >= 2 AND var_pop(cc_mean_utilization) FILTER (WHERE cc_mean_utilization IS NOT NULL AND TARGET IS NOT NULL) > 0 AND var_pop(CAST(TARGET AS DOUBLE)) FILTER (WHERE cc_mean_utilization IS NOT NULL AND TARGET IS NOT NULL) > 0 THEN corr(cc_mean_utilization, CAST(TARGET AS DOUBLE)) END AS r FROM fm
