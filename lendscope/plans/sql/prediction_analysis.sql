WITH s AS {{scored_holdout}},
f AS (SELECT * FROM {{application_features}} WHERE split = 'train')
SELECT s.SK_ID_CURR, s.label AS y_true, s.probability AS y_probability,
       CAST(CASE WHEN s.probability >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS y_pred,
       a.AMT_INCOME_TOTAL, a.AMT_CREDIT, f.credit_to_income, f.age_years, f.employment_years,
       CASE WHEN isnan(a.EXT_SOURCE_1) THEN NULL ELSE a.EXT_SOURCE_1 END AS EXT_SOURCE_1,
       CASE WHEN isnan(a.EXT_SOURCE_2) THEN NULL ELSE a.EXT_SOURCE_2 END AS EXT_SOURCE_2,
       CASE WHEN isnan(a.EXT_SOURCE_3) THEN NULL ELSE a.EXT_SOURCE_3 END AS EXT_SOURCE_3
FROM s JOIN application_train a ON s.SK_ID_CURR = a.SK_ID_CURR JOIN f ON s.SK_ID_CURR = f.SK_ID_CURR
