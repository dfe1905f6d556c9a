WITH p AS {{prediction_analysis}},
c AS (
    SELECT *, CASE WHEN y_pred = 1 AND y_true = 1 THEN 'TP' WHEN y_pred = 1 THEN 'FP'
                   WHEN y_true = 1 THEN 'FN' ELSE 'TN' END AS cohort
    FROM p
),
long AS (
    SELECT cohort, 'AMT_INCOME_TOTAL' AS feature, AMT_INCOME_TOTAL AS v FROM c
    UNION ALL SELECT cohort, 'AMT_CREDIT', AMT_CREDIT FROM c
    UNION ALL SELECT cohort, 'credit_to_income', credit_to_income FROM c
    UNION ALL SELECT cohort, 'age_years', age_years FROM c
    UNION ALL SELECT cohort, 'employment_years', employment_years FROM c
    UNION ALL SELECT cohort, 'EXT_SOURCE_1', EXT_SOURCE_1 FROM c
    UNION ALL SELECT cohort, 'EXT_SOURCE_2', EXT_SOURCE_2 FROM c
    UNION ALL SELECT cohort, 'EXT_SOURCE_3', EXT_SOURCE_3 FROM c
),
pairs AS (SELECT 'fp_vs_tn' AS comparison, 'FP' AS err, 'TN' AS other UNION ALL SELECT 'fn_vs_tp', 'FN', 'TP'),
features AS (SELECT DISTINCT feature FROM long)
SELECT pairs.comparison, features.feature,
       (SELECT COUNT(*) FROM c WHERE cohort = pairs.err) AS error_rows,
       (SELECT COUNT(*) FROM c WHERE cohort = pairs.other) AS other_rows,
       CASE WHEN (SELECT COUNT(*) FROM c WHERE cohort IN (pairs.err, pairs.other)) > 0
            THEN (SELECT COUNT(*) FROM c WHERE cohort = pairs.err)
                 / (SELECT COUNT(*) FROM c WHERE cohort IN (pairs.err, pairs.other)) END AS error_rate,
       (SELECT AVG(v) FROM long WHERE cohort = pairs.err AND long.feature = features.feature) AS error_mean,
       (SELECT AVG(v) FROM long WHERE cohort = pairs.other AND long.feature = features.feature) AS other_mean,
       (SELECT AVG(v) FROM long WHERE cohort = pairs.err AND long.feature = features.feature)
         - (SELECT AVG(v) FROM long WHERE cohort = pairs.other AND long.feature = features.feature) AS mean_diff
FROM pairs, features
