WITH f AS {{application_features}},
train AS (SELECT * FROM f WHERE split = 'train'),
long AS (
    SELECT 'credit_to_income' AS feature, 0 AS pos, credit_to_income AS v FROM train
    UNION ALL SELECT 'annuity_to_income', 1, annuity_to_income FROM train
    UNION ALL SELECT 'credit_to_annuity', 2, credit_to_annuity FROM train
    UNION ALL SELECT 'goods_price_to_credit', 3, goods_price_to_credit FROM train
    UNION ALL SELECT 'age_years', 4, age_years FROM train
    UNION ALL SELECT 'employment_years', 5, employment_years FROM train
    UNION ALL SELECT 'is_employment_unknown', 6, CAST(is_employment_unknown AS DOUBLE) FROM train
    UNION ALL SELECT 'employment_to_age_ratio', 7, employment_to_age_ratio FROM train
)
SELECT feature, COUNT(v) AS count, AVG(v) AS mean,
       CASE WHEN COUNT(v) >= 2 THEN stddev_samp(v) END AS std, MIN(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, MAX(v) AS max
FROM long GROUP BY feature
