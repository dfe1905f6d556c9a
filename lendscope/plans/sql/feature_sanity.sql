WITH f AS {{application_features}},
train AS (SELECT * FROM f WHERE split = 'train')
SELECT CAST(0 AS BIGINT)
         + COUNT(*) FILTER (WHERE isinf(credit_to_income)) + COUNT(*) FILTER (WHERE isinf(annuity_to_income))
         + COUNT(*) FILTER (WHERE isinf(credit_to_annuity)) + COUNT(*) FILTER (WHERE isinf(goods_price_to_credit))
         + COUNT(*) FILTER (WHERE isinf(age_years)) + COUNT(*) FILTER (WHERE isinf(employment_years))
         + COUNT(*) FILTER (WHERE isinf(employment_to_age_ratio)) AS infinite_values,
       AVG(CAST(is_employment_unknown AS DOUBLE)) AS unknown_employment_rate,
       COUNT(*) FILTER (WHERE is_employment_unknown = 1) AS sentinel_rows,
       COUNT(*) FILTER (WHERE is_employment_unknown = 1 AND employment_years IS NOT NULL) AS sentinel_rows_with_years
FROM train
