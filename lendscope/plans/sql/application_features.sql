WITH apps AS (
    SELECT SK_ID_CURR, 'train' AS split,
           CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS credit,
           CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS income,
           CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS annuity,
           CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS goods,
           CAST(DAYS_BIRTH AS DOUBLE) AS days_birth, DAYS_EMPLOYED AS days_employed
    FROM application_train
    UNION ALL
    SELECT SK_ID_CURR, 'test',
           CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END,
           CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END,
           CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END,
           CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END,
           CAST(DAYS_BIRTH AS DOUBLE), DAYS_EMPLOYED
    FROM application_test
), derived AS (
    SELECT SK_ID_CURR, split,
           CASE WHEN income = 0 OR isinf(credit / income) OR isnan(credit / income) THEN NULL ELSE credit / income END AS credit_to_income,
           CASE WHEN income = 0 OR isinf(annuity / income) OR isnan(annuity / income) THEN NULL ELSE annuity / income END AS annuity_to_income,
           CASE WHEN annuity = 0 OR isinf(credit / annuity) OR isnan(credit / annuity) THEN NULL ELSE credit / annuity END AS credit_to_annuity,
           CASE WHEN credit = 0 OR isinf(goods / credit) OR isnan(goods / credit) THEN NULL ELSE goods / credit END AS goods_price_to_credit,
           -days_birth / CAST(365.25 AS DOUBLE) AS age_years,
           CASE WHEN days_employed IS NULL OR days_employed = 365243 THEN NULL
                ELSE -CAST(days_employed AS DOUBLE) / CAST(365.25 AS DOUBLE) END AS employment_years,
           CASE WHEN days_employed = 365243 THEN 1 ELSE 0 END AS is_employment_unknown
    FROM apps
)
SELECT *,
       CASE WHEN age_years = 0 OR isinf(employment_years / age_years) OR isnan(employment_years / age_years)
            THEN NULL ELSE employment_years / age_years END AS employment_to_age_ratio
FROM derived
