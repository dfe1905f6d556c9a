WITH p AS (
    SELECT SK_ID_CURR, NAME_CONTRACT_STATUS,
           CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS credit,
           CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS application
    FROM previous_application
)
SELECT SK_ID_CURR,
       COUNT(*) AS prev_application_count,
       COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS prev_refused_count,
       AVG(credit) AS prev_mean_credit,
       MAX(credit) AS prev_max_credit,
       AVG(CASE WHEN credit = 0 OR isinf(application / credit) OR isnan(application / credit) THEN NULL
                ELSE application / credit END) AS prev_application_to_credit_ratio,
       CAST(COUNT(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) / COUNT(*) AS prev_refused_rate
FROM p GROUP BY SK_ID_CURR
