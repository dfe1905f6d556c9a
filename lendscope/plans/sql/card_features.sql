WITH c AS (
    SELECT SK_ID_CURR, SK_DPD,
           CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END AS balance,
           CAST(AMT_CREDIT_LIMIT_ACTUAL AS DOUBLE) AS credit_limit
    FROM credit_card_balance
)
SELECT SK_ID_CURR,
       MAX(SK_DPD) AS cc_max_dpd,
       AVG(CASE WHEN credit_limit = 0 OR isinf(balance / credit_limit) OR isnan(balance / credit_limit) THEN NULL
                ELSE balance / credit_limit END) AS cc_mean_utilization
FROM c GROUP BY SK_ID_CURR
