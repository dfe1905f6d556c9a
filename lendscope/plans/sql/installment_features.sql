WITH i AS (
    SELECT SK_ID_CURR,
           CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS due_day,
           CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS paid_day,
           CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS due,
           CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS paid
    FROM installments_payments
)
SELECT SK_ID_CURR,
       COUNT(*) AS installment_count,
       COUNT(*) FILTER (WHERE paid_day > due_day) AS late_payment_count,
       AVG(CASE WHEN due = 0 OR isinf(paid / due) OR isnan(paid / due) THEN NULL ELSE paid / due END)
           AS mean_payment_ratio,
       CAST(COUNT(*) FILTER (WHERE paid_day > due_day) AS DOUBLE) / COUNT(*) AS late_payment_rate
FROM i GROUP BY SK_ID_CURR
