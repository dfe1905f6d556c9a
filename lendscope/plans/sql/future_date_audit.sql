WITH v AS (
    SELECT 'bureau' AS table_name, 'DAYS_CREDIT' AS column_name, CAST(DAYS_CREDIT AS DOUBLE) AS x FROM bureau
    UNION ALL SELECT 'previous_application', 'DAYS_DECISION', CAST(DAYS_DECISION AS DOUBLE) FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', 'MONTHS_BALANCE', CAST(MONTHS_BALANCE AS DOUBLE) FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', 'MONTHS_BALANCE', CAST(MONTHS_BALANCE AS DOUBLE) FROM credit_card_balance
    UNION ALL SELECT 'installments_payments', 'DAYS_INSTALMENT',
        CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END FROM installments_payments
    UNION ALL SELECT 'installments_payments', 'DAYS_ENTRY_PAYMENT',
        CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END FROM installments_payments
)
SELECT table_name, column_name, MIN(x) AS min_value, MAX(x) AS max_value,
       COUNT(*) FILTER (WHERE x > 0) AS positive_rows, COUNT(*) FILTER (WHERE x > 0) = 0 AS passed
FROM v GROUP BY table_name, column_name
