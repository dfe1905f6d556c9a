WITH s AS (SELECT NAME_INCOME_TYPE FROM application_train WHERE DAYS_EMPLOYED = 365243),
t AS (SELECT COUNT(*) FILTER (WHERE DAYS_EMPLOYED = 365243) AS sentinel, COUNT(*) AS rows FROM application_train)
SELECT NAME_INCOME_TYPE AS name_income_type, COUNT(*) AS sentinel_rows,
       100.0 * COUNT(*) / MAX(t.sentinel) AS group_pct,
       MAX(t.sentinel) AS table_sentinel_rows,
       100.0 * MAX(t.sentinel) / MAX(t.rows) AS table_sentinel_pct
FROM s, t GROUP BY NAME_INCOME_TYPE
