SELECT 'application_train' AS table_name, 'SK_ID_CURR' AS key_column, COALESCE(SUM(n), 0) AS row_count, COUNT(*) AS distinct_keys, COUNT(*) FILTER (WHERE n > 1) AS duplicate_keys, COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS null_keys, COUNT(*) FILTER (WHERE n > 1) = 0 AS is_unique FROM (SELECT SK_ID_CURR AS k, COUNT(*) AS n FROM application_train GROUP BY SK_ID_CURR)
UNION ALL
SELECT 'application_test' AS table_name, 'SK_ID_CURR' AS key_column, COALESCE(SUM(n), 0) AS row_count, COUNT(*) AS distinct_keys, COUNT(*) FILTER (WHERE n > 1) AS duplicate_keys, COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS null_keys, COUNT(*) FILTER (WHERE n > 1) = 0 AS is_unique FROM (SELECT SK_ID_CURR AS k, COUNT(*) AS n FROM application_test GROUP BY SK_ID_CURR)
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_BUREAU' AS key_column, COALESCE(SUM(n), 0) AS row_count, COUNT(*) AS distinct_keys, COUNT(*) FILTER (WHERE n > 1) AS duplicate_keys, COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS null_keys, COUNT(*) FILTER (WHERE n > 1) = 0 AS is_unique FROM (SELECT SK_ID_BUREAU AS k, COUNT(*) AS n FROM bureau GROUP BY SK_ID_BUREAU)
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_PREV' AS key_column, COALESCE(SUM(n), 0) AS row_count, COUNT(*) AS distinct_keys, COUNT(*) FILTER (WHERE n > 1) AS duplicate_keys, COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS null_keys, COUNT(*) FILTER (WHERE n > 1) = 0 AS is_unique FROM (SELECT SK_ID_PREV AS k, COUNT(*) AS n FROM previous_application GROUP BY SK_ID_PREV)
