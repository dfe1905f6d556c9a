SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS column_name, 'spine' AS ref_table, 'SK_ID_CURR' AS ref_column, COUNT(*) AS child_keys, COUNT(*) FILTER (WHERE k IS NULL OR k NOT IN (SELECT SK_ID_CURR FROM (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test) p WHERE SK_ID_CURR IS NOT NULL)) AS orphan_keys FROM (SELECT DISTINCT SK_ID_CURR AS k FROM bureau)
UNION ALL
SELECT 'bureau_balance' AS table_name, 'SK_ID_BUREAU' AS column_name, 'bureau' AS ref_table, 'SK_ID_BUREAU' AS ref_column, COUNT(*) AS child_keys, COUNT(*) FILTER (WHERE k IS NULL OR k NOT IN (SELECT SK_ID_BUREAU FROM bureau p WHERE SK_ID_BUREAU IS NOT NULL)) AS orphan_keys FROM (SELECT DISTINCT SK_ID_BUREAU AS k FROM bureau_balance)
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_CURR' AS column_name, 'spine' AS ref_table, 'SK_ID_CURR' AS ref_column, COUNT(*) AS child_keys, COUNT(*) FILTER (WHERE k IS NULL OR k NOT IN (SELECT SK_ID_CURR FROM (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test) p WHERE SK_ID_CURR IS NOT NULL)) AS orphan_keys FROM (SELECT DISTINCT SK_ID_CURR AS k FROM previous_application)
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_CURR' AS column_name, 'spine' AS ref_table, 'SK_ID_CURR' AS ref_column, COUNT(*) AS child_keys, COUNT(*) FILTER (WHERE k IS NULL OR k NOT IN (SELECT SK_ID_CURR FROM (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test) p WHERE SK_ID_CURR IS NOT NULL)) AS orphan_keys FROM (SELECT DISTINCT SK_ID_CURR AS k FROM pos_cash_balance)
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_PREV' AS column_name, 'previous_application' AS ref_table, 'SK_ID_PREV' AS ref_column, COUNT(*) AS child_keys, COUNT(*) FILTER (WHERE k IS NULL OR k NOT IN (SELECT SK_ID_PREV FROM previous_application p WHERE SK_ID_PREV IS NOT NULL)) AS orphan_keys FROM (SELECT DISTINCT SK_ID_PREV AS k FROM pos_cash_balance)
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_CURR' AS column_name, 'spine' AS ref_table, 'SK_ID_CURR' AS ref_column, COUNT(*) AS child_keys, COUNT(*) FILTER (WHERE k IS NULL OR k NOT IN (SELECT SK_ID_CURR FROM (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test) p WHERE SK_ID_CURR IS NOT NULL)) AS orphan_keys FROM (SELECT DISTINCT SK_ID_CURR AS k FROM credit_card_balance)
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_PREV' AS column_name, 'previous_application' AS ref_table, 'SK_ID_PREV' AS ref_column, COUNT(*) AS child_keys, COUNT(*) FILTER (WHERE k IS NULL OR k NOT IN (SELECT SK_ID_PREV FROM previous_application p WHERE SK_ID_PREV IS NOT NULL)) AS orphan_keys FROM (SELECT DISTINCT SK_ID_PREV AS k FROM credit_card_balance)
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_CURR' AS column_name, 'spine' AS ref_table, 'SK_ID_CURR' AS ref_column, COUNT(*) AS child_keys, COUNT(*) FILTER (WHERE k IS NULL OR k NOT IN (SELECT SK_ID_CURR FROM (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test) p WHERE SK_ID_CURR IS NOT NULL)) AS orphan_keys FROM (SELECT DISTINCT SK_ID_CURR AS k FROM installments_payments)
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_PREV' AS column_name, 'previous_application' AS ref_table, 'SK_ID_PREV' AS ref_column, COUNT(*) AS child_keys, COUNT(*) FILTER (WHERE k IS NULL OR k NOT IN (SELECT SK_ID_PREV FROM previous_application p WHERE SK_ID_PREV IS NOT NULL)) AS orphan_keys FROM (SELECT DISTINCT SK_ID_PREV AS k FROM installments_payments)
