WITH h AS {{historical_features}},
fm AS (SELECT a.SK_ID_CURR FROM application_train a LEFT JOIN h ON a.SK_ID_CURR = h.SK_ID_CURR)
SELECT (SELECT COUNT(*) FROM application_train) AS rows_before,
       (SELECT COUNT(*) FROM fm) AS rows_after,
       (SELECT COUNT(DISTINCT SK_ID_CURR) FROM fm) AS distinct_keys_after,
       (SELECT COUNT(*) FROM application_train) = (SELECT COUNT(*) FROM fm)
           AND (SELECT COUNT(*) FROM fm) = (SELECT COUNT(DISTINCT SK_ID_CURR) FROM fm) AS passed
