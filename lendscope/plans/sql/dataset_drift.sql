WITH d AS (SELECT * FROM {{numeric_drift}} UNION ALL SELECT * FROM {{categorical_drift}})
SELECT COUNT(*) AS columns_checked, COUNT(*) FILTER (WHERE drifted) AS drifted_columns,
       COUNT(*) FILTER (WHERE drifted) / COUNT(*) AS drift_share,
       COUNT(*) FILTER (WHERE drifted) / COUNT(*) >= 0.5 AS dataset_drift,
       (SELECT list(column_name ORDER BY distance DESC, column_name ASC) FROM (SELECT * FROM d WHERE distance IS NOT NULL ORDER BY distance DESC, column_name ASC LIMIT 10)) AS top_columns
FROM d
