WITH c AS (SELECT TARGET AS target, COUNT(*) AS rows FROM application_train GROUP BY TARGET)
SELECT target, rows, 100.0 * rows / (SELECT SUM(rows) FROM c) AS pct,
       CASE WHEN (SELECT SUM(rows) FROM c WHERE target = 1) > 0
            THEN COALESCE((SELECT SUM(rows) FROM c WHERE target = 0), 0) / (SELECT SUM(rows) FROM c WHERE target = 1)
       END AS neg_to_pos_ratio
FROM c
