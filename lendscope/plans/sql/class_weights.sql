WITH s AS {{stratified_split}},
dev AS (SELECT a.TARGET FROM application_train a JOIN s ON a.SK_ID_CURR = s.SK_ID_CURR WHERE s.split = 'train'),
c AS (SELECT TARGET AS target, COUNT(*) AS rows FROM dev GROUP BY TARGET)
SELECT target, rows,
       (SELECT SUM(rows) FROM c) / (2.0 * rows) AS balanced_weight,
       CASE WHEN target = 1 THEN CASE WHEN rows > 0 THEN COALESCE((SELECT SUM(rows) FROM c WHERE target = 0), 0) / rows END
            ELSE 1.0 END AS pos_weight
FROM c
