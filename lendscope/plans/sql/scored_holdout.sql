SELECT l.SK_ID_CURR, a.TARGET AS label, l.probability
FROM (
    SELECT SK_ID_CURR, probability,
           ROW_NUMBER() OVER (PARTITION BY SK_ID_CURR ORDER BY scored_at DESC, prediction_id DESC) AS r
    FROM (SELECT DISTINCT * FROM prediction_log)
    WHERE model_version = 'v2' AND source = 'holdout' AND probability IS NOT NULL AND NOT isnan(probability)
) l JOIN application_train a ON l.SK_ID_CURR = a.SK_ID_CURR
WHERE l.r = 1
