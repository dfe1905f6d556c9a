WITH l AS (
    SELECT model_version, source, SK_ID_CURR, probability
    FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY model_version, source, SK_ID_CURR
                                     ORDER BY scored_at DESC, prediction_id DESC) AS r
        FROM (SELECT DISTINCT * FROM prediction_log) WHERE probability IS NOT NULL AND NOT isnan(probability)
    ) WHERE r = 1
),
s AS (SELECT l.*, a.TARGET AS label FROM l JOIN application_train a ON l.SK_ID_CURR = a.SK_ID_CURR),
auc AS (
    SELECT p.model_version, p.source,
           SUM(CASE WHEN p.probability > n.probability THEN 1.0
                    WHEN p.probability = n.probability THEN 0.5 ELSE 0.0 END) AS good
    FROM s p JOIN s n ON p.model_version = n.model_version AND p.source = n.source AND p.label = 1 AND n.label = 0
    GROUP BY p.model_version, p.source
),
per_score AS (
    SELECT model_version, source, probability, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) AS n
    FROM s GROUP BY model_version, source, probability
),
cum AS (
    SELECT *, SUM(pos) OVER (PARTITION BY model_version, source ORDER BY probability DESC) AS cum_pos,
              SUM(n) OVER (PARTITION BY model_version, source ORDER BY probability DESC) AS cum_n
    FROM per_score
),
ap AS (SELECT model_version, source, SUM(pos * cum_pos / cum_n) AS w FROM cum GROUP BY model_version, source),
c AS (
    SELECT model_version, source, COUNT(*) AS rows, COUNT(*) FILTER (WHERE label = 1) AS positives,
           COUNT(*) FILTER (WHERE label = 0) AS negatives
    FROM s GROUP BY model_version, source
)
SELECT c.model_version, c.source, c.rows, c.positives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 THEN auc.good / (c.positives * c.negatives) END AS roc_auc,
       CASE WHEN c.positives > 0 THEN ap.w / c.positives END AS average_precision
FROM c LEFT JOIN auc ON c.model_version = auc.model_version AND c.source = auc.source
LEFT JOIN ap ON c.model_version = ap.model_version AND c.source = ap.source
