WITH s AS (
    SELECT s.*, a.CODE_GENDER AS gender FROM {{scored_holdout}} s
    JOIN application_train a ON s.SK_ID_CURR = a.SK_ID_CURR WHERE a.CODE_GENDER IN ('M', 'F')
),
auc AS (
    SELECT p.gender, SUM(CASE WHEN p.probability > n.probability THEN 1.0
                              WHEN p.probability = n.probability THEN 0.5 ELSE 0.0 END) AS good
    FROM s p JOIN s n ON p.gender = n.gender AND p.label = 1 AND n.label = 0 GROUP BY p.gender
),
c AS (
    SELECT gender, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg,
           COUNT(*) FILTER (WHERE probability >= 0.485 AND label = 1) AS tp,
           COUNT(*) FILTER (WHERE probability >= 0.485) AS flagged
    FROM s GROUP BY gender
)
SELECT c.gender, c.n, c.pos / c.n AS positive_rate,
       CASE WHEN c.pos > 0 AND c.neg > 0 THEN auc.good / (c.pos * c.neg) END AS roc_auc,
       CASE WHEN c.flagged > 0 THEN c.tp / c.flagged ELSE 0.0 END AS precision,
       CASE WHEN c.pos > 0 THEN c.tp / c.pos ELSE 0.0 END AS recall,
       c.flagged / c.n AS flagged_rate
FROM c LEFT JOIN auc ON c.gender = auc.gender
