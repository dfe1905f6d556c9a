WITH s AS {{scored_oof}},
grid AS (SELECT CAST(k AS DOUBLE) / 1000 AS threshold FROM range(300, 551, 5) t(k)),
c AS (
    SELECT g.threshold,
           COUNT(s.probability) FILTER (WHERE s.probability >= g.threshold) AS flagged,
           COUNT(s.probability) FILTER (WHERE s.probability >= g.threshold AND s.label = 1) AS tp,
           COUNT(s.probability) FILTER (WHERE s.label = 1) AS positives,
           COUNT(s.probability) AS rows
    FROM grid g, s GROUP BY g.threshold
), m AS (
    SELECT *, CASE WHEN flagged > 0 THEN tp / flagged ELSE 0.0 END AS precision,
              CASE WHEN positives > 0 THEN tp / positives ELSE 0.0 END AS recall
    FROM c
)
SELECT threshold, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       flagged / rows AS flagged_rate
FROM m WHERE recall >= 0.70 ORDER BY threshold DESC LIMIT 1
