WITH s AS {{scored_holdout}},
c AS (
    SELECT COUNT(*) AS rows,
           COUNT(*) FILTER (WHERE probability < 0.485 AND label = 0) AS tn,
           COUNT(*) FILTER (WHERE probability >= 0.485 AND label = 0) AS fp,
           COUNT(*) FILTER (WHERE probability < 0.485 AND label = 1) AS fn,
           COUNT(*) FILTER (WHERE probability >= 0.485 AND label = 1) AS tp
    FROM s
), m AS (
    SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
    FROM c
)
SELECT CAST(0.485 AS DOUBLE) AS threshold, tn, fp, fn, tp, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
       (tp + fp) / rows AS flagged_rate
FROM m
