WITH s AS {{stratified_split}}
SELECT s.split, COUNT(*) AS rows, COUNT(*) FILTER (WHERE a.TARGET = 1) AS positives,
       COUNT(*) FILTER (WHERE a.TARGET = 1) / COUNT(*) AS positive_rate
FROM s JOIN application_train a ON s.SK_ID_CURR = a.SK_ID_CURR
GROUP BY s.split
