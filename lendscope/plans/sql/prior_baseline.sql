WITH s AS {{stratified_split}},
labelled AS (SELECT a.SK_ID_CURR, a.TARGET, s.split FROM application_train a JOIN s ON a.SK_ID_CURR = s.SK_ID_CURR)
SELECT SK_ID_CURR, (SELECT AVG(CAST(TARGET AS DOUBLE)) FROM labelled WHERE split = 'train') AS probability
FROM labelled WHERE split = 'valid'
