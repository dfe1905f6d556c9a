WITH s AS {{stratified_split}},
dev AS (SELECT DISTINCT a.SK_ID_CURR, a.TARGET FROM application_train a JOIN s ON a.SK_ID_CURR = s.SK_ID_CURR WHERE s.split = 'train'),
ranked AS (
    SELECT SK_ID_CURR,
           ROW_NUMBER() OVER (PARTITION BY TARGET ORDER BY
               CAST(('0x' || substr(md5('42:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 15)) AS BIGINT), SK_ID_CURR) AS r
    FROM dev
)
SELECT SK_ID_CURR, CAST((r - 1) % 5 AS INTEGER) AS fold FROM ranked
