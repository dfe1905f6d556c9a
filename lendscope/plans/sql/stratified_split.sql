WITH ids AS (SELECT DISTINCT SK_ID_CURR, TARGET FROM application_train),
ranked AS (
    SELECT SK_ID_CURR, TARGET,
           ROW_NUMBER() OVER (PARTITION BY TARGET ORDER BY
               CAST(('0x' || substr(md5('42:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 15)) AS BIGINT), SK_ID_CURR) AS r,
           COUNT(*) OVER (PARTITION BY TARGET) AS n
    FROM ids
)
SELECT SK_ID_CURR, CASE WHEN r <= floor(0.2 * n + 0.5) THEN 'valid' ELSE 'train' END AS split FROM ranked
