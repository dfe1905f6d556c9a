WITH s AS {{scored_holdout}},
e AS (
    SELECT CASE WHEN probability >= 0.5 AND label = 0 THEN 'fp' WHEN probability < 0.5 AND label = 1 THEN 'fn' END
               AS error_type, probability FROM s
),
b AS (
    SELECT error_type,
           CASE WHEN error_type = 'fp' THEN
                    CASE WHEN probability < 0.6 THEN 'borderline' WHEN probability >= 0.8 THEN 'confident' ELSE 'middle' END
                ELSE CASE WHEN probability >= 0.4 THEN 'borderline' WHEN probability < 0.2 THEN 'confident' ELSE 'middle' END
           END AS band
    FROM e WHERE error_type IS NOT NULL
),
grid AS (
    SELECT t.error_type, bd.band FROM (VALUES ('fp'), ('fn')) t(error_type),
           (VALUES ('borderline'), ('middle'), ('confident')) bd(band)
)
SELECT g.error_type, g.band,
       (SELECT COUNT(*) FROM b WHERE b.error_type = g.error_type AND b.band = g.band) AS rows,
       CASE WHEN (SELECT COUNT(*) FROM b WHERE b.error_type = g.error_type) > 0
            THEN (SELECT COUNT(*) FROM b WHERE b.error_type = g.error_type AND b.band = g.band)
                 / (SELECT COUNT(*) FROM b WHERE b.error_type = g.error_type) END AS share
FROM grid g
