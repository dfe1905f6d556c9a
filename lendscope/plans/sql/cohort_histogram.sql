WITH p AS {{prediction_analysis}},
c AS (
    SELECT *, CASE WHEN y_probability >= 0.5 AND y_true = 1 THEN 'TP' WHEN y_probability >= 0.5 THEN 'FP'
                   WHEN y_true = 1 THEN 'FN' ELSE 'TN' END AS cohort
    FROM p
),
long AS (
    SELECT 'probability' AS measure, cohort, y_probability AS v FROM c
    UNION ALL SELECT 'EXT_SOURCE_2', cohort, EXT_SOURCE_2 FROM c
),
vals AS (SELECT * FROM long WHERE v IS NOT NULL),
ranges AS (
    SELECT measure, cohort, MIN(v) AS lo, MAX(v) AS hi, COUNT(*) AS n, (MAX(v) - MIN(v)) / 30.0 AS width
    FROM vals GROUP BY measure, cohort
),
binned AS (
    SELECT v.measure, v.cohort,
           CASE WHEN r.width = 0 THEN 1 ELSE LEAST(CAST(floor((v.v - r.lo) / r.width) AS INTEGER) + 1, 30) END AS bin
    FROM vals v JOIN ranges r ON v.measure = r.measure AND v.cohort = r.cohort
),
counts AS (SELECT measure, cohort, bin, COUNT(*) AS cnt FROM binned GROUP BY measure, cohort, bin),
bins AS (SELECT r.*, b.bin FROM ranges r, (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)) b)
SELECT b.measure, b.cohort, b.bin, b.lo + (b.bin - 1) * b.width AS lower, b.lo + b.bin * b.width AS upper,
       COALESCE(c.cnt, 0) AS count,
       CASE WHEN b.width > 0 THEN COALESCE(c.cnt, 0) / (b.n * b.width) END AS density
FROM bins b LEFT JOIN counts c ON b.measure = c.measure AND b.cohort = c.cohort AND b.bin = c.bin
