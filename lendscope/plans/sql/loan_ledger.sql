WITH p AS (
    SELECT DISTINCT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION AS version, NUM_INSTALMENT_NUMBER AS number,
           DAYS_INSTALMENT AS due_day,
           CASE WHEN NOT isnan(DAYS_ENTRY_PAYMENT) THEN DAYS_ENTRY_PAYMENT END AS day,
           CASE WHEN NOT isnan(AMT_INSTALMENT) THEN AMT_INSTALMENT END AS due,
           CASE WHEN NOT isnan(AMT_PAYMENT) THEN AMT_PAYMENT END AS paid
    FROM installments_payments
), i AS (
    SELECT SK_ID_PREV, version, number, due_day, coalesce(max(due), 0) AS due,
           coalesce(sum(paid) FILTER (WHERE day <= 0), 0) AS paid
    FROM p GROUP BY ALL
), reached AS (
    SELECT i.SK_ID_PREV, i.version, i.number, i.due_day, a.day
    FROM i JOIN p a ON a.SK_ID_PREV = i.SK_ID_PREV AND a.version IS NOT DISTINCT FROM i.version
                   AND a.number IS NOT DISTINCT FROM i.number AND a.due_day IS NOT DISTINCT FROM i.due_day
           JOIN p b ON b.SK_ID_PREV = i.SK_ID_PREV AND b.version IS NOT DISTINCT FROM i.version
                   AND b.number IS NOT DISTINCT FROM i.number AND b.due_day IS NOT DISTINCT FROM i.due_day
    WHERE a.day <= 0 AND b.day <= a.day AND a.paid IS NOT NULL
    GROUP BY i.SK_ID_PREV, i.version, i.number, i.due_day, i.due, a.day, a.SK_ID_CURR, a.due, a.paid
    HAVING sum(b.paid) >= i.due - 0.0005
), s AS (
    SELECT i.*, CASE WHEN i.due <= 0 THEN i.due_day ELSE (
        SELECT min(r.day) FROM reached r
        WHERE r.SK_ID_PREV = i.SK_ID_PREV AND r.version IS NOT DISTINCT FROM i.version
          AND r.number IS NOT DISTINCT FROM i.number AND r.due_day IS NOT DISTINCT FROM i.due_day) END AS settled
    FROM i
), l AS (
    SELECT SK_ID_PREV, count(*) AS instalments, count(*) FILTER (WHERE settled > due_day) AS settled_late,
           count(*) FILTER (WHERE settled IS NULL) AS unsettled, sum(due) AS amount_due, sum(paid) AS amount_paid,
           coalesce(sum(due - paid) FILTER (WHERE settled IS NULL), 0) AS amount_owed
    FROM s GROUP BY SK_ID_PREV
)
SELECT l.*, CASE WHEN NOT isnan(DAYS_TERMINATION) AND DAYS_TERMINATION <> 365243 THEN DAYS_TERMINATION END AS termination_day
FROM l LEFT JOIN previous_application USING (SK_ID_PREV)
