WITH a AS (SELECT * FROM previous_application WHERE NAME_CONTRACT_STATUS = 'Approved'),
i AS (
    SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER AS number, DAYS_INSTALMENT AS due_day,
           CASE WHEN NOT isnan(DAYS_ENTRY_PAYMENT) THEN DAYS_ENTRY_PAYMENT END AS paid_day
    FROM installments_payments
), p AS (
    SELECT a.SK_ID_PREV, count(p.SK_ID_PREV) AS n, count(*) FILTER (WHERE p.NAME_CONTRACT_STATUS = 'Refused') AS refused
    FROM a LEFT JOIN previous_application p ON p.SK_ID_CURR = a.SK_ID_CURR AND p.DAYS_DECISION < a.DAYS_DECISION GROUP BY ALL
), c AS (
    SELECT a.SK_ID_PREV, count(b.SK_ID_CURR) AS n,
           count(b.SK_ID_CURR) FILTER (WHERE DAYS_ENDDATE_FACT IS NULL OR isnan(DAYS_ENDDATE_FACT)
                                          OR DAYS_ENDDATE_FACT >= DAYS_DECISION) AS still_open
    FROM a LEFT JOIN bureau b ON b.SK_ID_CURR = a.SK_ID_CURR AND DAYS_CREDIT < DAYS_DECISION GROUP BY ALL
), d AS (
    SELECT a.SK_ID_PREV, count(i.SK_ID_PREV) AS due,
           count(i.SK_ID_PREV) FILTER (WHERE paid_day IS NULL OR paid_day > due_day) AS late
    FROM a LEFT JOIN i ON i.SK_ID_CURR = a.SK_ID_CURR AND i.SK_ID_PREV <> a.SK_ID_PREV AND due_day < DAYS_DECISION GROUP BY ALL
), l AS (
    SELECT SK_ID_PREV, max(CASE WHEN (CASE WHEN paid_day <= 0 THEN paid_day ELSE 0 END) - due_day > 30 THEN 1 ELSE 0 END) AS label
    FROM i WHERE number IN (1, 2, 3) GROUP BY SK_ID_PREV
)
SELECT a.SK_ID_PREV, a.SK_ID_CURR, CASE WHEN NOT isnan(a.AMT_APPLICATION) THEN a.AMT_APPLICATION END AS AMT_APPLICATION,
       p.n AS earlier_applications, p.refused AS earlier_refusals, c.n AS earlier_credits, c.still_open AS open_credits,
       d.due AS due_instalments, d.late AS late_instalments, l.label
FROM a JOIN p USING (SK_ID_PREV) JOIN c USING (SK_ID_PREV) JOIN d USING (SK_ID_PREV) LEFT JOIN l USING (SK_ID_PREV)
