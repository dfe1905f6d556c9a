WITH b AS (
    SELECT SK_ID_CURR, SK_ID_BUREAU, CREDIT_ACTIVE, CREDIT_DAY_OVERDUE, CNT_CREDIT_PROLONG,
           CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS credit_sum,
           CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS debt_sum
    FROM bureau
), agg AS (
    SELECT SK_ID_CURR,
           COUNT(*) AS bureau_credit_count,
           COUNT(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS bureau_active_credit_count,
           SUM(credit_sum) AS bureau_total_credit_sum,
           SUM(debt_sum) AS bureau_total_debt_sum,
           MAX(CREDIT_DAY_OVERDUE) AS bureau_max_days_overdue,
           COALESCE(SUM(CNT_CREDIT_PROLONG), 0) AS bureau_credit_prolong_count
    FROM b GROUP BY SK_ID_CURR
), bad AS (
    SELECT o.SK_ID_CURR, COUNT(*) AS n
    FROM bureau_balance bb
    JOIN (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR FROM bureau) o ON bb.SK_ID_BUREAU = o.SK_ID_BUREAU
    WHERE bb.STATUS IN ('1', '2', '3', '4', '5')
    GROUP BY o.SK_ID_CURR
)
SELECT agg.SK_ID_CURR, bureau_credit_count, bureau_active_credit_count, bureau_total_credit_sum,
       bureau_total_debt_sum, bureau_max_days_overdue, bureau_credit_prolong_count,
       COALESCE(bad.n, 0) AS bureau_balance_bad_month_count,
       CASE WHEN bureau_total_credit_sum = 0
              OR isinf(bureau_total_debt_sum / bureau_total_credit_sum)
              OR isnan(bureau_total_debt_sum / bureau_total_credit_sum) THEN NULL
            ELSE bureau_total_debt_sum / bureau_total_credit_sum END AS bureau_debt_to_credit_ratio
FROM agg LEFT JOIN bad ON agg.SK_ID_CURR IS NOT DISTINCT FROM bad.SK_ID_CURR
