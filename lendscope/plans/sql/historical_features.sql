WITH spine AS (
    SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test
),
b AS {{bureau_features}},
p AS {{previous_application_features}},
pay AS {{payment_behavior_features}}
SELECT spine.SK_ID_CURR,
       COALESCE(b.bureau_credit_count, 0) AS bureau_credit_count,
       COALESCE(b.bureau_active_credit_count, 0) AS bureau_active_credit_count,
       b.bureau_total_credit_sum, b.bureau_total_debt_sum, b.bureau_max_days_overdue,
       COALESCE(b.bureau_credit_prolong_count, 0) AS bureau_credit_prolong_count,
       COALESCE(b.bureau_balance_bad_month_count, 0) AS bureau_balance_bad_month_count,
       b.bureau_debt_to_credit_ratio,
       COALESCE(p.prev_application_count, 0) AS prev_application_count,
       COALESCE(p.prev_refused_count, 0) AS prev_refused_count,
       p.prev_mean_credit, p.prev_max_credit, p.prev_application_to_credit_ratio, p.prev_refused_rate,
       COALESCE(pay.installment_count, 0) AS installment_count,
       COALESCE(pay.late_payment_count, 0) AS late_payment_count,
       pay.mean_payment_ratio, pay.late_payment_rate, pay.pos_max_dpd, pay.cc_max_dpd, pay.cc_mean_utilization
FROM spine
LEFT JOIN b ON spine.SK_ID_CURR = b.SK_ID_CURR
LEFT JOIN p ON spine.SK_ID_CURR = p.SK_ID_CURR
LEFT JOIN pay ON spine.SK_ID_CURR = pay.SK_ID_CURR
