WITH inst AS {{installment_features}},
pos AS {{pos_features}},
card AS {{card_features}},
ids AS (
    SELECT SK_ID_CURR FROM inst UNION SELECT SK_ID_CURR FROM pos UNION SELECT SK_ID_CURR FROM card
)
SELECT ids.SK_ID_CURR, inst.installment_count, inst.late_payment_count, inst.mean_payment_ratio,
       inst.late_payment_rate, pos.pos_max_dpd, card.cc_max_dpd, card.cc_mean_utilization
FROM ids
LEFT JOIN inst ON ids.SK_ID_CURR IS NOT DISTINCT FROM inst.SK_ID_CURR
LEFT JOIN pos ON ids.SK_ID_CURR IS NOT DISTINCT FROM pos.SK_ID_CURR
LEFT JOIN card ON ids.SK_ID_CURR IS NOT DISTINCT FROM card.SK_ID_CURR
