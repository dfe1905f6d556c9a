SELECT SK_ID_CURR, MAX(SK_DPD) AS pos_max_dpd
FROM pos_cash_balance GROUP BY SK_ID_CURR
