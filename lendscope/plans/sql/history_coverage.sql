WITH ids AS (SELECT DISTINCT SK_ID_CURR FROM application_train),
inst AS {{installment_features}}
SELECT COUNT(*) AS applicants,
       AVG(CASE WHEN NOT EXISTS (SELECT 1 FROM bureau b WHERE b.SK_ID_CURR = ids.SK_ID_CURR) THEN 1.0 ELSE 0.0 END)
           AS no_bureau_rate,
       AVG(CASE WHEN NOT EXISTS (SELECT 1 FROM previous_application p WHERE p.SK_ID_CURR = ids.SK_ID_CURR)
                THEN 1.0 ELSE 0.0 END) AS no_previous_rate,
       AVG(CASE WHEN inst.mean_payment_ratio IS NULL THEN 1.0 ELSE 0.0 END) AS no_installment_rate
FROM ids LEFT JOIN inst ON ids.SK_ID_CURR = inst.SK_ID_CURR
