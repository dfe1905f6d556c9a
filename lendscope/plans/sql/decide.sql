SELECT DISTINCT prediction_id,
       CASE WHEN isnan(probability) THEN NULL ELSE probability END AS probability,
       threshold,
       CASE WHEN isnan(probability) THEN NULL ELSE probability >= threshold END AS is_high_risk
FROM prediction_log
