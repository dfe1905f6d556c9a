WITH v AS {{validate_requests}},
r AS (SELECT DISTINCT request_id, payload FROM score_requests WHERE kind = 'apply'),
ok AS (SELECT r.request_id, r.payload FROM r JOIN v ON r.request_id = v.request_id WHERE v.valid)
SELECT request_id,
       CAST(json_extract(payload, '$.amt_income_total') AS DOUBLE) AS AMT_INCOME_TOTAL,
       CAST(json_extract(payload, '$.amt_credit') AS DOUBLE) AS AMT_CREDIT,
       CAST(json_extract(payload, '$.amt_annuity') AS DOUBLE) AS AMT_ANNUITY,
       CAST(json_extract(payload, '$.amt_goods_price') AS DOUBLE) AS AMT_GOODS_PRICE,
       -CAST(json_extract(payload, '$.age_years') AS DOUBLE) * CAST(365.25 AS DOUBLE) AS DAYS_BIRTH,
       CASE WHEN CAST(json_extract(payload, '$.is_employed') AS BOOLEAN)
            THEN -CAST(json_extract(payload, '$.years_employed') AS DOUBLE) * CAST(365.25 AS DOUBLE)
            ELSE CAST(365243 AS DOUBLE) END AS DAYS_EMPLOYED,
       CAST(CAST(json_extract(payload, '$.cnt_children') AS DOUBLE) AS BIGINT) AS CNT_CHILDREN,
       json_extract_string(payload, '$.code_gender') AS CODE_GENDER,
       json_extract_string(payload, '$.name_education_type') AS NAME_EDUCATION_TYPE,
       json_extract_string(payload, '$.name_family_status') AS NAME_FAMILY_STATUS,
       json_extract_string(payload, '$.name_housing_type') AS NAME_HOUSING_TYPE,
       json_extract_string(payload, '$.flag_own_car') AS FLAG_OWN_CAR,
       json_extract_string(payload, '$.flag_own_realty') AS FLAG_OWN_REALTY,
       CASE json_extract_string(payload, '$.credit_standing')
            WHEN 'poor' THEN 0.15 WHEN 'fair' THEN 0.35 WHEN 'good' THEN 0.65 WHEN 'excellent' THEN 0.85 END
           ::DOUBLE AS EXT_SOURCE_1,
       CASE json_extract_string(payload, '$.credit_standing')
            WHEN 'poor' THEN 0.15 WHEN 'fair' THEN 0.35 WHEN 'good' THEN 0.65 WHEN 'excellent' THEN 0.85 END
           ::DOUBLE AS EXT_SOURCE_2,
       CASE json_extract_string(payload, '$.credit_standing')
            WHEN 'poor' THEN 0.15 WHEN 'fair' THEN 0.35 WHEN 'good' THEN 0.65 WHEN 'excellent' THEN 0.85 END
           ::DOUBLE AS EXT_SOURCE_3
FROM ok
