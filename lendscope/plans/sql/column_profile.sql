WITH c_application_train AS (SELECT SK_ID_CURR AS SK_ID_CURR, TARGET AS TARGET, NAME_CONTRACT_TYPE AS NAME_CONTRACT_TYPE, CODE_GENDER AS CODE_GENDER, FLAG_OWN_CAR AS FLAG_OWN_CAR, FLAG_OWN_REALTY AS FLAG_OWN_REALTY, CNT_CHILDREN AS CNT_CHILDREN, CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS AMT_INCOME_TOTAL, CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS AMT_CREDIT, CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY, CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS AMT_GOODS_PRICE, NAME_TYPE_SUITE AS NAME_TYPE_SUITE, NAME_INCOME_TYPE AS NAME_INCOME_TYPE, NAME_EDUCATION_TYPE AS NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS AS NAME_FAMILY_STATUS, NAME_HOUSING_TYPE AS NAME_HOUSING_TYPE, CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS REGION_POPULATION_RELATIVE, DAYS_BIRTH AS DAYS_BIRTH, DAYS_EMPLOYED AS DAYS_EMPLOYED, CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DAYS_REGISTRATION, DAYS_ID_PUBLISH AS DAYS_ID_PUBLISH, CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS OWN_CAR_AGE, FLAG_MOBIL AS FLAG_MOBIL, FLAG_EMP_PHONE AS FLAG_EMP_PHONE, OCCUPATION_TYPE AS OCCUPATION_TYPE, CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS CNT_FAM_MEMBERS, REGION_RATING_CLIENT AS REGION_RATING_CLIENT, WEEKDAY_APPR_PROCESS_START AS WEEKDAY_APPR_PROCESS_START, HOUR_APPR_PROCESS_START AS HOUR_APPR_PROCESS_START, ORGANIZATION_TYPE AS ORGANIZATION_TYPE, CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS EXT_SOURCE_1, CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS EXT_SOURCE_2, CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3, CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS APARTMENTS_AVG, CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE, FLAG_DOCUMENT_2 AS FLAG_DOCUMENT_2, CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS AMT_REQ_CREDIT_BUREAU_YEAR FROM application_train)
SELECT 'SK_ID_CURR' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(SK_ID_CURR) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, MIN(CAST(SK_ID_CURR AS DOUBLE)) AS min_value, MAX(CAST(SK_ID_CURR AS DOUBLE)) AS max_value, AVG(CAST(SK_ID_CURR AS DOUBLE)) AS mean_value, quantile_cont(CAST(SK_ID_CURR AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'TARGET' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(TARGET) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(TARGET)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT TARGET) AS distinct_count, MIN(CAST(TARGET AS DOUBLE)) AS min_value, MAX(CAST(TARGET AS DOUBLE)) AS max_value, AVG(CAST(TARGET AS DOUBLE)) AS mean_value, quantile_cont(CAST(TARGET AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'NAME_CONTRACT_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_CONTRACT_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CONTRACT_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CONTRACT_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 'CODE_GENDER' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CODE_GENDER) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CODE_GENDER)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CODE_GENDER) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 'FLAG_OWN_CAR' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(FLAG_OWN_CAR) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_OWN_CAR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_OWN_CAR) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(FLAG_OWN_REALTY) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_OWN_REALTY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_OWN_REALTY) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 'CNT_CHILDREN' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CNT_CHILDREN) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CNT_CHILDREN)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CNT_CHILDREN) AS distinct_count, MIN(CAST(CNT_CHILDREN AS DOUBLE)) AS min_value, MAX(CAST(CNT_CHILDREN AS DOUBLE)) AS max_value, AVG(CAST(CNT_CHILDREN AS DOUBLE)) AS mean_value, quantile_cont(CAST(CNT_CHILDREN AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_INCOME_TOTAL) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_INCOME_TOTAL)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_INCOME_TOTAL) AS distinct_count, MIN(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS min_value, MAX(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS max_value, AVG(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_INCOME_TOTAL AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'AMT_CREDIT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_CREDIT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_CREDIT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_CREDIT) AS distinct_count, MIN(CAST(AMT_CREDIT AS DOUBLE)) AS min_value, MAX(CAST(AMT_CREDIT AS DOUBLE)) AS max_value, AVG(CAST(AMT_CREDIT AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_CREDIT AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'AMT_ANNUITY' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_ANNUITY) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_ANNUITY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_ANNUITY) AS distinct_count, MIN(CAST(AMT_ANNUITY AS DOUBLE)) AS min_value, MAX(CAST(AMT_ANNUITY AS DOUBLE)) AS max_value, AVG(CAST(AMT_ANNUITY AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_ANNUITY AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_GOODS_PRICE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_GOODS_PRICE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_GOODS_PRICE) AS distinct_count, MIN(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS min_value, MAX(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS max_value, AVG(CAST(AMT_GOODS_PRICE AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_GOODS_PRICE AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'NAME_TYPE_SUITE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_TYPE_SUITE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_TYPE_SUITE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_TYPE_SUITE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_INCOME_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_INCOME_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_INCOME_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_EDUCATION_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_EDUCATION_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_EDUCATION_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 'NAME_FAMILY_STATUS' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_FAMILY_STATUS) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_FAMILY_STATUS)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_FAMILY_STATUS) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 'NAME_HOUSING_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(NAME_HOUSING_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_HOUSING_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_HOUSING_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(REGION_POPULATION_RELATIVE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(REGION_POPULATION_RELATIVE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT REGION_POPULATION_RELATIVE) AS distinct_count, MIN(CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) AS min_value, MAX(CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) AS max_value, AVG(CAST(REGION_POPULATION_RELATIVE AS DOUBLE)) AS mean_value, quantile_cont(CAST(REGION_POPULATION_RELATIVE AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'DAYS_BIRTH' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_BIRTH) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_BIRTH)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_BIRTH) AS distinct_count, MIN(CAST(DAYS_BIRTH AS DOUBLE)) AS min_value, MAX(CAST(DAYS_BIRTH AS DOUBLE)) AS max_value, AVG(CAST(DAYS_BIRTH AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_BIRTH AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'DAYS_EMPLOYED' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_EMPLOYED) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_EMPLOYED)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_EMPLOYED) AS distinct_count, MIN(CAST(DAYS_EMPLOYED AS DOUBLE)) AS min_value, MAX(CAST(DAYS_EMPLOYED AS DOUBLE)) AS max_value, AVG(CAST(DAYS_EMPLOYED AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_EMPLOYED AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'DAYS_REGISTRATION' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_REGISTRATION) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_REGISTRATION)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_REGISTRATION) AS distinct_count, MIN(CAST(DAYS_REGISTRATION AS DOUBLE)) AS min_value, MAX(CAST(DAYS_REGISTRATION AS DOUBLE)) AS max_value, AVG(CAST(DAYS_REGISTRATION AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_REGISTRATION AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_ID_PUBLISH) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_ID_PUBLISH)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_ID_PUBLISH) AS distinct_count, MIN(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS min_value, MAX(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS max_value, AVG(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_ID_PUBLISH AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'OWN_CAR_AGE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(OWN_CAR_AGE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(OWN_CAR_AGE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT OWN_CAR_AGE) AS distinct_count, MIN(CAST(OWN_CAR_AGE AS DOUBLE)) AS min_value, MAX(CAST(OWN_CAR_AGE AS DOUBLE)) AS max_value, AVG(CAST(OWN_CAR_AGE AS DOUBLE)) AS mean_value, quantile_cont(CAST(OWN_CAR_AGE AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'FLAG_MOBIL' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(FLAG_MOBIL) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_MOBIL)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_MOBIL) AS distinct_count, MIN(CAST(FLAG_MOBIL AS DOUBLE)) AS min_value, MAX(CAST(FLAG_MOBIL AS DOUBLE)) AS max_value, AVG(CAST(FLAG_MOBIL AS DOUBLE)) AS mean_value, quantile_cont(CAST(FLAG_MOBIL AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'FLAG_EMP_PHONE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(FLAG_EMP_PHONE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_EMP_PHONE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_EMP_PHONE) AS distinct_count, MIN(CAST(FLAG_EMP_PHONE AS DOUBLE)) AS min_value, MAX(CAST(FLAG_EMP_PHONE AS DOUBLE)) AS max_value, AVG(CAST(FLAG_EMP_PHONE AS DOUBLE)) AS mean_value, quantile_cont(CAST(FLAG_EMP_PHONE AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'OCCUPATION_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(OCCUPATION_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(OCCUPATION_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT OCCUPATION_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(CNT_FAM_MEMBERS) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CNT_FAM_MEMBERS)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CNT_FAM_MEMBERS) AS distinct_count, MIN(CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS min_value, MAX(CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS max_value, AVG(CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS mean_value, quantile_cont(CAST(CNT_FAM_MEMBERS AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(REGION_RATING_CLIENT) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(REGION_RATING_CLIENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT REGION_RATING_CLIENT) AS distinct_count, MIN(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS min_value, MAX(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS max_value, AVG(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS mean_value, quantile_cont(CAST(REGION_RATING_CLIENT AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'WEEKDAY_APPR_PROCESS_START' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(WEEKDAY_APPR_PROCESS_START) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(WEEKDAY_APPR_PROCESS_START)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT WEEKDAY_APPR_PROCESS_START) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(HOUR_APPR_PROCESS_START) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(HOUR_APPR_PROCESS_START)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT HOUR_APPR_PROCESS_START) AS distinct_count, MIN(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS min_value, MAX(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS max_value, AVG(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS mean_value, quantile_cont(CAST(HOUR_APPR_PROCESS_START AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'ORGANIZATION_TYPE' AS column_name, 'categorical' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(ORGANIZATION_TYPE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(ORGANIZATION_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT ORGANIZATION_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS median_value FROM c_application_train
UNION ALL
SELECT 'EXT_SOURCE_1' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(EXT_SOURCE_1) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(EXT_SOURCE_1)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT EXT_SOURCE_1) AS distinct_count, MIN(CAST(EXT_SOURCE_1 AS DOUBLE)) AS min_value, MAX(CAST(EXT_SOURCE_1 AS DOUBLE)) AS max_value, AVG(CAST(EXT_SOURCE_1 AS DOUBLE)) AS mean_value, quantile_cont(CAST(EXT_SOURCE_1 AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'EXT_SOURCE_2' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(EXT_SOURCE_2) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(EXT_SOURCE_2)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT EXT_SOURCE_2) AS distinct_count, MIN(CAST(EXT_SOURCE_2 AS DOUBLE)) AS min_value, MAX(CAST(EXT_SOURCE_2 AS DOUBLE)) AS max_value, AVG(CAST(EXT_SOURCE_2 AS DOUBLE)) AS mean_value, quantile_cont(CAST(EXT_SOURCE_2 AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'EXT_SOURCE_3' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(EXT_SOURCE_3) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(EXT_SOURCE_3)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT EXT_SOURCE_3) AS distinct_count, MIN(CAST(EXT_SOURCE_3 AS DOUBLE)) AS min_value, MAX(CAST(EXT_SOURCE_3 AS DOUBLE)) AS max_value, AVG(CAST(EXT_SOURCE_3 AS DOUBLE)) AS mean_value, quantile_cont(CAST(EXT_SOURCE_3 AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'APARTMENTS_AVG' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(APARTMENTS_AVG) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(APARTMENTS_AVG)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT APARTMENTS_AVG) AS distinct_count, MIN(CAST(APARTMENTS_AVG AS DOUBLE)) AS min_value, MAX(CAST(APARTMENTS_AVG AS DOUBLE)) AS max_value, AVG(CAST(APARTMENTS_AVG AS DOUBLE)) AS mean_value, quantile_cont(CAST(APARTMENTS_AVG AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(DAYS_LAST_PHONE_CHANGE) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_LAST_PHONE_CHANGE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_LAST_PHONE_CHANGE) AS distinct_count, MIN(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) AS min_value, MAX(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) AS max_value, AVG(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE)) AS mean_value, quantile_cont(CAST(DAYS_LAST_PHONE_CHANGE AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(FLAG_DOCUMENT_2) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_DOCUMENT_2)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_DOCUMENT_2) AS distinct_count, MIN(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) AS min_value, MAX(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) AS max_value, AVG(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) AS mean_value, quantile_cont(CAST(FLAG_DOCUMENT_2 AS DOUBLE), 0.5) AS median_value FROM c_application_train
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, 'numeric' AS data_type, COUNT(*) AS row_count, COUNT(*) - COUNT(AMT_REQ_CREDIT_BUREAU_YEAR) AS null_count, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_REQ_CREDIT_BUREAU_YEAR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_REQ_CREDIT_BUREAU_YEAR) AS distinct_count, MIN(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS min_value, MAX(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS max_value, AVG(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE)) AS mean_value, quantile_cont(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE), 0.5) AS median_value FROM c_application_train
