WITH cols AS (
SELECT 'application_train' AS table_name, 'SK_ID_CURR' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'TARGET' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(TARGET)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT TARGET) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CONTRACT_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CONTRACT_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_CONTRACT_TYPE) FROM application_train) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_CONTRACT_TYPE AS v, COUNT(*) AS k FROM application_train GROUP BY NAME_CONTRACT_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CODE_GENDER' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CODE_GENDER)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CODE_GENDER) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT CODE_GENDER) FROM application_train) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT CODE_GENDER AS v, COUNT(*) AS k FROM application_train GROUP BY CODE_GENDER) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_CAR' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_OWN_CAR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_OWN_CAR) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT FLAG_OWN_CAR) FROM application_train) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT FLAG_OWN_CAR AS v, COUNT(*) AS k FROM application_train GROUP BY FLAG_OWN_CAR) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_REALTY' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_OWN_REALTY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_OWN_REALTY) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT FLAG_OWN_REALTY) FROM application_train) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT FLAG_OWN_REALTY AS v, COUNT(*) AS k FROM application_train GROUP BY FLAG_OWN_REALTY) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_CHILDREN' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CNT_CHILDREN)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CNT_CHILDREN) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_CREDIT' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_ANNUITY' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_GOODS_PRICE' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_TYPE_SUITE' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_TYPE_SUITE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_TYPE_SUITE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_TYPE_SUITE) FROM application_train) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_TYPE_SUITE AS v, COUNT(*) AS k FROM application_train GROUP BY NAME_TYPE_SUITE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_INCOME_TYPE' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_INCOME_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_INCOME_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_INCOME_TYPE) FROM application_train) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_INCOME_TYPE AS v, COUNT(*) AS k FROM application_train GROUP BY NAME_INCOME_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_EDUCATION_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_EDUCATION_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_EDUCATION_TYPE) FROM application_train) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_EDUCATION_TYPE AS v, COUNT(*) AS k FROM application_train GROUP BY NAME_EDUCATION_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_FAMILY_STATUS)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_FAMILY_STATUS) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_FAMILY_STATUS) FROM application_train) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_FAMILY_STATUS AS v, COUNT(*) AS k FROM application_train GROUP BY NAME_FAMILY_STATUS) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_HOUSING_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_HOUSING_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_HOUSING_TYPE) FROM application_train) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_HOUSING_TYPE AS v, COUNT(*) AS k FROM application_train GROUP BY NAME_HOUSING_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_BIRTH' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_BIRTH)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_BIRTH) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_EMPLOYED' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_EMPLOYED)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_EMPLOYED) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_REGISTRATION' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_ID_PUBLISH)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_ID_PUBLISH) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OWN_CAR_AGE' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_MOBIL' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_MOBIL)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_MOBIL) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMP_PHONE' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_EMP_PHONE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_EMP_PHONE) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OCCUPATION_TYPE' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(OCCUPATION_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT OCCUPATION_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT OCCUPATION_TYPE) FROM application_train) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT OCCUPATION_TYPE AS v, COUNT(*) AS k FROM application_train GROUP BY OCCUPATION_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_RATING_CLIENT' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(REGION_RATING_CLIENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT REGION_RATING_CLIENT) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(WEEKDAY_APPR_PROCESS_START)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT WEEKDAY_APPR_PROCESS_START) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT WEEKDAY_APPR_PROCESS_START) FROM application_train) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT WEEKDAY_APPR_PROCESS_START AS v, COUNT(*) AS k FROM application_train GROUP BY WEEKDAY_APPR_PROCESS_START) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(HOUR_APPR_PROCESS_START)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT HOUR_APPR_PROCESS_START) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'ORGANIZATION_TYPE' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(ORGANIZATION_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT ORGANIZATION_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT ORGANIZATION_TYPE) FROM application_train) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT ORGANIZATION_TYPE AS v, COUNT(*) AS k FROM application_train GROUP BY ORGANIZATION_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_1' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_2' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_3' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'APARTMENTS_AVG' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_2' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_DOCUMENT_2)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_DOCUMENT_2) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, 'SK_ID_CURR' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CONTRACT_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CONTRACT_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_CONTRACT_TYPE) FROM application_test) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_CONTRACT_TYPE AS v, COUNT(*) AS k FROM application_test GROUP BY NAME_CONTRACT_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CODE_GENDER' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CODE_GENDER)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CODE_GENDER) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT CODE_GENDER) FROM application_test) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT CODE_GENDER AS v, COUNT(*) AS k FROM application_test GROUP BY CODE_GENDER) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_CAR' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_OWN_CAR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_OWN_CAR) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT FLAG_OWN_CAR) FROM application_test) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT FLAG_OWN_CAR AS v, COUNT(*) AS k FROM application_test GROUP BY FLAG_OWN_CAR) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_REALTY' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_OWN_REALTY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_OWN_REALTY) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT FLAG_OWN_REALTY) FROM application_test) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT FLAG_OWN_REALTY AS v, COUNT(*) AS k FROM application_test GROUP BY FLAG_OWN_REALTY) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_CHILDREN' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CNT_CHILDREN)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CNT_CHILDREN) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_CREDIT' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_ANNUITY' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_GOODS_PRICE' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_TYPE_SUITE' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_TYPE_SUITE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_TYPE_SUITE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_TYPE_SUITE) FROM application_test) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_TYPE_SUITE AS v, COUNT(*) AS k FROM application_test GROUP BY NAME_TYPE_SUITE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_INCOME_TYPE' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_INCOME_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_INCOME_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_INCOME_TYPE) FROM application_test) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_INCOME_TYPE AS v, COUNT(*) AS k FROM application_test GROUP BY NAME_INCOME_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_EDUCATION_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_EDUCATION_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_EDUCATION_TYPE) FROM application_test) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_EDUCATION_TYPE AS v, COUNT(*) AS k FROM application_test GROUP BY NAME_EDUCATION_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_FAMILY_STATUS)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_FAMILY_STATUS) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_FAMILY_STATUS) FROM application_test) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_FAMILY_STATUS AS v, COUNT(*) AS k FROM application_test GROUP BY NAME_FAMILY_STATUS) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_HOUSING_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_HOUSING_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_HOUSING_TYPE) FROM application_test) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_HOUSING_TYPE AS v, COUNT(*) AS k FROM application_test GROUP BY NAME_HOUSING_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_BIRTH' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_BIRTH)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_BIRTH) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_EMPLOYED' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_EMPLOYED)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_EMPLOYED) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_REGISTRATION' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_ID_PUBLISH)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_ID_PUBLISH) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OWN_CAR_AGE' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_MOBIL' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_MOBIL)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_MOBIL) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMP_PHONE' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_EMP_PHONE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_EMP_PHONE) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OCCUPATION_TYPE' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(OCCUPATION_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT OCCUPATION_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT OCCUPATION_TYPE) FROM application_test) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT OCCUPATION_TYPE AS v, COUNT(*) AS k FROM application_test GROUP BY OCCUPATION_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_RATING_CLIENT' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(REGION_RATING_CLIENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT REGION_RATING_CLIENT) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(WEEKDAY_APPR_PROCESS_START)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT WEEKDAY_APPR_PROCESS_START) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT WEEKDAY_APPR_PROCESS_START) FROM application_test) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT WEEKDAY_APPR_PROCESS_START AS v, COUNT(*) AS k FROM application_test GROUP BY WEEKDAY_APPR_PROCESS_START) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(HOUR_APPR_PROCESS_START)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT HOUR_APPR_PROCESS_START) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'ORGANIZATION_TYPE' AS column_name, 'application_{train|test}.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(ORGANIZATION_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT ORGANIZATION_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT ORGANIZATION_TYPE) FROM application_test) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT ORGANIZATION_TYPE AS v, COUNT(*) AS k FROM application_test GROUP BY ORGANIZATION_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_1' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_2' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_3' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'APARTMENTS_AVG' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_2' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_DOCUMENT_2)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_DOCUMENT_2) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, 'application_{train|test}.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM application_test
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS column_name, 'bureau.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_BUREAU' AS column_name, 'bureau.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_BUREAU)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_BUREAU) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_ACTIVE' AS column_name, 'bureau.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CREDIT_ACTIVE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CREDIT_ACTIVE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT CREDIT_ACTIVE) FROM bureau) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT CREDIT_ACTIVE AS v, COUNT(*) AS k FROM bureau GROUP BY CREDIT_ACTIVE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_CURRENCY' AS column_name, 'bureau.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CREDIT_CURRENCY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CREDIT_CURRENCY) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT CREDIT_CURRENCY) FROM bureau) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT CREDIT_CURRENCY AS v, COUNT(*) AS k FROM bureau GROUP BY CREDIT_CURRENCY) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT' AS column_name, 'bureau.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_CREDIT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_CREDIT) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_DAY_OVERDUE' AS column_name, 'bureau.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CREDIT_DAY_OVERDUE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CREDIT_DAY_OVERDUE) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_ENDDATE' AS column_name, 'bureau.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_ENDDATE_FACT' AS column_name, 'bureau.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(DAYS_ENDDATE_FACT) THEN NULL ELSE DAYS_ENDDATE_FACT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(DAYS_ENDDATE_FACT) THEN NULL ELSE DAYS_ENDDATE_FACT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_MAX_OVERDUE' AS column_name, 'bureau.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CNT_CREDIT_PROLONG' AS column_name, 'bureau.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CNT_CREDIT_PROLONG)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CNT_CREDIT_PROLONG) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM' AS column_name, 'bureau.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_DEBT' AS column_name, 'bureau.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_LIMIT' AS column_name, 'bureau.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_CREDIT_SUM_LIMIT) THEN NULL ELSE AMT_CREDIT_SUM_LIMIT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_CREDIT_SUM_LIMIT) THEN NULL ELSE AMT_CREDIT_SUM_LIMIT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_OVERDUE' AS column_name, 'bureau.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_CREDIT_SUM_OVERDUE) THEN NULL ELSE AMT_CREDIT_SUM_OVERDUE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_TYPE' AS column_name, 'bureau.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CREDIT_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CREDIT_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT CREDIT_TYPE) FROM bureau) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT CREDIT_TYPE AS v, COUNT(*) AS k FROM bureau GROUP BY CREDIT_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_UPDATE' AS column_name, 'bureau.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_CREDIT_UPDATE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_CREDIT_UPDATE) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_ANNUITY' AS column_name, 'bureau.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, 'SK_ID_BUREAU' AS column_name, 'bureau_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_BUREAU)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_BUREAU) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, 'bureau_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(MONTHS_BALANCE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT MONTHS_BALANCE) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, 'STATUS' AS column_name, 'bureau_balance.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(STATUS)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT STATUS) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT STATUS) FROM bureau_balance) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT STATUS AS v, COUNT(*) AS k FROM bureau_balance GROUP BY STATUS) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_PREV' AS column_name, 'previous_application.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_PREV)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_PREV) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_CURR' AS column_name, 'previous_application.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, 'previous_application.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CONTRACT_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CONTRACT_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_CONTRACT_TYPE) FROM previous_application) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_CONTRACT_TYPE AS v, COUNT(*) AS k FROM previous_application GROUP BY NAME_CONTRACT_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_ANNUITY' AS column_name, 'previous_application.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_APPLICATION' AS column_name, 'previous_application.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_CREDIT' AS column_name, 'previous_application.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_DOWN_PAYMENT' AS column_name, 'previous_application.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_DOWN_PAYMENT) THEN NULL ELSE AMT_DOWN_PAYMENT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_DOWN_PAYMENT) THEN NULL ELSE AMT_DOWN_PAYMENT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_GOODS_PRICE' AS column_name, 'previous_application.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, 'previous_application.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(WEEKDAY_APPR_PROCESS_START)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT WEEKDAY_APPR_PROCESS_START) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT WEEKDAY_APPR_PROCESS_START) FROM previous_application) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT WEEKDAY_APPR_PROCESS_START AS v, COUNT(*) AS k FROM previous_application GROUP BY WEEKDAY_APPR_PROCESS_START) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, 'previous_application.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(HOUR_APPR_PROCESS_START)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT HOUR_APPR_PROCESS_START) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'FLAG_LAST_APPL_PER_CONTRACT' AS column_name, 'previous_application.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(FLAG_LAST_APPL_PER_CONTRACT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT FLAG_LAST_APPL_PER_CONTRACT) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT FLAG_LAST_APPL_PER_CONTRACT) FROM previous_application) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT FLAG_LAST_APPL_PER_CONTRACT AS v, COUNT(*) AS k FROM previous_application GROUP BY FLAG_LAST_APPL_PER_CONTRACT) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NFLAG_LAST_APPL_IN_DAY' AS column_name, 'previous_application.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NFLAG_LAST_APPL_IN_DAY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NFLAG_LAST_APPL_IN_DAY) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'RATE_DOWN_PAYMENT' AS column_name, 'previous_application.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(RATE_DOWN_PAYMENT) THEN NULL ELSE RATE_DOWN_PAYMENT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(RATE_DOWN_PAYMENT) THEN NULL ELSE RATE_DOWN_PAYMENT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CASH_LOAN_PURPOSE' AS column_name, 'previous_application.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CASH_LOAN_PURPOSE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CASH_LOAN_PURPOSE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_CASH_LOAN_PURPOSE) FROM previous_application) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_CASH_LOAN_PURPOSE AS v, COUNT(*) AS k FROM previous_application GROUP BY NAME_CASH_LOAN_PURPOSE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, 'previous_application.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CONTRACT_STATUS)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CONTRACT_STATUS) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_CONTRACT_STATUS) FROM previous_application) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_CONTRACT_STATUS AS v, COUNT(*) AS k FROM previous_application GROUP BY NAME_CONTRACT_STATUS) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_DECISION' AS column_name, 'previous_application.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(DAYS_DECISION)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT DAYS_DECISION) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PAYMENT_TYPE' AS column_name, 'previous_application.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_PAYMENT_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_PAYMENT_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_PAYMENT_TYPE) FROM previous_application) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_PAYMENT_TYPE AS v, COUNT(*) AS k FROM previous_application GROUP BY NAME_PAYMENT_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CODE_REJECT_REASON' AS column_name, 'previous_application.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CODE_REJECT_REASON)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CODE_REJECT_REASON) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT CODE_REJECT_REASON) FROM previous_application) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT CODE_REJECT_REASON AS v, COUNT(*) AS k FROM previous_application GROUP BY CODE_REJECT_REASON) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_TYPE_SUITE' AS column_name, 'previous_application.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_TYPE_SUITE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_TYPE_SUITE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_TYPE_SUITE) FROM previous_application) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_TYPE_SUITE AS v, COUNT(*) AS k FROM previous_application GROUP BY NAME_TYPE_SUITE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CLIENT_TYPE' AS column_name, 'previous_application.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CLIENT_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CLIENT_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_CLIENT_TYPE) FROM previous_application) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_CLIENT_TYPE AS v, COUNT(*) AS k FROM previous_application GROUP BY NAME_CLIENT_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_GOODS_CATEGORY' AS column_name, 'previous_application.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_GOODS_CATEGORY)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_GOODS_CATEGORY) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_GOODS_CATEGORY) FROM previous_application) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_GOODS_CATEGORY AS v, COUNT(*) AS k FROM previous_application GROUP BY NAME_GOODS_CATEGORY) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CHANNEL_TYPE' AS column_name, 'previous_application.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CHANNEL_TYPE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CHANNEL_TYPE) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT CHANNEL_TYPE) FROM previous_application) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT CHANNEL_TYPE AS v, COUNT(*) AS k FROM previous_application GROUP BY CHANNEL_TYPE) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'SELLERPLACE_AREA' AS column_name, 'previous_application.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SELLERPLACE_AREA)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SELLERPLACE_AREA) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CNT_PAYMENT' AS column_name, 'previous_application.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_YIELD_GROUP' AS column_name, 'previous_application.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_YIELD_GROUP)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_YIELD_GROUP) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_YIELD_GROUP) FROM previous_application) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_YIELD_GROUP AS v, COUNT(*) AS k FROM previous_application GROUP BY NAME_YIELD_GROUP) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'PRODUCT_COMBINATION' AS column_name, 'previous_application.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(PRODUCT_COMBINATION)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT PRODUCT_COMBINATION) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT PRODUCT_COMBINATION) FROM previous_application) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT PRODUCT_COMBINATION AS v, COUNT(*) AS k FROM previous_application GROUP BY PRODUCT_COMBINATION) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_FIRST_DUE' AS column_name, 'previous_application.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(DAYS_FIRST_DUE) THEN NULL ELSE DAYS_FIRST_DUE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(DAYS_FIRST_DUE) THEN NULL ELSE DAYS_FIRST_DUE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_LAST_DUE' AS column_name, 'previous_application.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(DAYS_LAST_DUE) THEN NULL ELSE DAYS_LAST_DUE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(DAYS_LAST_DUE) THEN NULL ELSE DAYS_LAST_DUE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_TERMINATION' AS column_name, 'previous_application.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(DAYS_TERMINATION) THEN NULL ELSE DAYS_TERMINATION END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(DAYS_TERMINATION) THEN NULL ELSE DAYS_TERMINATION END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_PREV' AS column_name, 'POS_CASH_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_PREV)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_PREV) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_CURR' AS column_name, 'POS_CASH_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, 'POS_CASH_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(MONTHS_BALANCE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT MONTHS_BALANCE) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT' AS column_name, 'POS_CASH_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT_FUTURE' AS column_name, 'POS_CASH_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, 'POS_CASH_balance.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CONTRACT_STATUS)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CONTRACT_STATUS) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_CONTRACT_STATUS) FROM pos_cash_balance) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_CONTRACT_STATUS AS v, COUNT(*) AS k FROM pos_cash_balance GROUP BY NAME_CONTRACT_STATUS) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_DPD' AS column_name, 'POS_CASH_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_DPD)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_DPD) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_DPD_DEF' AS column_name, 'POS_CASH_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_DPD_DEF)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_DPD_DEF) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM pos_cash_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_PREV' AS column_name, 'credit_card_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_PREV)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_PREV) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_CURR' AS column_name, 'credit_card_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, 'credit_card_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(MONTHS_BALANCE)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT MONTHS_BALANCE) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_BALANCE' AS column_name, 'credit_card_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_BALANCE) THEN NULL ELSE AMT_BALANCE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_CREDIT_LIMIT_ACTUAL' AS column_name, 'credit_card_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(AMT_CREDIT_LIMIT_ACTUAL)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT AMT_CREDIT_LIMIT_ACTUAL) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_ATM_CURRENT' AS column_name, 'credit_card_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_DRAWINGS_ATM_CURRENT) THEN NULL ELSE AMT_DRAWINGS_ATM_CURRENT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_DRAWINGS_ATM_CURRENT) THEN NULL ELSE AMT_DRAWINGS_ATM_CURRENT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_CURRENT' AS column_name, 'credit_card_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_DRAWINGS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_CURRENT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_POS_CURRENT' AS column_name, 'credit_card_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_DRAWINGS_POS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_POS_CURRENT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_DRAWINGS_POS_CURRENT) THEN NULL ELSE AMT_DRAWINGS_POS_CURRENT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_INST_MIN_REGULARITY' AS column_name, 'credit_card_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_INST_MIN_REGULARITY) THEN NULL ELSE AMT_INST_MIN_REGULARITY END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_INST_MIN_REGULARITY) THEN NULL ELSE AMT_INST_MIN_REGULARITY END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_PAYMENT_CURRENT' AS column_name, 'credit_card_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_PAYMENT_CURRENT) THEN NULL ELSE AMT_PAYMENT_CURRENT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_PAYMENT_CURRENT) THEN NULL ELSE AMT_PAYMENT_CURRENT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_PAYMENT_TOTAL_CURRENT' AS column_name, 'credit_card_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_PAYMENT_TOTAL_CURRENT) THEN NULL ELSE AMT_PAYMENT_TOTAL_CURRENT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_PAYMENT_TOTAL_CURRENT) THEN NULL ELSE AMT_PAYMENT_TOTAL_CURRENT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_TOTAL_RECEIVABLE' AS column_name, 'credit_card_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_TOTAL_RECEIVABLE) THEN NULL ELSE AMT_TOTAL_RECEIVABLE END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_TOTAL_RECEIVABLE) THEN NULL ELSE AMT_TOTAL_RECEIVABLE END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_CURRENT' AS column_name, 'credit_card_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CNT_DRAWINGS_CURRENT)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CNT_DRAWINGS_CURRENT) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, 'credit_card_balance.csv' AS label, 'categorical' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NAME_CONTRACT_STATUS)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NAME_CONTRACT_STATUS) AS distinct_count, CASE WHEN (SELECT COUNT(DISTINCT NAME_CONTRACT_STATUS) FROM credit_card_balance) BETWEEN 1 AND 100 THEN (SELECT list(COALESCE(v, 'NULL') ORDER BY k DESC, v ASC NULLS LAST) FROM (SELECT v, k FROM (SELECT NAME_CONTRACT_STATUS AS v, COUNT(*) AS k FROM credit_card_balance GROUP BY NAME_CONTRACT_STATUS) ORDER BY k DESC, v ASC NULLS LAST LIMIT 5)) ELSE CAST([] AS VARCHAR[]) END AS top_values FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_DPD' AS column_name, 'credit_card_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_DPD)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_DPD) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_DPD_DEF' AS column_name, 'credit_card_balance.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_DPD_DEF)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_DPD_DEF) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM credit_card_balance
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_PREV' AS column_name, 'installments_payments.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_PREV)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_PREV) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_CURR' AS column_name, 'installments_payments.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'NUM_INSTALMENT_VERSION' AS column_name, 'installments_payments.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'NUM_INSTALMENT_NUMBER' AS column_name, 'installments_payments.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(NUM_INSTALMENT_NUMBER)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT NUM_INSTALMENT_NUMBER) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'DAYS_INSTALMENT' AS column_name, 'installments_payments.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'DAYS_ENTRY_PAYMENT' AS column_name, 'installments_payments.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'AMT_INSTALMENT' AS column_name, 'installments_payments.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'AMT_PAYMENT' AS column_name, 'installments_payments.csv' AS label, 'numeric' AS data_type, CASE WHEN COUNT(*) = 0 THEN NULL ELSE round_even(100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END)) / COUNT(*), 4) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END) AS distinct_count, CAST([] AS VARCHAR[]) AS top_values FROM installments_payments
),
d AS (SELECT table_label, trim(column_name) AS column_name, description, special,
             ROW_NUMBER() OVER (PARTITION BY table_label, trim(column_name) ORDER BY desc_id) AS r FROM column_descriptions)
SELECT c.table_name, c.column_name, c.data_type, d.description, d.special, c.null_pct, c.distinct_count, c.top_values
FROM cols c LEFT JOIN d ON d.table_label = c.label AND d.column_name = c.column_name AND d.r = 1
