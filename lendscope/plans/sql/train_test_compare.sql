WITH s AS (
SELECT 'train' AS side, 'SK_ID_CURR' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, AVG(CAST(SK_ID_CURR AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'NAME_CONTRACT_TYPE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(NAME_CONTRACT_TYPE)) / COUNT(*) END AS null_pct, COUNT(DISTINCT NAME_CONTRACT_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT NAME_CONTRACT_TYPE AS v, COUNT(*) AS k FROM application_train WHERE NAME_CONTRACT_TYPE IS NOT NULL GROUP BY NAME_CONTRACT_TYPE) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'CODE_GENDER' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CODE_GENDER)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CODE_GENDER) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT CODE_GENDER AS v, COUNT(*) AS k FROM application_train WHERE CODE_GENDER IS NOT NULL GROUP BY CODE_GENDER) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'FLAG_OWN_CAR' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(FLAG_OWN_CAR)) / COUNT(*) END AS null_pct, COUNT(DISTINCT FLAG_OWN_CAR) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT FLAG_OWN_CAR AS v, COUNT(*) AS k FROM application_train WHERE FLAG_OWN_CAR IS NOT NULL GROUP BY FLAG_OWN_CAR) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'FLAG_OWN_REALTY' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(FLAG_OWN_REALTY)) / COUNT(*) END AS null_pct, COUNT(DISTINCT FLAG_OWN_REALTY) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT FLAG_OWN_REALTY AS v, COUNT(*) AS k FROM application_train WHERE FLAG_OWN_REALTY IS NOT NULL GROUP BY FLAG_OWN_REALTY) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'CNT_CHILDREN' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CNT_CHILDREN)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CNT_CHILDREN) AS distinct_count, AVG(CAST(CNT_CHILDREN AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'AMT_INCOME_TOTAL' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS distinct_count, AVG(CAST(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'AMT_CREDIT' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS distinct_count, AVG(CAST(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'AMT_ANNUITY' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS distinct_count, AVG(CAST(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'AMT_GOODS_PRICE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS distinct_count, AVG(CAST(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'NAME_TYPE_SUITE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(NAME_TYPE_SUITE)) / COUNT(*) END AS null_pct, COUNT(DISTINCT NAME_TYPE_SUITE) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT NAME_TYPE_SUITE AS v, COUNT(*) AS k FROM application_train WHERE NAME_TYPE_SUITE IS NOT NULL GROUP BY NAME_TYPE_SUITE) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'NAME_INCOME_TYPE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(NAME_INCOME_TYPE)) / COUNT(*) END AS null_pct, COUNT(DISTINCT NAME_INCOME_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT NAME_INCOME_TYPE AS v, COUNT(*) AS k FROM application_train WHERE NAME_INCOME_TYPE IS NOT NULL GROUP BY NAME_INCOME_TYPE) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'NAME_EDUCATION_TYPE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(NAME_EDUCATION_TYPE)) / COUNT(*) END AS null_pct, COUNT(DISTINCT NAME_EDUCATION_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT NAME_EDUCATION_TYPE AS v, COUNT(*) AS k FROM application_train WHERE NAME_EDUCATION_TYPE IS NOT NULL GROUP BY NAME_EDUCATION_TYPE) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'NAME_FAMILY_STATUS' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(NAME_FAMILY_STATUS)) / COUNT(*) END AS null_pct, COUNT(DISTINCT NAME_FAMILY_STATUS) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT NAME_FAMILY_STATUS AS v, COUNT(*) AS k FROM application_train WHERE NAME_FAMILY_STATUS IS NOT NULL GROUP BY NAME_FAMILY_STATUS) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'NAME_HOUSING_TYPE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(NAME_HOUSING_TYPE)) / COUNT(*) END AS null_pct, COUNT(DISTINCT NAME_HOUSING_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT NAME_HOUSING_TYPE AS v, COUNT(*) AS k FROM application_train WHERE NAME_HOUSING_TYPE IS NOT NULL GROUP BY NAME_HOUSING_TYPE) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'REGION_POPULATION_RELATIVE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) AS distinct_count, AVG(CAST(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'DAYS_BIRTH' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(DAYS_BIRTH)) / COUNT(*) END AS null_pct, COUNT(DISTINCT DAYS_BIRTH) AS distinct_count, AVG(CAST(DAYS_BIRTH AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'DAYS_EMPLOYED' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(DAYS_EMPLOYED)) / COUNT(*) END AS null_pct, COUNT(DISTINCT DAYS_EMPLOYED) AS distinct_count, AVG(CAST(DAYS_EMPLOYED AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'DAYS_REGISTRATION' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) AS distinct_count, AVG(CAST(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'DAYS_ID_PUBLISH' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(DAYS_ID_PUBLISH)) / COUNT(*) END AS null_pct, COUNT(DISTINCT DAYS_ID_PUBLISH) AS distinct_count, AVG(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'OWN_CAR_AGE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) AS distinct_count, AVG(CAST(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'FLAG_MOBIL' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(FLAG_MOBIL)) / COUNT(*) END AS null_pct, COUNT(DISTINCT FLAG_MOBIL) AS distinct_count, AVG(CAST(FLAG_MOBIL AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'FLAG_EMP_PHONE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(FLAG_EMP_PHONE)) / COUNT(*) END AS null_pct, COUNT(DISTINCT FLAG_EMP_PHONE) AS distinct_count, AVG(CAST(FLAG_EMP_PHONE AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'OCCUPATION_TYPE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(OCCUPATION_TYPE)) / COUNT(*) END AS null_pct, COUNT(DISTINCT OCCUPATION_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT OCCUPATION_TYPE AS v, COUNT(*) AS k FROM application_train WHERE OCCUPATION_TYPE IS NOT NULL GROUP BY OCCUPATION_TYPE) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'CNT_FAM_MEMBERS' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) AS distinct_count, AVG(CAST(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'REGION_RATING_CLIENT' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(REGION_RATING_CLIENT)) / COUNT(*) END AS null_pct, COUNT(DISTINCT REGION_RATING_CLIENT) AS distinct_count, AVG(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'WEEKDAY_APPR_PROCESS_START' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(WEEKDAY_APPR_PROCESS_START)) / COUNT(*) END AS null_pct, COUNT(DISTINCT WEEKDAY_APPR_PROCESS_START) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT WEEKDAY_APPR_PROCESS_START AS v, COUNT(*) AS k FROM application_train WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL GROUP BY WEEKDAY_APPR_PROCESS_START) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'HOUR_APPR_PROCESS_START' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(HOUR_APPR_PROCESS_START)) / COUNT(*) END AS null_pct, COUNT(DISTINCT HOUR_APPR_PROCESS_START) AS distinct_count, AVG(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'ORGANIZATION_TYPE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(ORGANIZATION_TYPE)) / COUNT(*) END AS null_pct, COUNT(DISTINCT ORGANIZATION_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT ORGANIZATION_TYPE AS v, COUNT(*) AS k FROM application_train WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY ORGANIZATION_TYPE) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'EXT_SOURCE_1' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS distinct_count, AVG(CAST(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'EXT_SOURCE_2' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS distinct_count, AVG(CAST(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'EXT_SOURCE_3' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS distinct_count, AVG(CAST(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'APARTMENTS_AVG' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END) AS distinct_count, AVG(CAST(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'DAYS_LAST_PHONE_CHANGE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END) AS distinct_count, AVG(CAST(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'FLAG_DOCUMENT_2' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(FLAG_DOCUMENT_2)) / COUNT(*) END AS null_pct, COUNT(DISTINCT FLAG_DOCUMENT_2) AS distinct_count, AVG(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'train' AS side, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) AS distinct_count, AVG(CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_train
UNION ALL
SELECT 'test' AS side, 'SK_ID_CURR' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(SK_ID_CURR)) / COUNT(*) END AS null_pct, COUNT(DISTINCT SK_ID_CURR) AS distinct_count, AVG(CAST(SK_ID_CURR AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'NAME_CONTRACT_TYPE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(NAME_CONTRACT_TYPE)) / COUNT(*) END AS null_pct, COUNT(DISTINCT NAME_CONTRACT_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT NAME_CONTRACT_TYPE AS v, COUNT(*) AS k FROM application_test WHERE NAME_CONTRACT_TYPE IS NOT NULL GROUP BY NAME_CONTRACT_TYPE) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'CODE_GENDER' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CODE_GENDER)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CODE_GENDER) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT CODE_GENDER AS v, COUNT(*) AS k FROM application_test WHERE CODE_GENDER IS NOT NULL GROUP BY CODE_GENDER) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'FLAG_OWN_CAR' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(FLAG_OWN_CAR)) / COUNT(*) END AS null_pct, COUNT(DISTINCT FLAG_OWN_CAR) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT FLAG_OWN_CAR AS v, COUNT(*) AS k FROM application_test WHERE FLAG_OWN_CAR IS NOT NULL GROUP BY FLAG_OWN_CAR) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'FLAG_OWN_REALTY' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(FLAG_OWN_REALTY)) / COUNT(*) END AS null_pct, COUNT(DISTINCT FLAG_OWN_REALTY) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT FLAG_OWN_REALTY AS v, COUNT(*) AS k FROM application_test WHERE FLAG_OWN_REALTY IS NOT NULL GROUP BY FLAG_OWN_REALTY) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'CNT_CHILDREN' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CNT_CHILDREN)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CNT_CHILDREN) AS distinct_count, AVG(CAST(CNT_CHILDREN AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'AMT_INCOME_TOTAL' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END) AS distinct_count, AVG(CAST(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'AMT_CREDIT' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END) AS distinct_count, AVG(CAST(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'AMT_ANNUITY' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS distinct_count, AVG(CAST(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'AMT_GOODS_PRICE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END) AS distinct_count, AVG(CAST(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'NAME_TYPE_SUITE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(NAME_TYPE_SUITE)) / COUNT(*) END AS null_pct, COUNT(DISTINCT NAME_TYPE_SUITE) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT NAME_TYPE_SUITE AS v, COUNT(*) AS k FROM application_test WHERE NAME_TYPE_SUITE IS NOT NULL GROUP BY NAME_TYPE_SUITE) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'NAME_INCOME_TYPE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(NAME_INCOME_TYPE)) / COUNT(*) END AS null_pct, COUNT(DISTINCT NAME_INCOME_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT NAME_INCOME_TYPE AS v, COUNT(*) AS k FROM application_test WHERE NAME_INCOME_TYPE IS NOT NULL GROUP BY NAME_INCOME_TYPE) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'NAME_EDUCATION_TYPE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(NAME_EDUCATION_TYPE)) / COUNT(*) END AS null_pct, COUNT(DISTINCT NAME_EDUCATION_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT NAME_EDUCATION_TYPE AS v, COUNT(*) AS k FROM application_test WHERE NAME_EDUCATION_TYPE IS NOT NULL GROUP BY NAME_EDUCATION_TYPE) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'NAME_FAMILY_STATUS' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(NAME_FAMILY_STATUS)) / COUNT(*) END AS null_pct, COUNT(DISTINCT NAME_FAMILY_STATUS) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT NAME_FAMILY_STATUS AS v, COUNT(*) AS k FROM application_test WHERE NAME_FAMILY_STATUS IS NOT NULL GROUP BY NAME_FAMILY_STATUS) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'NAME_HOUSING_TYPE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(NAME_HOUSING_TYPE)) / COUNT(*) END AS null_pct, COUNT(DISTINCT NAME_HOUSING_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT NAME_HOUSING_TYPE AS v, COUNT(*) AS k FROM application_test WHERE NAME_HOUSING_TYPE IS NOT NULL GROUP BY NAME_HOUSING_TYPE) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'REGION_POPULATION_RELATIVE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END) AS distinct_count, AVG(CAST(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'DAYS_BIRTH' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(DAYS_BIRTH)) / COUNT(*) END AS null_pct, COUNT(DISTINCT DAYS_BIRTH) AS distinct_count, AVG(CAST(DAYS_BIRTH AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'DAYS_EMPLOYED' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(DAYS_EMPLOYED)) / COUNT(*) END AS null_pct, COUNT(DISTINCT DAYS_EMPLOYED) AS distinct_count, AVG(CAST(DAYS_EMPLOYED AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'DAYS_REGISTRATION' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END) AS distinct_count, AVG(CAST(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'DAYS_ID_PUBLISH' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(DAYS_ID_PUBLISH)) / COUNT(*) END AS null_pct, COUNT(DISTINCT DAYS_ID_PUBLISH) AS distinct_count, AVG(CAST(DAYS_ID_PUBLISH AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'OWN_CAR_AGE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END) AS distinct_count, AVG(CAST(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'FLAG_MOBIL' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(FLAG_MOBIL)) / COUNT(*) END AS null_pct, COUNT(DISTINCT FLAG_MOBIL) AS distinct_count, AVG(CAST(FLAG_MOBIL AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'FLAG_EMP_PHONE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(FLAG_EMP_PHONE)) / COUNT(*) END AS null_pct, COUNT(DISTINCT FLAG_EMP_PHONE) AS distinct_count, AVG(CAST(FLAG_EMP_PHONE AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'OCCUPATION_TYPE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(OCCUPATION_TYPE)) / COUNT(*) END AS null_pct, COUNT(DISTINCT OCCUPATION_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT OCCUPATION_TYPE AS v, COUNT(*) AS k FROM application_test WHERE OCCUPATION_TYPE IS NOT NULL GROUP BY OCCUPATION_TYPE) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'CNT_FAM_MEMBERS' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END) AS distinct_count, AVG(CAST(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'REGION_RATING_CLIENT' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(REGION_RATING_CLIENT)) / COUNT(*) END AS null_pct, COUNT(DISTINCT REGION_RATING_CLIENT) AS distinct_count, AVG(CAST(REGION_RATING_CLIENT AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'WEEKDAY_APPR_PROCESS_START' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(WEEKDAY_APPR_PROCESS_START)) / COUNT(*) END AS null_pct, COUNT(DISTINCT WEEKDAY_APPR_PROCESS_START) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT WEEKDAY_APPR_PROCESS_START AS v, COUNT(*) AS k FROM application_test WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL GROUP BY WEEKDAY_APPR_PROCESS_START) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'HOUR_APPR_PROCESS_START' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(HOUR_APPR_PROCESS_START)) / COUNT(*) END AS null_pct, COUNT(DISTINCT HOUR_APPR_PROCESS_START) AS distinct_count, AVG(CAST(HOUR_APPR_PROCESS_START AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'ORGANIZATION_TYPE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(ORGANIZATION_TYPE)) / COUNT(*) END AS null_pct, COUNT(DISTINCT ORGANIZATION_TYPE) AS distinct_count, CAST(NULL AS DOUBLE) AS mean, (SELECT v FROM (SELECT ORGANIZATION_TYPE AS v, COUNT(*) AS k FROM application_test WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY ORGANIZATION_TYPE) ORDER BY k DESC, v ASC LIMIT 1) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'EXT_SOURCE_1' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END) AS distinct_count, AVG(CAST(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'EXT_SOURCE_2' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END) AS distinct_count, AVG(CAST(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'EXT_SOURCE_3' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS distinct_count, AVG(CAST(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'APARTMENTS_AVG' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END) AS distinct_count, AVG(CAST(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'DAYS_LAST_PHONE_CHANGE' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END) AS distinct_count, AVG(CAST(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'FLAG_DOCUMENT_2' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(FLAG_DOCUMENT_2)) / COUNT(*) END AS null_pct, COUNT(DISTINCT FLAG_DOCUMENT_2) AS distinct_count, AVG(CAST(FLAG_DOCUMENT_2 AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
UNION ALL
SELECT 'test' AS side, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, CASE WHEN COUNT(*) > 0 THEN 100.0 * (COUNT(*) - COUNT(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END)) / COUNT(*) END AS null_pct, COUNT(DISTINCT CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END) AS distinct_count, AVG(CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS DOUBLE)) AS mean, CAST(NULL AS VARCHAR) AS top_value FROM application_test
),
tr AS (SELECT * FROM s WHERE side = 'train'), te AS (SELECT * FROM s WHERE side = 'test')
SELECT COALESCE(tr.column_name, te.column_name) AS column_name,
       CASE WHEN tr.column_name IS NOT NULL AND te.column_name IS NOT NULL THEN 'both' WHEN tr.column_name IS NOT NULL THEN 'train' ELSE 'test' END AS present_in,
       tr.null_pct AS train_null_pct, te.null_pct AS test_null_pct, tr.distinct_count AS train_distinct, te.distinct_count AS test_distinct,
       tr.mean AS train_mean, te.mean AS test_mean, tr.top_value AS train_top_value, te.top_value AS test_top_value
FROM tr FULL OUTER JOIN te ON tr.column_name = te.column_name
