WITH long AS (
SELECT 'NAME_CONTRACT_TYPE' AS column_name, 'categorical' AS kind, 'baseline' AS side, CAST(NAME_CONTRACT_TYPE AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_train WHERE NAME_CONTRACT_TYPE IS NOT NULL
UNION ALL
SELECT 'NAME_CONTRACT_TYPE' AS column_name, 'categorical' AS kind, 'current' AS side, CAST(NAME_CONTRACT_TYPE AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_test WHERE NAME_CONTRACT_TYPE IS NOT NULL
UNION ALL
SELECT 'CODE_GENDER' AS column_name, 'categorical' AS kind, 'baseline' AS side, CAST(CODE_GENDER AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_train WHERE CODE_GENDER IS NOT NULL
UNION ALL
SELECT 'CODE_GENDER' AS column_name, 'categorical' AS kind, 'current' AS side, CAST(CODE_GENDER AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_test WHERE CODE_GENDER IS NOT NULL
UNION ALL
SELECT 'FLAG_OWN_CAR' AS column_name, 'categorical' AS kind, 'baseline' AS side, CAST(FLAG_OWN_CAR AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_train WHERE FLAG_OWN_CAR IS NOT NULL
UNION ALL
SELECT 'FLAG_OWN_CAR' AS column_name, 'categorical' AS kind, 'current' AS side, CAST(FLAG_OWN_CAR AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_test WHERE FLAG_OWN_CAR IS NOT NULL
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS column_name, 'categorical' AS kind, 'baseline' AS side, CAST(FLAG_OWN_REALTY AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_train WHERE FLAG_OWN_REALTY IS NOT NULL
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS column_name, 'categorical' AS kind, 'current' AS side, CAST(FLAG_OWN_REALTY AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_test WHERE FLAG_OWN_REALTY IS NOT NULL
UNION ALL
SELECT 'CNT_CHILDREN' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(CNT_CHILDREN AS VARCHAR) AS txt, CAST(CNT_CHILDREN AS DOUBLE) AS num FROM application_train WHERE CNT_CHILDREN IS NOT NULL
UNION ALL
SELECT 'CNT_CHILDREN' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(CNT_CHILDREN AS VARCHAR) AS txt, CAST(CNT_CHILDREN AS DOUBLE) AS num FROM application_test WHERE CNT_CHILDREN IS NOT NULL
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS DOUBLE) AS num FROM application_train WHERE CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END IS NOT NULL
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END AS DOUBLE) AS num FROM application_test WHERE CASE WHEN isnan(AMT_INCOME_TOTAL) THEN NULL ELSE AMT_INCOME_TOTAL END IS NOT NULL
UNION ALL
SELECT 'AMT_CREDIT' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS DOUBLE) AS num FROM application_train WHERE CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END IS NOT NULL
UNION ALL
SELECT 'AMT_CREDIT' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS DOUBLE) AS num FROM application_test WHERE CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END IS NOT NULL
UNION ALL
SELECT 'AMT_ANNUITY' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS DOUBLE) AS num FROM application_train WHERE CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END IS NOT NULL
UNION ALL
SELECT 'AMT_ANNUITY' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS DOUBLE) AS num FROM application_test WHERE CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END IS NOT NULL
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS DOUBLE) AS num FROM application_train WHERE CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END IS NOT NULL
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END AS DOUBLE) AS num FROM application_test WHERE CASE WHEN isnan(AMT_GOODS_PRICE) THEN NULL ELSE AMT_GOODS_PRICE END IS NOT NULL
UNION ALL
SELECT 'NAME_TYPE_SUITE' AS column_name, 'categorical' AS kind, 'baseline' AS side, CAST(NAME_TYPE_SUITE AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_train WHERE NAME_TYPE_SUITE IS NOT NULL
UNION ALL
SELECT 'NAME_TYPE_SUITE' AS column_name, 'categorical' AS kind, 'current' AS side, CAST(NAME_TYPE_SUITE AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_test WHERE NAME_TYPE_SUITE IS NOT NULL
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS column_name, 'categorical' AS kind, 'baseline' AS side, CAST(NAME_INCOME_TYPE AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_train WHERE NAME_INCOME_TYPE IS NOT NULL
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS column_name, 'categorical' AS kind, 'current' AS side, CAST(NAME_INCOME_TYPE AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_test WHERE NAME_INCOME_TYPE IS NOT NULL
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS column_name, 'categorical' AS kind, 'baseline' AS side, CAST(NAME_EDUCATION_TYPE AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_train WHERE NAME_EDUCATION_TYPE IS NOT NULL
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS column_name, 'categorical' AS kind, 'current' AS side, CAST(NAME_EDUCATION_TYPE AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_test WHERE NAME_EDUCATION_TYPE IS NOT NULL
UNION ALL
SELECT 'NAME_FAMILY_STATUS' AS column_name, 'categorical' AS kind, 'baseline' AS side, CAST(NAME_FAMILY_STATUS AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_train WHERE NAME_FAMILY_STATUS IS NOT NULL
UNION ALL
SELECT 'NAME_FAMILY_STATUS' AS column_name, 'categorical' AS kind, 'current' AS side, CAST(NAME_FAMILY_STATUS AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_test WHERE NAME_FAMILY_STATUS IS NOT NULL
UNION ALL
SELECT 'NAME_HOUSING_TYPE' AS column_name, 'categorical' AS kind, 'baseline' AS side, CAST(NAME_HOUSING_TYPE AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_train WHERE NAME_HOUSING_TYPE IS NOT NULL
UNION ALL
SELECT 'NAME_HOUSING_TYPE' AS column_name, 'categorical' AS kind, 'current' AS side, CAST(NAME_HOUSING_TYPE AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_test WHERE NAME_HOUSING_TYPE IS NOT NULL
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS DOUBLE) AS num FROM application_train WHERE CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END IS NOT NULL
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END AS DOUBLE) AS num FROM application_test WHERE CASE WHEN isnan(REGION_POPULATION_RELATIVE) THEN NULL ELSE REGION_POPULATION_RELATIVE END IS NOT NULL
UNION ALL
SELECT 'DAYS_BIRTH' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(DAYS_BIRTH AS VARCHAR) AS txt, CAST(DAYS_BIRTH AS DOUBLE) AS num FROM application_train WHERE DAYS_BIRTH IS NOT NULL
UNION ALL
SELECT 'DAYS_BIRTH' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(DAYS_BIRTH AS VARCHAR) AS txt, CAST(DAYS_BIRTH AS DOUBLE) AS num FROM application_test WHERE DAYS_BIRTH IS NOT NULL
UNION ALL
SELECT 'DAYS_EMPLOYED' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(DAYS_EMPLOYED AS VARCHAR) AS txt, CAST(DAYS_EMPLOYED AS DOUBLE) AS num FROM application_train WHERE DAYS_EMPLOYED IS NOT NULL
UNION ALL
SELECT 'DAYS_EMPLOYED' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(DAYS_EMPLOYED AS VARCHAR) AS txt, CAST(DAYS_EMPLOYED AS DOUBLE) AS num FROM application_test WHERE DAYS_EMPLOYED IS NOT NULL
UNION ALL
SELECT 'DAYS_REGISTRATION' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DOUBLE) AS num FROM application_train WHERE CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END IS NOT NULL
UNION ALL
SELECT 'DAYS_REGISTRATION' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END AS DOUBLE) AS num FROM application_test WHERE CASE WHEN isnan(DAYS_REGISTRATION) THEN NULL ELSE DAYS_REGISTRATION END IS NOT NULL
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(DAYS_ID_PUBLISH AS VARCHAR) AS txt, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS num FROM application_train WHERE DAYS_ID_PUBLISH IS NOT NULL
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(DAYS_ID_PUBLISH AS VARCHAR) AS txt, CAST(DAYS_ID_PUBLISH AS DOUBLE) AS num FROM application_test WHERE DAYS_ID_PUBLISH IS NOT NULL
UNION ALL
SELECT 'OWN_CAR_AGE' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS DOUBLE) AS num FROM application_train WHERE CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END IS NOT NULL
UNION ALL
SELECT 'OWN_CAR_AGE' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END AS DOUBLE) AS num FROM application_test WHERE CASE WHEN isnan(OWN_CAR_AGE) THEN NULL ELSE OWN_CAR_AGE END IS NOT NULL
UNION ALL
SELECT 'FLAG_MOBIL' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(FLAG_MOBIL AS VARCHAR) AS txt, CAST(FLAG_MOBIL AS DOUBLE) AS num FROM application_train WHERE FLAG_MOBIL IS NOT NULL
UNION ALL
SELECT 'FLAG_MOBIL' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(FLAG_MOBIL AS VARCHAR) AS txt, CAST(FLAG_MOBIL AS DOUBLE) AS num FROM application_test WHERE FLAG_MOBIL IS NOT NULL
UNION ALL
SELECT 'FLAG_EMP_PHONE' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(FLAG_EMP_PHONE AS VARCHAR) AS txt, CAST(FLAG_EMP_PHONE AS DOUBLE) AS num FROM application_train WHERE FLAG_EMP_PHONE IS NOT NULL
UNION ALL
SELECT 'FLAG_EMP_PHONE' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(FLAG_EMP_PHONE AS VARCHAR) AS txt, CAST(FLAG_EMP_PHONE AS DOUBLE) AS num FROM application_test WHERE FLAG_EMP_PHONE IS NOT NULL
UNION ALL
SELECT 'OCCUPATION_TYPE' AS column_name, 'categorical' AS kind, 'baseline' AS side, CAST(OCCUPATION_TYPE AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_train WHERE OCCUPATION_TYPE IS NOT NULL
UNION ALL
SELECT 'OCCUPATION_TYPE' AS column_name, 'categorical' AS kind, 'current' AS side, CAST(OCCUPATION_TYPE AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_test WHERE OCCUPATION_TYPE IS NOT NULL
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS DOUBLE) AS num FROM application_train WHERE CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END IS NOT NULL
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END AS DOUBLE) AS num FROM application_test WHERE CASE WHEN isnan(CNT_FAM_MEMBERS) THEN NULL ELSE CNT_FAM_MEMBERS END IS NOT NULL
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(REGION_RATING_CLIENT AS VARCHAR) AS txt, CAST(REGION_RATING_CLIENT AS DOUBLE) AS num FROM application_train WHERE REGION_RATING_CLIENT IS NOT NULL
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(REGION_RATING_CLIENT AS VARCHAR) AS txt, CAST(REGION_RATING_CLIENT AS DOUBLE) AS num FROM application_test WHERE REGION_RATING_CLIENT IS NOT NULL
UNION ALL
SELECT 'WEEKDAY_APPR_PROCESS_START' AS column_name, 'categorical' AS kind, 'baseline' AS side, CAST(WEEKDAY_APPR_PROCESS_START AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_train WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL
UNION ALL
SELECT 'WEEKDAY_APPR_PROCESS_START' AS column_name, 'categorical' AS kind, 'current' AS side, CAST(WEEKDAY_APPR_PROCESS_START AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_test WHERE WEEKDAY_APPR_PROCESS_START IS NOT NULL
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(HOUR_APPR_PROCESS_START AS VARCHAR) AS txt, CAST(HOUR_APPR_PROCESS_START AS DOUBLE) AS num FROM application_train WHERE HOUR_APPR_PROCESS_START IS NOT NULL
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(HOUR_APPR_PROCESS_START AS VARCHAR) AS txt, CAST(HOUR_APPR_PROCESS_START AS DOUBLE) AS num FROM application_test WHERE HOUR_APPR_PROCESS_START IS NOT NULL
UNION ALL
SELECT 'ORGANIZATION_TYPE' AS column_name, 'categorical' AS kind, 'baseline' AS side, CAST(ORGANIZATION_TYPE AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_train WHERE ORGANIZATION_TYPE IS NOT NULL
UNION ALL
SELECT 'ORGANIZATION_TYPE' AS column_name, 'categorical' AS kind, 'current' AS side, CAST(ORGANIZATION_TYPE AS VARCHAR) AS txt, CAST(NULL AS DOUBLE) AS num FROM application_test WHERE ORGANIZATION_TYPE IS NOT NULL
UNION ALL
SELECT 'EXT_SOURCE_1' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS DOUBLE) AS num FROM application_train WHERE CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END IS NOT NULL
UNION ALL
SELECT 'EXT_SOURCE_1' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END AS DOUBLE) AS num FROM application_test WHERE CASE WHEN isnan(EXT_SOURCE_1) THEN NULL ELSE EXT_SOURCE_1 END IS NOT NULL
UNION ALL
SELECT 'EXT_SOURCE_2' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS DOUBLE) AS num FROM application_train WHERE CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END IS NOT NULL
UNION ALL
SELECT 'EXT_SOURCE_2' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END AS DOUBLE) AS num FROM application_test WHERE CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END IS NOT NULL
UNION ALL
SELECT 'EXT_SOURCE_3' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS DOUBLE) AS num FROM application_train WHERE CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END IS NOT NULL
UNION ALL
SELECT 'EXT_SOURCE_3' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS DOUBLE) AS num FROM application_test WHERE CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END IS NOT NULL
UNION ALL
SELECT 'APARTMENTS_AVG' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS DOUBLE) AS num FROM application_train WHERE CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END IS NOT NULL
UNION ALL
SELECT 'APARTMENTS_AVG' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END AS DOUBLE) AS num FROM application_test WHERE CASE WHEN isnan(APARTMENTS_AVG) THEN NULL ELSE APARTMENTS_AVG END IS NOT NULL
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DOUBLE) AS num FROM application_train WHERE CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END IS NOT NULL
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END AS DOUBLE) AS num FROM application_test WHERE CASE WHEN isnan(DAYS_LAST_PHONE_CHANGE) THEN NULL ELSE DAYS_LAST_PHONE_CHANGE END IS NOT NULL
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(FLAG_DOCUMENT_2 AS VARCHAR) AS txt, CAST(FLAG_DOCUMENT_2 AS DOUBLE) AS num FROM application_train WHERE FLAG_DOCUMENT_2 IS NOT NULL
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(FLAG_DOCUMENT_2 AS VARCHAR) AS txt, CAST(FLAG_DOCUMENT_2 AS DOUBLE) AS num FROM application_test WHERE FLAG_DOCUMENT_2 IS NOT NULL
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, 'numeric' AS kind, 'baseline' AS side, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS DOUBLE) AS num FROM application_train WHERE CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END IS NOT NULL
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, 'numeric' AS kind, 'current' AS side, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS VARCHAR) AS txt, CAST(CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END AS DOUBLE) AS num FROM application_test WHERE CASE WHEN isnan(AMT_REQ_CREDIT_BUREAU_YEAR) THEN NULL ELSE AMT_REQ_CREDIT_BUREAU_YEAR END IS NOT NULL
),
columns AS (SELECT 'NAME_CONTRACT_TYPE' AS column_name, 'categorical' AS kind UNION ALL SELECT 'CODE_GENDER' AS column_name, 'categorical' AS kind UNION ALL SELECT 'FLAG_OWN_CAR' AS column_name, 'categorical' AS kind UNION ALL SELECT 'FLAG_OWN_REALTY' AS column_name, 'categorical' AS kind UNION ALL SELECT 'CNT_CHILDREN' AS column_name, 'numeric' AS kind UNION ALL SELECT 'AMT_INCOME_TOTAL' AS column_name, 'numeric' AS kind UNION ALL SELECT 'AMT_CREDIT' AS column_name, 'numeric' AS kind UNION ALL SELECT 'AMT_ANNUITY' AS column_name, 'numeric' AS kind UNION ALL SELECT 'AMT_GOODS_PRICE' AS column_name, 'numeric' AS kind UNION ALL SELECT 'NAME_TYPE_SUITE' AS column_name, 'categorical' AS kind UNION ALL SELECT 'NAME_INCOME_TYPE' AS column_name, 'categorical' AS kind UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS column_name, 'categorical' AS kind UNION ALL SELECT 'NAME_FAMILY_STATUS' AS column_name, 'categorical' AS kind UNION ALL SELECT 'NAME_HOUSING_TYPE' AS column_name, 'categorical' AS kind UNION ALL SELECT 'REGION_POPULATION_RELATIVE' AS column_name, 'numeric' AS kind UNION ALL SELECT 'DAYS_BIRTH' AS column_name, 'numeric' AS kind UNION ALL SELECT 'DAYS_EMPLOYED' AS column_name, 'numeric' AS kind UNION ALL SELECT 'DAYS_REGISTRATION' AS column_name, 'numeric' AS kind UNION ALL SELECT 'DAYS_ID_PUBLISH' AS column_name, 'numeric' AS kind UNION ALL SELECT 'OWN_CAR_AGE' AS column_name, 'numeric' AS kind UNION ALL SELECT 'FLAG_MOBIL' AS column_name, 'numeric' AS kind UNION ALL SELECT 'FLAG_EMP_PHONE' AS column_name, 'numeric' AS kind UNION ALL SELECT 'OCCUPATION_TYPE' AS column_name, 'categorical' AS kind UNION ALL SELECT 'CNT_FAM_MEMBERS' AS column_name, 'numeric' AS kind UNION ALL SELECT 'REGION_RATING_CLIENT' AS column_name, 'numeric' AS kind UNION ALL SELECT 'WEEKDAY_APPR_PROCESS_START' AS column_name, 'categorical' AS kind UNION ALL SELECT 'HOUR_APPR_PROCESS_START' AS column_name, 'numeric' AS kind UNION ALL SELECT 'ORGANIZATION_TYPE' AS column_name, 'categorical' AS kind UNION ALL SELECT 'EXT_SOURCE_1' AS column_name, 'numeric' AS kind UNION ALL SELECT 'EXT_SOURCE_2' AS column_name, 'numeric' AS kind UNION ALL SELECT 'EXT_SOURCE_3' AS column_name, 'numeric' AS kind UNION ALL SELECT 'APARTMENTS_AVG' AS column_name, 'numeric' AS kind UNION ALL SELECT 'DAYS_LAST_PHONE_CHANGE' AS column_name, 'numeric' AS kind UNION ALL SELECT 'FLAG_DOCUMENT_2' AS column_name, 'numeric' AS kind UNION ALL SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, 'numeric' AS kind),
route AS (SELECT c.column_name, c.kind = 'numeric' AND COALESCE((SELECT COUNT(DISTINCT txt) FROM long l WHERE l.column_name = c.column_name AND l.side = 'baseline'), 0) > 5 AS is_numeric FROM columns c)
, per_value AS (
    SELECT l.column_name, l.txt, COUNT(*) FILTER (WHERE side = 'baseline') AS nb, COUNT(*) FILTER (WHERE side = 'current') AS nc
    FROM long l JOIN route r ON l.column_name = r.column_name WHERE NOT r.is_numeric GROUP BY l.column_name, l.txt
), sides AS (
    SELECT column_name, SUM(nb) AS baseline_rows, SUM(nc) AS current_rows FROM per_value GROUP BY column_name
), js AS (
    SELECT p.column_name,
           SUM(CASE WHEN p.nb > 0 THEN (p.nb / s.baseline_rows) * ln((p.nb / s.baseline_rows) / ((p.nb / s.baseline_rows + p.nc / s.current_rows) / 2)) ELSE 0 END
             + CASE WHEN p.nc > 0 THEN (p.nc / s.current_rows) * ln((p.nc / s.current_rows) / ((p.nb / s.baseline_rows + p.nc / s.current_rows) / 2)) ELSE 0 END) AS js2
    FROM per_value p JOIN sides s ON p.column_name = s.column_name
    WHERE s.baseline_rows > 0 AND s.current_rows > 0
    GROUP BY p.column_name
)
SELECT r.column_name, CAST(COALESCE(s.baseline_rows, 0) AS BIGINT) AS baseline_rows, CAST(COALESCE(s.current_rows, 0) AS BIGINT) AS current_rows,
       CASE WHEN s.baseline_rows > 0 AND s.current_rows > 0 THEN sqrt(greatest(js.js2 / 2, 0)) END AS distance,
       COALESCE(CASE WHEN s.baseline_rows > 0 AND s.current_rows > 0 THEN sqrt(greatest(js.js2 / 2, 0)) END >= 0.1, false) AS drifted
FROM route r LEFT JOIN sides s ON r.column_name = s.column_name LEFT JOIN js ON r.column_name = js.column_name
WHERE NOT r.is_numeric
