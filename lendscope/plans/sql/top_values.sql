WITH counts AS (
SELECT 'NAME_CONTRACT_TYPE' AS column_name, CAST(NAME_CONTRACT_TYPE AS VARCHAR) AS value, COUNT(*) AS count FROM application_train GROUP BY NAME_CONTRACT_TYPE
UNION ALL
SELECT 'CODE_GENDER' AS column_name, CAST(CODE_GENDER AS VARCHAR) AS value, COUNT(*) AS count FROM application_train GROUP BY CODE_GENDER
UNION ALL
SELECT 'FLAG_OWN_CAR' AS column_name, CAST(FLAG_OWN_CAR AS VARCHAR) AS value, COUNT(*) AS count FROM application_train GROUP BY FLAG_OWN_CAR
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS column_name, CAST(FLAG_OWN_REALTY AS VARCHAR) AS value, COUNT(*) AS count FROM application_train GROUP BY FLAG_OWN_REALTY
UNION ALL
SELECT 'NAME_TYPE_SUITE' AS column_name, CAST(NAME_TYPE_SUITE AS VARCHAR) AS value, COUNT(*) AS count FROM application_train GROUP BY NAME_TYPE_SUITE
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS column_name, CAST(NAME_INCOME_TYPE AS VARCHAR) AS value, COUNT(*) AS count FROM application_train GROUP BY NAME_INCOME_TYPE
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS column_name, CAST(NAME_EDUCATION_TYPE AS VARCHAR) AS value, COUNT(*) AS count FROM application_train GROUP BY NAME_EDUCATION_TYPE
UNION ALL
SELECT 'NAME_FAMILY_STATUS' AS column_name, CAST(NAME_FAMILY_STATUS AS VARCHAR) AS value, COUNT(*) AS count FROM application_train GROUP BY NAME_FAMILY_STATUS
UNION ALL
SELECT 'NAME_HOUSING_TYPE' AS column_name, CAST(NAME_HOUSING_TYPE AS VARCHAR) AS value, COUNT(*) AS count FROM application_train GROUP BY NAME_HOUSING_TYPE
UNION ALL
SELECT 'OCCUPATION_TYPE' AS column_name, CAST(OCCUPATION_TYPE AS VARCHAR) AS value, COUNT(*) AS count FROM application_train GROUP BY OCCUPATION_TYPE
UNION ALL
SELECT 'WEEKDAY_APPR_PROCESS_START' AS column_name, CAST(WEEKDAY_APPR_PROCESS_START AS VARCHAR) AS value, COUNT(*) AS count FROM application_train GROUP BY WEEKDAY_APPR_PROCESS_START
UNION ALL
SELECT 'ORGANIZATION_TYPE' AS column_name, CAST(ORGANIZATION_TYPE AS VARCHAR) AS value, COUNT(*) AS count FROM application_train GROUP BY ORGANIZATION_TYPE
),
eligible AS (SELECT column_name FROM counts GROUP BY column_name HAVING COUNT(value) BETWEEN 1 AND 100),
ranked AS (SELECT c.column_name, c.value, c.count, ROW_NUMBER() OVER (PARTITION BY c.column_name ORDER BY c.count DESC, c.value ASC NULLS LAST) AS rank
           FROM counts c JOIN eligible e ON c.column_name = e.column_name)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, count FROM ranked WHERE rank <= 10
