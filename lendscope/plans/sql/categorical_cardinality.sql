SELECT CAST(rank AS INTEGER) AS rank, column_name, distinct_count FROM (
  SELECT column_name, distinct_count, ROW_NUMBER() OVER (ORDER BY distinct_count DESC, position ASC) AS rank FROM (
SELECT 'NAME_CONTRACT_TYPE' AS column_name, 2 AS position, COUNT(DISTINCT NAME_CONTRACT_TYPE) AS distinct_count FROM application_train
  UNION ALL
SELECT 'CODE_GENDER' AS column_name, 3 AS position, COUNT(DISTINCT CODE_GENDER) AS distinct_count FROM application_train
  UNION ALL
SELECT 'FLAG_OWN_CAR' AS column_name, 4 AS position, COUNT(DISTINCT FLAG_OWN_CAR) AS distinct_count FROM application_train
  UNION ALL
SELECT 'FLAG_OWN_REALTY' AS column_name, 5 AS position, COUNT(DISTINCT FLAG_OWN_REALTY) AS distinct_count FROM application_train
  UNION ALL
SELECT 'NAME_TYPE_SUITE' AS column_name, 11 AS position, COUNT(DISTINCT NAME_TYPE_SUITE) AS distinct_count FROM application_train
  UNION ALL
SELECT 'NAME_INCOME_TYPE' AS column_name, 12 AS position, COUNT(DISTINCT NAME_INCOME_TYPE) AS distinct_count FROM application_train
  UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS column_name, 13 AS position, COUNT(DISTINCT NAME_EDUCATION_TYPE) AS distinct_count FROM application_train
  UNION ALL
SELECT 'NAME_FAMILY_STATUS' AS column_name, 14 AS position, COUNT(DISTINCT NAME_FAMILY_STATUS) AS distinct_count FROM application_train
  UNION ALL
SELECT 'NAME_HOUSING_TYPE' AS column_name, 15 AS position, COUNT(DISTINCT NAME_HOUSING_TYPE) AS distinct_count FROM application_train
  UNION ALL
SELECT 'OCCUPATION_TYPE' AS column_name, 24 AS position, COUNT(DISTINCT OCCUPATION_TYPE) AS distinct_count FROM application_train
  UNION ALL
SELECT 'WEEKDAY_APPR_PROCESS_START' AS column_name, 27 AS position, COUNT(DISTINCT WEEKDAY_APPR_PROCESS_START) AS distinct_count FROM application_train
  UNION ALL
SELECT 'ORGANIZATION_TYPE' AS column_name, 29 AS position, COUNT(DISTINCT ORGANIZATION_TYPE) AS distinct_count FROM application_train
)) WHERE rank <= 15
