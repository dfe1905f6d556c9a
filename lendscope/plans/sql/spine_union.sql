SELECT SK_ID_CURR,
       bool_or(src = 'train') AS in_train,
       bool_or(src = 'test') AS in_test
FROM (
    SELECT SK_ID_CURR, 'train' AS src FROM application_train
    UNION ALL
    SELECT SK_ID_CURR, 'test' AS src FROM application_test
) GROUP BY SK_ID_CURR
