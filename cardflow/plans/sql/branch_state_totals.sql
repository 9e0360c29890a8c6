SELECT 'TX' AS STATE, count(TRANSACTION_ID) AS TOTAL_TRANSACTION, sum(CENTS) / 100.0 AS TOTAL_TRANSACTION_VALUE
FROM ct WHERE BRANCH_CODE IN (SELECT BRANCH_CODE FROM cb WHERE BRANCH_STATE = 'TX')
