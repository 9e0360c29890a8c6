, states AS (SELECT DISTINCT BRANCH_STATE FROM cb WHERE BRANCH_STATE IS NOT NULL)
SELECT s.BRANCH_STATE AS STATE,
       (SELECT count(TRANSACTION_ID) FROM ct WHERE BRANCH_CODE IN
           (SELECT BRANCH_CODE FROM cb WHERE BRANCH_STATE = s.BRANCH_STATE)) AS TOTAL_TRANSACTION,
       (SELECT sum(CENTS) / 100.0 FROM ct WHERE BRANCH_CODE IN
           (SELECT BRANCH_CODE FROM cb WHERE BRANCH_STATE = s.BRANCH_STATE)) AS TOTAL_TRANSACTION_VALUE
FROM states s ORDER BY TOTAL_TRANSACTION_VALUE DESC NULLS LAST, STATE
