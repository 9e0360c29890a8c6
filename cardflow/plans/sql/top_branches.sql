SELECT BRANCH_CODE, count(*) AS TRANSACTION_COUNT, sum(CENTS) / 100.0 AS TOTAL_VALUE FROM ct
WHERE BRANCH_CODE IS NOT NULL GROUP BY BRANCH_CODE ORDER BY TOTAL_VALUE DESC NULLS LAST, BRANCH_CODE LIMIT 10
