, per AS (SELECT b.BRANCH_CODE, b.BRANCH_STATE, count(t.BRANCH_CODE) AS TRANSACTION_COUNT,
                 sum(t.CENTS) / 100.0 AS TOTAL_VALUE
          FROM curb b LEFT JOIN ct t ON t.BRANCH_CODE = b.BRANCH_CODE GROUP BY b.BRANCH_CODE, b.BRANCH_STATE)
SELECT BRANCH_CODE, BRANCH_STATE, TRANSACTION_COUNT, TOTAL_VALUE,
       CAST(row_number() OVER (PARTITION BY BRANCH_STATE ORDER BY TOTAL_VALUE DESC NULLS LAST, BRANCH_CODE) AS INTEGER)
         AS STATE_RANK
FROM per
