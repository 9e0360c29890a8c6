SELECT BRANCH_CODE, TRANSACTION_TYPE, N AS TRANSACTION_COUNT, C / 100.0 AS TOTAL_VALUE,
       100.0 * C / nullif(sum(C) OVER (PARTITION BY BRANCH_CODE), 0) AS SHARE_PCT
FROM (SELECT BRANCH_CODE, lower(trim(TRANSACTION_TYPE)) AS TRANSACTION_TYPE, count(*) AS N, sum(CENTS) AS C
      FROM ct WHERE BRANCH_CODE IS NOT NULL GROUP BY ALL)
