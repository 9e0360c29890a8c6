, now AS (
  SELECT * FROM ct WHERE TRANSACTION_ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY RECEIVED_AT DESC, TRANSACTION_VALUE DESC NULLS LAST,
      TIMEID DESC NULLS LAST, CUST_CC_NO DESC NULLS LAST, CUST_SSN DESC NULLS LAST, BRANCH_CODE DESC NULLS LAST,
      TRANSACTION_TYPE DESC NULLS LAST) = 1
), keyed AS (
  SELECT 'month' AS REPORT, TIMEID[1:6] AS GROUP_KEY, CENTS FROM now
  UNION ALL SELECT 'type', TRANSACTION_TYPE, CENTS FROM now
  UNION ALL SELECT 'branch', CAST(BRANCH_CODE AS VARCHAR), CENTS FROM now
  UNION ALL SELECT 'customer', CAST(CUST_SSN AS VARCHAR), CENTS FROM now
)
SELECT REPORT, GROUP_KEY, count(*) AS TRANSACTION_COUNT, sum(CENTS) / 100.0 AS TOTAL_VALUE
FROM keyed WHERE GROUP_KEY IS NOT NULL GROUP BY REPORT, GROUP_KEY
