, versions AS (
  SELECT *, row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY RECEIVED_AT, TRANSACTION_VALUE NULLS FIRST, TIMEID NULLS FIRST,
      CUST_CC_NO NULLS FIRST, CUST_SSN NULLS FIRST, BRANCH_CODE NULLS FIRST, TRANSACTION_TYPE NULLS FIRST) AS V
  FROM tp WHERE TRANSACTION_ID IS NOT NULL
), bills AS (
  SELECT *, timezone('UTC', CAST(make_date(YEAR, MONTH, 1) + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP)) AS ISSUED
  FROM versions WHERE CUST_CC_NO IS NOT NULL AND YEAR IS NOT NULL AND MONTH BETWEEN 1 AND 12
), marked AS (
  SELECT b.*, b.RECEIVED_AT < ISSUED AND NOT EXISTS (
           SELECT 1 FROM versions l WHERE l.TRANSACTION_ID = b.TRANSACTION_ID AND l.V > b.V AND l.RECEIVED_AT < b.ISSUED) AS BILLED,
         NOT EXISTS (SELECT 1 FROM versions l WHERE l.TRANSACTION_ID = b.TRANSACTION_ID AND l.V > b.V) AS CORRECT
  FROM bills b
), totals AS (
  SELECT CUST_CC_NO, YEAR, MONTH, count(*) FILTER (BILLED) AS B, count(*) FILTER (CORRECT) AS C,
         coalesce(sum(CENTS) FILTER (BILLED), 0) AS BC, coalesce(sum(CENTS) FILTER (CORRECT), 0) AS CC
  FROM marked GROUP BY CUST_CC_NO, YEAR, MONTH
)
SELECT CUST_CC_NO, YEAR, MONTH, B AS BILLED_LINES, C AS CORRECT_LINES, BC / 100.0 AS BILLED_AMOUNT, CC / 100.0 AS CORRECT_AMOUNT,
       (CC - BC) / 100.0 AS DIFFERENCE
FROM totals WHERE B <> C OR BC <> CC
