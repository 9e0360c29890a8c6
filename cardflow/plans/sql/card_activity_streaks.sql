, d AS (SELECT CUST_CC_NO, TRY_CAST(YEAR || '-' || MONTH || '-' || DAY AS DATE) AS DATE FROM tp),
days AS (SELECT CUST_CC_NO, DATE, count(*) AS N FROM d WHERE CUST_CC_NO IS NOT NULL AND DATE IS NOT NULL
         GROUP BY CUST_CC_NO, DATE),
g AS (SELECT *, DATE - CAST(row_number() OVER (PARTITION BY CUST_CC_NO ORDER BY DATE) AS INTEGER) AS grp FROM days)
SELECT CUST_CC_NO, min(DATE) AS START_DATE, max(DATE) AS END_DATE, CAST(count(*) AS INTEGER) AS DAYS,
       sum(N) AS TRANSACTIONS
FROM g GROUP BY CUST_CC_NO, grp
