, d AS (SELECT CUST_CC_NO, TRY_CAST(YEAR || '-' || MONTH || '-' || DAY AS DATE) AS DATE, CENTS FROM tp),
days AS (SELECT CUST_CC_NO, DATE, count(*) AS DAY_COUNT, sum(CENTS) AS C FROM d
         WHERE CUST_CC_NO IS NOT NULL AND DATE IS NOT NULL GROUP BY CUST_CC_NO, DATE)
SELECT CUST_CC_NO, DATE, DAY_COUNT, C / 100.0 AS DAY_TOTAL,
       sum(DAY_COUNT) OVER w AS ROLLING_7D_COUNT, sum(C) OVER w / 100.0 AS ROLLING_7D_TOTAL
FROM days
WINDOW w AS (PARTITION BY CUST_CC_NO ORDER BY DATE RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
