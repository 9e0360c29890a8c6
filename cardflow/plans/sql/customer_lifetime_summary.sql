SELECT CUST_SSN, count(*) AS TRANSACTION_COUNT, sum(CENTS) / 100.0 AS TOTAL_VALUE, avg(CENTS) / 100.0 AS AVG_VALUE,
       min(TIMEID) AS FIRST_TIMEID, max(TIMEID) AS LAST_TIMEID, count(DISTINCT CUST_CC_NO) AS DISTINCT_CARDS
FROM ct WHERE CUST_SSN IS NOT NULL GROUP BY CUST_SSN
