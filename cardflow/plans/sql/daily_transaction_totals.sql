SELECT TIMEID, count(*) AS TRANSACTION_COUNT, sum(CENTS) / 100.0 AS TOTAL_VALUE,
       count(DISTINCT CUST_CC_NO) AS DISTINCT_CARDS
FROM ct WHERE TIMEID IS NOT NULL GROUP BY TIMEID
