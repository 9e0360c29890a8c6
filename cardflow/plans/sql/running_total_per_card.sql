SELECT CUST_CC_NO, TIMEID, TRANSACTION_ID, RECEIVED_AT, TRANSACTION_VALUE,
       sum(CENTS) OVER (PARTITION BY CUST_CC_NO ORDER BY TIMEID, TRANSACTION_ID NULLS FIRST, RECEIVED_AT,
                        TRANSACTION_VALUE NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 100.0
         AS RUNNING_TOTAL
FROM ct WHERE CUST_CC_NO IS NOT NULL AND TIMEID IS NOT NULL
