, r AS (SELECT CUST_SSN, TRANSACTION_ID, TIMEID, TRANSACTION_VALUE,
               row_number() OVER (PARTITION BY CUST_SSN ORDER BY TRANSACTION_VALUE DESC, TRANSACTION_ID NULLS LAST,
                                  RECEIVED_AT, TIMEID NULLS LAST) AS rk
        FROM ct WHERE CUST_SSN IS NOT NULL AND TRANSACTION_VALUE IS NOT NULL)
SELECT CUST_SSN, CAST(rk AS INTEGER) AS RANK, TRANSACTION_ID, TIMEID, TRANSACTION_VALUE FROM r WHERE rk <= 3
