SELECT * EXCLUDE (CENTS) FROM tp WHERE CUST_SSN = 150000000 AND TIMEID BETWEEN '20200101' AND '20200331'
ORDER BY TIMEID DESC, TRANSACTION_ID NULLS FIRST
