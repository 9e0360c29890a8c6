SELECT CUST_SSN, sum(CENTS) / 100.0 AS TOTAL FROM ct WHERE CUST_SSN IS NOT NULL GROUP BY CUST_SSN
ORDER BY TOTAL DESC NULLS LAST, CUST_SSN LIMIT 10
