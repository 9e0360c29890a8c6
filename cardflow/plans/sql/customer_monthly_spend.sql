SELECT CUST_SSN, YEAR, MONTH, count(*) AS TRANSACTION_COUNT, sum(CENTS) / 100.0 AS TOTAL_VALUE
FROM tp WHERE CUST_SSN IS NOT NULL AND YEAR IS NOT NULL AND MONTH IS NOT NULL GROUP BY CUST_SSN, YEAR, MONTH
