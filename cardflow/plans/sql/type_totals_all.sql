SELECT TRANSACTION_TYPE, count(*) AS TRANSACTION_COUNT, sum(CENTS) / 100.0 AS TOTAL_TRANSACTION_VALUE
FROM ct WHERE TRANSACTION_TYPE IS NOT NULL GROUP BY TRANSACTION_TYPE
ORDER BY TRANSACTION_COUNT DESC, TRANSACTION_TYPE
