SELECT TRANSACTION_TYPE, count(*) AS TRANSACTION_COUNT FROM ct WHERE TRANSACTION_TYPE IS NOT NULL
GROUP BY TRANSACTION_TYPE ORDER BY TRANSACTION_COUNT DESC, TRANSACTION_TYPE LIMIT 1
