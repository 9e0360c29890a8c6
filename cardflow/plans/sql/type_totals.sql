SELECT 'Gas' AS TRANSACTION_TYPE, count(*) AS TRANSACTION_COUNT, sum(CENTS) / 100.0 AS TOTAL_TRANSACTION_VALUE
FROM ct WHERE TRANSACTION_TYPE = 'Gas'
