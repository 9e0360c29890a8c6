SELECT TRANSACTION_TYPE, count(*) AS TRANSACTION_COUNT, sum(CENTS) / 100.0 AS TOTAL_VALUE FROM ct GROUP BY TRANSACTION_TYPE
