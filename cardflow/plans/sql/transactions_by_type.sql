SELECT TRANSACTION_TYPE, count(*) AS TRANSACTION_COUNT FROM ct GROUP BY TRANSACTION_TYPE
ORDER BY TRANSACTION_COUNT DESC, TRANSACTION_TYPE ASC NULLS LAST
