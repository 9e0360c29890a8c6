SELECT TIMEID[1:6] AS MONTH, sum(CENTS) / 100.0 AS TOT_TRANSACTION_VALUE FROM ct WHERE TIMEID IS NOT NULL
GROUP BY 1 ORDER BY TOT_TRANSACTION_VALUE DESC NULLS LAST, MONTH LIMIT 3
