, r AS (SELECT * FROM tp WHERE TIMEID IS NOT NULL)
SELECT 'month' AS LEVEL, YEAR, MONTH, count(*) AS TRANSACTION_COUNT, sum(CENTS) / 100.0 AS TOTAL_VALUE
FROM r GROUP BY YEAR, MONTH
UNION ALL SELECT 'year', YEAR, NULL, count(*), sum(CENTS) / 100.0 FROM r GROUP BY YEAR
UNION ALL SELECT 'all', NULL, NULL, count(*), sum(CENTS) / 100.0 FROM r
