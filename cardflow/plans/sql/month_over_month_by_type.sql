, m AS (SELECT TRANSACTION_TYPE, YEAR, MONTH, sum(CENTS) / 100.0 AS TOTAL_VALUE FROM tp
        WHERE TRANSACTION_TYPE IS NOT NULL AND TIMEID IS NOT NULL GROUP BY TRANSACTION_TYPE, YEAR, MONTH)
SELECT a.TRANSACTION_TYPE, a.YEAR, a.MONTH, a.TOTAL_VALUE, p.TOTAL_VALUE AS PREV_TOTAL_VALUE,
       CASE WHEN p.TOTAL_VALUE <> 0 THEN 100 * (a.TOTAL_VALUE - p.TOTAL_VALUE) / p.TOTAL_VALUE END AS CHANGE_PCT
FROM m a LEFT JOIN m p ON p.TRANSACTION_TYPE = a.TRANSACTION_TYPE
  AND p.YEAR * 12 + p.MONTH = a.YEAR * 12 + a.MONTH - 1
