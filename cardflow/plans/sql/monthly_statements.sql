, bills AS (SELECT CUST_CC_NO, YEAR, MONTH, count(*) AS LINES, sum(CENTS) / 100.0 AS TOTAL_AMOUNT FROM tp
            WHERE CUST_CC_NO IS NOT NULL AND YEAR IS NOT NULL AND MONTH IS NOT NULL GROUP BY CUST_CC_NO, YEAR, MONTH),
holders AS (SELECT CREDIT_CARD_NO, SSN, FIRST_NAME, MIDDLE_NAME, LAST_NAME FROM (
              SELECT *, row_number() OVER (PARTITION BY CREDIT_CARD_NO ORDER BY SSN) AS rn FROM cur
              WHERE CREDIT_CARD_NO IS NOT NULL) WHERE rn = 1)
SELECT b.CUST_CC_NO, b.YEAR, b.MONTH, b.LINES, b.TOTAL_AMOUNT, h.SSN AS HOLDER_SSN, h.FIRST_NAME, h.MIDDLE_NAME,
       h.LAST_NAME
FROM bills b LEFT JOIN holders h ON h.CREDIT_CARD_NO = b.CUST_CC_NO
