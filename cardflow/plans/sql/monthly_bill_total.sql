, lines AS (SELECT sum(CENTS) / 100.0 AS TOTAL_AMOUNT FROM tp
            WHERE CUST_CC_NO = '9300000000000001' AND YEAR = 2020 AND MONTH = 3),
holder AS (SELECT FIRST_NAME, MIDDLE_NAME, LAST_NAME FROM cur WHERE CREDIT_CARD_NO = '9300000000000001'
           ORDER BY SSN LIMIT 1)
SELECT '9300000000000001' AS CUST_CC_NO, 2020 AS YEAR, 3 AS MONTH, h.FIRST_NAME, h.MIDDLE_NAME, h.LAST_NAME,
       l.TOTAL_AMOUNT
FROM lines l LEFT JOIN holder h ON TRUE
