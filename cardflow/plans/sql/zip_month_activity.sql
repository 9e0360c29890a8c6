SELECT c.CUST_ZIP, t.YEAR, t.MONTH, count(*) AS PAIRS, count(DISTINCT c.SSN) AS CUSTOMERS,
       sum(t.CENTS) / 100.0 AS TOTAL_VALUE
FROM tp t JOIN cur c ON c.CREDIT_CARD_NO = t.CUST_CC_NO
WHERE c.CUST_ZIP IS NOT NULL AND t.YEAR IS NOT NULL AND t.MONTH IS NOT NULL
GROUP BY c.CUST_ZIP, t.YEAR, t.MONTH
