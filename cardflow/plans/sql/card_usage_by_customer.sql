SELECT t.CUST_SSN, t.CUST_CC_NO, count(*) AS TRANSACTION_COUNT, min(t.TIMEID) AS FIRST_TIMEID,
       max(t.TIMEID) AS LAST_TIMEID,
       COALESCE(bool_or(c.CREDIT_CARD_NO = t.CUST_CC_NO), FALSE) AS IS_CURRENT_CARD
FROM ct t LEFT JOIN cur c ON c.SSN = t.CUST_SSN
WHERE t.CUST_SSN IS NOT NULL AND t.CUST_CC_NO IS NOT NULL GROUP BY t.CUST_SSN, t.CUST_CC_NO
