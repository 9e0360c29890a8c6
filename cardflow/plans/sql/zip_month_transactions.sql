SELECT c.FIRST_NAME, c.LAST_NAME, c.CREDIT_CARD_NO, c.FULL_STREET_ADDRESS, c.CUST_ZIP,
       t.CUST_CC_NO, t.TRANSACTION_TYPE, t.TRANSACTION_VALUE, t.TIMEID, t.TRANSACTION_ID
FROM tp t JOIN cur c ON c.CREDIT_CARD_NO = t.CUST_CC_NO
WHERE c.CUST_ZIP = '82567' AND t.YEAR = 2020 AND t.MONTH = 3
ORDER BY t.TIMEID DESC, t.TRANSACTION_ID NULLS FIRST
