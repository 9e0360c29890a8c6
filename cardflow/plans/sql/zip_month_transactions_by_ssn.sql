SELECT t.CUST_CC_NO, t.TIMEID, t.CUST_SSN, t.BRANCH_CODE, t.TRANSACTION_TYPE, t.TRANSACTION_VALUE, t.TRANSACTION_ID,
       t.RECEIVED_AT, t.YEAR, t.MONTH, t.DAY, c.*
FROM tp t JOIN cur c ON c.SSN = t.CUST_SSN
WHERE c.CUST_ZIP = '82567' AND t.YEAR = 2020 AND t.MONTH = 3
ORDER BY t.TIMEID DESC, t.TRANSACTION_ID NULLS FIRST
