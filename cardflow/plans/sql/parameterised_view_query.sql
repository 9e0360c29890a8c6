SELECT t.TIMEID, t.TRANSACTION_ID, t.TRANSACTION_TYPE, t.TRANSACTION_VALUE, b.BRANCH_NAME, b.BRANCH_STATE
FROM ct t LEFT JOIN curb b ON b.BRANCH_CODE = t.BRANCH_CODE
WHERE t.CUST_CC_NO = '9300000000000001' AND t.TIMEID BETWEEN '20200101' AND '20200331'
ORDER BY t.TIMEID DESC, t.TRANSACTION_ID NULLS FIRST
