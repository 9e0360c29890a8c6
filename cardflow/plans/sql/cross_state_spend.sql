SELECT c.CUST_STATE AS CUSTOMER_STATE, b.BRANCH_STATE,
       COALESCE(c.CUST_STATE = b.BRANCH_STATE, FALSE) AS IN_STATE,
       count(*) AS TRANSACTION_COUNT, sum(t.CENTS) / 100.0 AS TOTAL_VALUE
FROM ct t JOIN cur c ON c.SSN = t.CUST_SSN JOIN curb b ON b.BRANCH_CODE = t.BRANCH_CODE
GROUP BY c.CUST_STATE, b.BRANCH_STATE
