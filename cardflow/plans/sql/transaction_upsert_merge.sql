SELECT CUST_CC_NO, TIMEID, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE, TRANSACTION_ID, RECEIVED_AT
FROM (SELECT *, row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY RECEIVED_AT DESC,
                                    TRANSACTION_VALUE DESC NULLS LAST, TIMEID DESC NULLS LAST,
                                    CUST_CC_NO DESC NULLS LAST, CUST_SSN DESC NULLS LAST, BRANCH_CODE DESC NULLS LAST,
                                    TRANSACTION_TYPE DESC NULLS LAST) AS rn
      FROM ct WHERE TRANSACTION_ID IS NOT NULL)
WHERE rn = 1
