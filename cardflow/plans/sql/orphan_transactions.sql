, f AS (SELECT TRANSACTION_ID, CUST_CC_NO, CUST_SSN, BRANCH_CODE,
               CUST_SSN IS NOT NULL AND CUST_SSN NOT IN (SELECT SSN FROM cc WHERE SSN IS NOT NULL) AS UNKNOWN_SSN,
               CUST_CC_NO IS NOT NULL AND CUST_CC_NO NOT IN
                   (SELECT CREDIT_CARD_NO FROM cc WHERE CREDIT_CARD_NO IS NOT NULL) AS UNKNOWN_CARD,
               BRANCH_CODE IS NOT NULL AND BRANCH_CODE NOT IN
                   (SELECT BRANCH_CODE FROM cb WHERE BRANCH_CODE IS NOT NULL) AS UNKNOWN_BRANCH
        FROM ct)
SELECT * FROM f WHERE UNKNOWN_SSN OR UNKNOWN_CARD OR UNKNOWN_BRANCH
