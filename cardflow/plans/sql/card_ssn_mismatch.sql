SELECT t.TRANSACTION_ID, t.CUST_CC_NO, t.CUST_SSN,
       (SELECT min(SSN) FROM cc WHERE cc.CREDIT_CARD_NO = t.CUST_CC_NO) AS CARD_HOLDER_SSN
FROM ct t
WHERE t.CUST_CC_NO IS NOT NULL AND t.CUST_SSN IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cc WHERE cc.SSN = t.CUST_SSN AND cc.CREDIT_CARD_NO = t.CUST_CC_NO)
