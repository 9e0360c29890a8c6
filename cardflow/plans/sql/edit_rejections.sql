SELECT e.SSN, e.FIELD, e.NEW_VALUE, e.SEQ, e.CHANGED_AT,
  CASE WHEN e.F NOT IN ('FIRST_NAME', 'MIDDLE_NAME', 'LAST_NAME', 'CREDIT_CARD_NO', 'FULL_STREET_ADDRESS',
                        'CUST_CITY', 'CUST_STATE', 'CUST_COUNTRY', 'CUST_ZIP', 'CUST_PHONE') THEN 'bad_field'
       WHEN e.SSN NOT IN (SELECT SSN FROM cur) THEN 'unknown_ssn'
       ELSE 'superseded' END AS REASON
FROM e
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.SSN = e.SSN AND w.FIELD = e.FIELD AND w.SEQ = e.SEQ
                  AND w.CHANGED_AT = e.CHANGED_AT AND w.NEW_VALUE IS NOT DISTINCT FROM e.NEW_VALUE)
