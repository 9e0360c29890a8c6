SELECT c.SSN,
  CASE WHEN EXISTS (SELECT 1 FROM win WHERE win.SSN = c.SSN AND F = 'FIRST_NAME')
       THEN (SELECT NEW_VALUE FROM win WHERE win.SSN = c.SSN AND F = 'FIRST_NAME') ELSE c.FIRST_NAME END AS FIRST_NAME,
  CASE WHEN EXISTS (SELECT 1 FROM win WHERE win.SSN = c.SSN AND F = 'MIDDLE_NAME')
       THEN (SELECT NEW_VALUE FROM win WHERE win.SSN = c.SSN AND F = 'MIDDLE_NAME') ELSE c.MIDDLE_NAME END AS MIDDLE_NAME,
  CASE WHEN EXISTS (SELECT 1 FROM win WHERE win.SSN = c.SSN AND F = 'LAST_NAME')
       THEN (SELECT NEW_VALUE FROM win WHERE win.SSN = c.SSN AND F = 'LAST_NAME') ELSE c.LAST_NAME END AS LAST_NAME,
  CASE WHEN EXISTS (SELECT 1 FROM win WHERE win.SSN = c.SSN AND F = 'CREDIT_CARD_NO')
       THEN (SELECT NEW_VALUE FROM win WHERE win.SSN = c.SSN AND F = 'CREDIT_CARD_NO') ELSE c.CREDIT_CARD_NO END
       AS CREDIT_CARD_NO,
  CASE WHEN EXISTS (SELECT 1 FROM win WHERE win.SSN = c.SSN AND F = 'FULL_STREET_ADDRESS')
       THEN (SELECT NEW_VALUE FROM win WHERE win.SSN = c.SSN AND F = 'FULL_STREET_ADDRESS')
       ELSE c.FULL_STREET_ADDRESS END AS FULL_STREET_ADDRESS,
  CASE WHEN EXISTS (SELECT 1 FROM win WHERE win.SSN = c.SSN AND F = 'CUST_CITY')
       THEN (SELECT NEW_VALUE FROM win WHERE win.SSN = c.SSN AND F = 'CUST_CITY') ELSE c.CUST_CITY END AS CUST_CITY,
  CASE WHEN EXISTS (SELECT 1 FROM win WHERE win.SSN = c.SSN AND F = 'CUST_STATE')
       THEN (SELECT NEW_VALUE FROM win WHERE win.SSN = c.SSN AND F = 'CUST_STATE') ELSE c.CUST_STATE END AS CUST_STATE,
  CASE WHEN EXISTS (SELECT 1 FROM win WHERE win.SSN = c.SSN AND F = 'CUST_COUNTRY')
       THEN (SELECT NEW_VALUE FROM win WHERE win.SSN = c.SSN AND F = 'CUST_COUNTRY') ELSE c.CUST_COUNTRY END
       AS CUST_COUNTRY,
  CASE WHEN EXISTS (SELECT 1 FROM win WHERE win.SSN = c.SSN AND F = 'CUST_ZIP')
       THEN (SELECT NEW_VALUE FROM win WHERE win.SSN = c.SSN AND F = 'CUST_ZIP') ELSE c.CUST_ZIP END AS CUST_ZIP,
  CASE WHEN EXISTS (SELECT 1 FROM win WHERE win.SSN = c.SSN AND F = 'CUST_PHONE')
       THEN (SELECT NEW_VALUE FROM win WHERE win.SSN = c.SSN AND F = 'CUST_PHONE') ELSE c.CUST_PHONE END AS CUST_PHONE,
  c.CUST_EMAIL,
  COALESCE((SELECT max(CHANGED_AT) FROM win WHERE win.SSN = c.SSN), c.LAST_UPDATED) AS LAST_UPDATED
FROM cur c
