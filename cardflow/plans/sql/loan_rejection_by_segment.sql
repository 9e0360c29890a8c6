, g AS (
  SELECT 'pair' AS LEVEL, Gender AS GENDER, Married AS MARRIED, count(*) AS TOTAL,
         count(*) FILTER (WHERE Application_Status = 'N') AS REJECTED FROM loan_applications GROUP BY Gender, Married
  UNION ALL
  SELECT 'gender', Gender, NULL, count(*), count(*) FILTER (WHERE Application_Status = 'N')
  FROM loan_applications GROUP BY Gender
  UNION ALL
  SELECT 'all', NULL, NULL, count(*), count(*) FILTER (WHERE Application_Status = 'N') FROM loan_applications)
SELECT LEVEL, GENDER, MARRIED, TOTAL, REJECTED, CAST(REJECTED AS DOUBLE) / TOTAL * 100 AS REJECTION_PCT,
       100 - CAST(REJECTED AS DOUBLE) / TOTAL * 100 AS APPROVAL_PCT FROM g
