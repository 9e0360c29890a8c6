, g AS (
  SELECT 'area_income' AS LEVEL, Property_Area AS PROPERTY_AREA, Income AS INCOME, count(*) AS TOTAL,
         count(*) FILTER (WHERE Application_Status = 'Y') AS APPROVED,
         count(*) FILTER (WHERE Application_Status = 'N') AS REJECTED
  FROM loan_applications GROUP BY Property_Area, Income
  UNION ALL
  SELECT 'area', Property_Area, NULL, count(*), count(*) FILTER (WHERE Application_Status = 'Y'),
         count(*) FILTER (WHERE Application_Status = 'N') FROM loan_applications GROUP BY Property_Area
  UNION ALL
  SELECT 'all', NULL, NULL, count(*), count(*) FILTER (WHERE Application_Status = 'Y'),
         count(*) FILTER (WHERE Application_Status = 'N') FROM loan_applications)
SELECT LEVEL, PROPERTY_AREA, INCOME, TOTAL, APPROVED, REJECTED, TOTAL - APPROVED - REJECTED AS OTHER,
       CAST(APPROVED AS DOUBLE) / TOTAL * 100 AS APPROVAL_PCT FROM g
