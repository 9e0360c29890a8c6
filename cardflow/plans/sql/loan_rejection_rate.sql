, seg AS (SELECT count(*) AS TOTAL, count(*) FILTER (WHERE Application_Status = 'N') AS REJECTED
          FROM loan_applications WHERE Gender = 'Male' AND Married = 'Yes')
SELECT 'Male' AS GENDER, 'Yes' AS MARRIED, TOTAL, REJECTED,
       CASE WHEN TOTAL > 0 THEN CAST(REJECTED AS DOUBLE) / TOTAL * 100 END AS REJECTION_PCT,
       CASE WHEN TOTAL > 0 THEN 100 - CAST(REJECTED AS DOUBLE) / TOTAL * 100 END AS APPROVAL_PCT
FROM seg
