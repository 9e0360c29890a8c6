, active AS (
  SELECT DISTINCT CUST_SSN, make_date(YEAR, MONTH, 1) AS M FROM tp WHERE CUST_SSN IS NOT NULL AND YEAR IS NOT NULL AND MONTH BETWEEN 1 AND 12
), started AS (
  SELECT CUST_SSN, min(M) AS S FROM active GROUP BY CUST_SSN
), months AS (
  SELECT CAST(unnest(generate_series((SELECT min(M) FROM active), (SELECT max(M) FROM active), INTERVAL 1 MONTH)) AS DATE) AS M
), cohorts AS (
  SELECT S, count(*) AS N FROM started GROUP BY S
)
SELECT strftime(S, '%Y%m') AS COHORT, CAST(date_diff('month', S, months.M) AS INTEGER) AS MONTHS_SINCE, N AS CUSTOMERS,
       count(active.CUST_SSN) AS ACTIVE_CUSTOMERS, 100.0 * count(active.CUST_SSN) / N AS ACTIVE_PCT
FROM cohorts JOIN months ON months.M >= S LEFT JOIN (active JOIN started USING (CUST_SSN)) USING (S, M)
GROUP BY S, months.M, N
