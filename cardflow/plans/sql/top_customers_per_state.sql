, tot AS (SELECT CUST_SSN, sum(CENTS) / 100.0 AS TOTAL FROM ct WHERE CUST_SSN IS NOT NULL GROUP BY CUST_SSN),
ranked AS (SELECT c.CUST_STATE, c.SSN, t.TOTAL,
                  row_number() OVER (PARTITION BY c.CUST_STATE ORDER BY t.TOTAL DESC, c.SSN) AS r
           FROM cur c JOIN tot t ON t.CUST_SSN = c.SSN WHERE t.TOTAL IS NOT NULL)
SELECT CUST_STATE, CAST(r AS INTEGER) AS STATE_RANK, SSN, TOTAL FROM ranked WHERE r <= 3
