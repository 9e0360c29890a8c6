SELECT c.SSN, (SELECT max(TIMEID) FROM ct t WHERE t.CUST_SSN = c.SSN AND t.TIMEID <= '20211231') AS LAST_TIMEID
FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM ct t WHERE t.CUST_SSN = c.SSN AND t.TIMEID BETWEEN '20210701' AND '20211231')
