, d AS (SELECT DISTINCT * FROM loan_applications),
ok AS (SELECT Application_ID FROM d GROUP BY Application_ID HAVING count(*) = 1)
SELECT * FROM d WHERE Application_ID IN (SELECT Application_ID FROM ok)
