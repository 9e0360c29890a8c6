SELECT CREDIT_CARD_NO, count(DISTINCT SSN) AS HOLDER_COUNT, list_sort(list(DISTINCT SSN)) AS HOLDER_SSNS
FROM cur WHERE CREDIT_CARD_NO IS NOT NULL GROUP BY CREDIT_CARD_NO HAVING count(DISTINCT SSN) >= 2
