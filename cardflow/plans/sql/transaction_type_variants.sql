, v AS (SELECT array_to_string(list_transform(string_split(lower(trim(TRANSACTION_TYPE)), ' '),
                                              lambda w: upper(w[1]) || w[2:]), ' ') AS NORMALIZED_TYPE,
               TRANSACTION_TYPE AS VARIANT, count(*) AS ROWS
        FROM ct WHERE TRANSACTION_TYPE IS NOT NULL GROUP BY 1, 2)
SELECT NORMALIZED_TYPE, VARIANT, ROWS, ROWS / sum(ROWS) OVER (PARTITION BY NORMALIZED_TYPE) AS SHARE FROM v
