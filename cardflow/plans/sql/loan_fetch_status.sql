, a AS (
  SELECT url, fetched_at, status_code, error,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END::JSON) = 'ARRAY'
              THEN json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') END AS elems
  FROM loan_responses),
b AS (SELECT *, CASE WHEN elems IS NOT NULL
                     AND COALESCE(list_bool_and(list_transform(elems, lambda e: json_type(e) = 'OBJECT')), TRUE)
                     THEN len(elems) END AS n
      FROM a),
r AS (SELECT *, count(*) OVER (PARTITION BY url) AS attempts,
             row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn FROM b)
SELECT url AS URL, attempts AS ATTEMPTS, fetched_at AS LAST_FETCHED_AT, status_code AS LAST_STATUS_CODE,
       error AS LAST_ERROR, CAST(n AS BIGINT) AS RECORDS,
       COALESCE(status_code = 200 AND error IS NULL AND n IS NOT NULL, FALSE) AS SUCCEEDED
FROM r WHERE rn = 1
