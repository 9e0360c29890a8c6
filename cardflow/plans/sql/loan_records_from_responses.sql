, pages AS (
  SELECT url, fetched_at,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END::JSON) = 'ARRAY'
              THEN json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') END AS elems
  FROM loan_responses WHERE status_code = 200 AND error IS NULL),
good AS (SELECT * FROM pages WHERE elems IS NOT NULL
           AND COALESCE(list_bool_and(list_transform(elems, lambda e: json_type(e) = 'OBJECT')), TRUE)),
recs AS (SELECT url, fetched_at, unnest(elems) AS e FROM good)
SELECT url AS URL, fetched_at AS FETCHED_AT,
       json_extract_string(e, '$.Application_ID') AS Application_ID,
       json_extract_string(e, '$.Gender') AS Gender,
       json_extract_string(e, '$.Married') AS Married,
       json_extract_string(e, '$.Dependents') AS Dependents,
       json_extract_string(e, '$.Education') AS Education,
       json_extract_string(e, '$.Self_Employed') AS Self_Employed,
       CASE WHEN regexp_full_match(json_extract_string(e, '$.Credit_History'), '\s*-?[0-9]+\s*')
            THEN TRY_CAST(trim(json_extract_string(e, '$.Credit_History')) AS BIGINT) END AS Credit_History,
       json_extract_string(e, '$.Property_Area') AS Property_Area,
       json_extract_string(e, '$.Income') AS Income,
       json_extract_string(e, '$.Application_Status') AS Application_Status
FROM recs
