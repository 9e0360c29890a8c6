, lines_customer AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM feed_lines WHERE feed = 'customer'),
trimmed_customer AS (SELECT *, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM lines_customer),
shaped_customer AS (
  SELECT *, t <> '' AND json_valid(t) AND starts_with(t, '{') AND ends_with(t, '}') AS obj FROM trimmed_customer),
classified_customer AS (
  SELECT file_name, line_no, line, j,
         CASE WHEN line IS NULL OR t = '' THEN 'blank'
              WHEN NOT obj THEN 'malformed'
              WHEN NOT (COALESCE(CASE COALESCE(json_type(j, '$.SSN'), 'NULL') WHEN 'BIGINT' THEN TRUE WHEN 'NULL' THEN TRUE WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.SSN') AS BIGINT) IS NOT NULL ELSE FALSE END, TRUE)
           AND COALESCE(CASE COALESCE(json_type(j, '$.CUST_PHONE'), 'NULL') WHEN 'BIGINT' THEN TRUE WHEN 'NULL' THEN TRUE WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(j, '$.CUST_PHONE') AS BIGINT) IS NOT NULL ELSE FALSE END, TRUE)) THEN 'type' END AS reason
  FROM (SELECT *, CASE WHEN obj THEN t END::JSON AS j FROM shaped_customer))
SELECT file_name AS FILE_NAME, line_no AS LINE_NO,
       TRY_CAST(json_extract_string(j, '$.SSN') AS BIGINT) AS SSN,
       json_extract_string(j, '$.FIRST_NAME') AS FIRST_NAME,
       json_extract_string(j, '$.MIDDLE_NAME') AS MIDDLE_NAME,
       json_extract_string(j, '$.LAST_NAME') AS LAST_NAME,
       json_extract_string(j, '$.CREDIT_CARD_NO') AS CREDIT_CARD_NO,
       json_extract_string(j, '$.STREET_NAME') AS STREET_NAME,
       json_extract_string(j, '$.APT_NO') AS APT_NO,
       json_extract_string(j, '$.CUST_CITY') AS CUST_CITY,
       json_extract_string(j, '$.CUST_STATE') AS CUST_STATE,
       json_extract_string(j, '$.CUST_COUNTRY') AS CUST_COUNTRY,
       json_extract_string(j, '$.CUST_ZIP') AS CUST_ZIP,
       TRY_CAST(json_extract_string(j, '$.CUST_PHONE') AS BIGINT) AS CUST_PHONE,
       json_extract_string(j, '$.CUST_EMAIL') AS CUST_EMAIL,
       json_extract_string(j, '$.LAST_UPDATED') AS LAST_UPDATED
FROM classified_customer WHERE reason IS NULL
