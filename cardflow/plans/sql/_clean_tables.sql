-- Clean tables and current snapshots over the raw tables, written for DuckDB.
-- Each query file continues this WITH list.
ct AS (
  SELECT CREDIT_CARD_NO AS CUST_CC_NO,
         CAST(YEAR AS VARCHAR) || lpad(CAST(MONTH AS VARCHAR), 2, '0') || lpad(CAST(DAY AS VARCHAR), 2, '0') AS TIMEID,
         TRY_CAST(CUST_SSN AS INTEGER) AS CUST_SSN,
         TRY_CAST(BRANCH_CODE AS INTEGER) AS BRANCH_CODE,
         TRANSACTION_TYPE, TRANSACTION_VALUE, TRANSACTION_ID, RECEIVED_AT,
         CAST(CAST(CAST(TRANSACTION_VALUE AS VARCHAR) AS DECIMAL(18, 2)) * 100 AS BIGINT) AS CENTS
  FROM card_transactions
),
tp AS (
  SELECT *, TRY_CAST(TIMEID[1:4] AS INTEGER) AS YEAR, TRY_CAST(TIMEID[5:6] AS INTEGER) AS MONTH,
         TRY_CAST(TIMEID[7:8] AS INTEGER) AS DAY
  FROM ct
),
cc AS (
  SELECT TRY_CAST(SSN AS INTEGER) AS SSN,
         array_to_string(list_transform(string_split(lower(FIRST_NAME), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS FIRST_NAME,
         lower(MIDDLE_NAME) AS MIDDLE_NAME,
         array_to_string(list_transform(string_split(lower(LAST_NAME), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS LAST_NAME,
         CREDIT_CARD_NO,
         STREET_NAME || ',' || APT_NO AS FULL_STREET_ADDRESS,
         CUST_CITY, CUST_STATE, CUST_COUNTRY,
         lpad(CUST_ZIP, 5, '0') AS CUST_ZIP,
         '(' || ('555' || CAST(CUST_PHONE AS VARCHAR))[1:3] || ')' || ('555' || CAST(CUST_PHONE AS VARCHAR))[4:6]
             || '-' || ('555' || CAST(CUST_PHONE AS VARCHAR))[7:10] AS CUST_PHONE,
         CUST_EMAIL,
         CASE WHEN regexp_matches(trim(LAST_UPDATED), '[T ][0-9]{1,2}:[0-9]{2}.*(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
              THEN TRY_CAST(trim(LAST_UPDATED) AS TIMESTAMPTZ)
              ELSE timezone('UTC', TRY_CAST(trim(LAST_UPDATED) AS TIMESTAMP)) END AS LAST_UPDATED
  FROM card_customers
),
cb AS (
  SELECT TRY_CAST(BRANCH_CODE AS INTEGER) AS BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE,
         COALESCE(lpad(CAST(BRANCH_ZIP AS VARCHAR), 5, '0'), '99999') AS BRANCH_ZIP,
         '(' || BRANCH_PHONE[1:3] || ')' || BRANCH_PHONE[4:6] || '-' || BRANCH_PHONE[7:10] AS BRANCH_PHONE,
         CASE WHEN regexp_matches(trim(LAST_UPDATED), '[T ][0-9]{1,2}:[0-9]{2}.*(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
              THEN TRY_CAST(trim(LAST_UPDATED) AS TIMESTAMPTZ)
              ELSE timezone('UTC', TRY_CAST(trim(LAST_UPDATED) AS TIMESTAMP)) END AS LAST_UPDATED
  FROM bank_branches
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY SSN ORDER BY LAST_UPDATED DESC NULLS LAST,
        CREDIT_CARD_NO DESC NULLS LAST, FULL_STREET_ADDRESS DESC NULLS LAST, CUST_ZIP DESC NULLS LAST,
        CUST_PHONE DESC NULLS LAST, CUST_EMAIL DESC NULLS LAST, LAST_NAME DESC NULLS LAST,
        FIRST_NAME DESC NULLS LAST, MIDDLE_NAME DESC NULLS LAST, CUST_CITY DESC NULLS LAST,
        CUST_STATE DESC NULLS LAST, CUST_COUNTRY DESC NULLS LAST) AS rn
    FROM cc WHERE SSN IS NOT NULL) WHERE rn = 1
),
curb AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY BRANCH_CODE ORDER BY LAST_UPDATED DESC NULLS LAST,
        BRANCH_PHONE DESC NULLS LAST, BRANCH_ZIP DESC NULLS LAST, BRANCH_STREET DESC NULLS LAST,
        BRANCH_CITY DESC NULLS LAST, BRANCH_STATE DESC NULLS LAST, BRANCH_NAME DESC NULLS LAST) AS rn
    FROM cb WHERE BRANCH_CODE IS NOT NULL) WHERE rn = 1
)
