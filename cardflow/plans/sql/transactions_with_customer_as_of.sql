, v AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY SSN, LAST_UPDATED ORDER BY
              CREDIT_CARD_NO DESC NULLS LAST, FULL_STREET_ADDRESS DESC NULLS LAST, CUST_ZIP DESC NULLS LAST,
              CUST_PHONE DESC NULLS LAST, CUST_EMAIL DESC NULLS LAST, LAST_NAME DESC NULLS LAST,
              FIRST_NAME DESC NULLS LAST, MIDDLE_NAME DESC NULLS LAST, CUST_CITY DESC NULLS LAST,
              CUST_STATE DESC NULLS LAST, CUST_COUNTRY DESC NULLS LAST) AS rn
          FROM cc WHERE SSN IS NOT NULL AND LAST_UPDATED IS NOT NULL) WHERE rn = 1),
t AS (SELECT TRANSACTION_ID, TIMEID, CUST_SSN, TRANSACTION_VALUE,
             timezone('UTC', CAST(TRY_CAST(YEAR || '-' || MONTH || '-' || DAY AS DATE) + 1 AS TIMESTAMP)) AS day_end,
             row_number() OVER () AS rid
      FROM tp WHERE CUST_SSN IS NOT NULL AND TRY_CAST(YEAR || '-' || MONTH || '-' || DAY AS DATE) IS NOT NULL),
m AS (SELECT t.rid, v.LAST_UPDATED AS VALID_FROM, v.CUST_CITY, v.CUST_STATE, v.CUST_ZIP,
             row_number() OVER (PARTITION BY t.rid ORDER BY v.LAST_UPDATED DESC) AS rn
      FROM t JOIN v ON v.SSN = t.CUST_SSN AND v.LAST_UPDATED < t.day_end)
SELECT t.TRANSACTION_ID, t.TIMEID, t.CUST_SSN, t.TRANSACTION_VALUE, m.VALID_FROM, m.CUST_CITY, m.CUST_STATE, m.CUST_ZIP
FROM t LEFT JOIN m ON m.rid = t.rid AND m.rn = 1
