, v AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY SSN, LAST_UPDATED ORDER BY
              CREDIT_CARD_NO DESC NULLS LAST, FULL_STREET_ADDRESS DESC NULLS LAST, CUST_ZIP DESC NULLS LAST,
              CUST_PHONE DESC NULLS LAST, CUST_EMAIL DESC NULLS LAST, LAST_NAME DESC NULLS LAST,
              FIRST_NAME DESC NULLS LAST, MIDDLE_NAME DESC NULLS LAST, CUST_CITY DESC NULLS LAST,
              CUST_STATE DESC NULLS LAST, CUST_COUNTRY DESC NULLS LAST) AS rn
          FROM cc WHERE SSN IS NOT NULL AND LAST_UPDATED IS NOT NULL) WHERE rn = 1),
known AS (SELECT * FROM v WHERE LAST_UPDATED <= TIMESTAMPTZ '2020-01-01 00:00:00+00'),
pick AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY SSN ORDER BY LAST_UPDATED DESC) AS rn FROM known) WHERE rn = 1)
SELECT SSN, FIRST_NAME, MIDDLE_NAME, LAST_NAME, CREDIT_CARD_NO, FULL_STREET_ADDRESS, CUST_CITY, CUST_STATE,
       CUST_COUNTRY, CUST_ZIP, CUST_PHONE, CUST_EMAIL, LAST_UPDATED
FROM pick
