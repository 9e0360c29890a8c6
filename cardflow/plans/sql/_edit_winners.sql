-- Valid edits and the winning edit per SSN and field; shared by the update and its rejections.
, e AS (SELECT DISTINCT SSN, FIELD, NEW_VALUE, SEQ, CHANGED_AT, upper(trim(FIELD)) AS F FROM customer_edits),
valid AS (SELECT * FROM e WHERE F IN ('FIRST_NAME', 'MIDDLE_NAME', 'LAST_NAME', 'CREDIT_CARD_NO',
            'FULL_STREET_ADDRESS', 'CUST_CITY', 'CUST_STATE', 'CUST_COUNTRY', 'CUST_ZIP', 'CUST_PHONE')
          AND SSN IN (SELECT SSN FROM cur)),
win AS (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY SSN, F ORDER BY SEQ DESC, NEW_VALUE DESC NULLS LAST,
                                       CHANGED_AT DESC, FIELD DESC) AS rn FROM valid) WHERE rn = 1)
