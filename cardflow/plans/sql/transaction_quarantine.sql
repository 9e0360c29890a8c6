, r AS (SELECT *, list_sort(list_filter([
          CASE WHEN TRY_CAST(YEAR || '-' || MONTH || '-' || DAY AS DATE) IS NULL THEN 'bad_date' END,
          CASE WHEN BRANCH_CODE IS NULL THEN 'no_branch' END,
          CASE WHEN CUST_CC_NO IS NULL THEN 'no_card' END,
          CASE WHEN TRANSACTION_ID IS NULL THEN 'no_id' END,
          CASE WHEN CUST_SSN IS NULL THEN 'no_ssn' END,
          CASE WHEN TRANSACTION_VALUE IS NULL THEN 'no_value' END], lambda x: x IS NOT NULL)) AS REASONS
        FROM tp)
SELECT CUST_CC_NO, TIMEID, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE, TRANSACTION_ID, RECEIVED_AT,
       REASONS
FROM r WHERE len(REASONS) > 0
