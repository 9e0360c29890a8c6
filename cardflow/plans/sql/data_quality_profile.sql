-- One row per column of the five raw tables.
SELECT 'card_customers' AS TABLE_NAME, 'SSN' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(SSN) AS NULLS,
       count(DISTINCT SSN) AS DISTINCT_VALUES, (SELECT count(*) FROM card_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_customers)) AS DUPLICATE_ROWS FROM card_customers
UNION ALL
SELECT 'card_customers' AS TABLE_NAME, 'FIRST_NAME' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(FIRST_NAME) AS NULLS,
       count(DISTINCT FIRST_NAME) AS DISTINCT_VALUES, (SELECT count(*) FROM card_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_customers)) AS DUPLICATE_ROWS FROM card_customers
UNION ALL
SELECT 'card_customers' AS TABLE_NAME, 'MIDDLE_NAME' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(MIDDLE_NAME) AS NULLS,
       count(DISTINCT MIDDLE_NAME) AS DISTINCT_VALUES, (SELECT count(*) FROM card_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_customers)) AS DUPLICATE_ROWS FROM card_customers
UNION ALL
SELECT 'card_customers' AS TABLE_NAME, 'LAST_NAME' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(LAST_NAME) AS NULLS,
       count(DISTINCT LAST_NAME) AS DISTINCT_VALUES, (SELECT count(*) FROM card_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_customers)) AS DUPLICATE_ROWS FROM card_customers
UNION ALL
SELECT 'card_customers' AS TABLE_NAME, 'CREDIT_CARD_NO' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(CREDIT_CARD_NO) AS NULLS,
       count(DISTINCT CREDIT_CARD_NO) AS DISTINCT_VALUES, (SELECT count(*) FROM card_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_customers)) AS DUPLICATE_ROWS FROM card_customers
UNION ALL
SELECT 'card_customers' AS TABLE_NAME, 'STREET_NAME' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(STREET_NAME) AS NULLS,
       count(DISTINCT STREET_NAME) AS DISTINCT_VALUES, (SELECT count(*) FROM card_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_customers)) AS DUPLICATE_ROWS FROM card_customers
UNION ALL
SELECT 'card_customers' AS TABLE_NAME, 'APT_NO' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(APT_NO) AS NULLS,
       count(DISTINCT APT_NO) AS DISTINCT_VALUES, (SELECT count(*) FROM card_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_customers)) AS DUPLICATE_ROWS FROM card_customers
UNION ALL
SELECT 'card_customers' AS TABLE_NAME, 'CUST_CITY' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(CUST_CITY) AS NULLS,
       count(DISTINCT CUST_CITY) AS DISTINCT_VALUES, (SELECT count(*) FROM card_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_customers)) AS DUPLICATE_ROWS FROM card_customers
UNION ALL
SELECT 'card_customers' AS TABLE_NAME, 'CUST_STATE' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(CUST_STATE) AS NULLS,
       count(DISTINCT CUST_STATE) AS DISTINCT_VALUES, (SELECT count(*) FROM card_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_customers)) AS DUPLICATE_ROWS FROM card_customers
UNION ALL
SELECT 'card_customers' AS TABLE_NAME, 'CUST_COUNTRY' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(CUST_COUNTRY) AS NULLS,
       count(DISTINCT CUST_COUNTRY) AS DISTINCT_VALUES, (SELECT count(*) FROM card_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_customers)) AS DUPLICATE_ROWS FROM card_customers
UNION ALL
SELECT 'card_customers' AS TABLE_NAME, 'CUST_ZIP' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(CUST_ZIP) AS NULLS,
       count(DISTINCT CUST_ZIP) AS DISTINCT_VALUES, (SELECT count(*) FROM card_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_customers)) AS DUPLICATE_ROWS FROM card_customers
UNION ALL
SELECT 'card_customers' AS TABLE_NAME, 'CUST_PHONE' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(CUST_PHONE) AS NULLS,
       count(DISTINCT CUST_PHONE) AS DISTINCT_VALUES, (SELECT count(*) FROM card_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_customers)) AS DUPLICATE_ROWS FROM card_customers
UNION ALL
SELECT 'card_customers' AS TABLE_NAME, 'CUST_EMAIL' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(CUST_EMAIL) AS NULLS,
       count(DISTINCT CUST_EMAIL) AS DISTINCT_VALUES, (SELECT count(*) FROM card_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_customers)) AS DUPLICATE_ROWS FROM card_customers
UNION ALL
SELECT 'card_customers' AS TABLE_NAME, 'LAST_UPDATED' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(LAST_UPDATED) AS NULLS,
       count(DISTINCT LAST_UPDATED) AS DISTINCT_VALUES, (SELECT count(*) FROM card_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_customers)) AS DUPLICATE_ROWS FROM card_customers
UNION ALL
SELECT 'bank_branches' AS TABLE_NAME, 'BRANCH_CODE' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(BRANCH_CODE) AS NULLS,
       count(DISTINCT BRANCH_CODE) AS DISTINCT_VALUES, (SELECT count(*) FROM bank_branches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_branches)) AS DUPLICATE_ROWS FROM bank_branches
UNION ALL
SELECT 'bank_branches' AS TABLE_NAME, 'BRANCH_NAME' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(BRANCH_NAME) AS NULLS,
       count(DISTINCT BRANCH_NAME) AS DISTINCT_VALUES, (SELECT count(*) FROM bank_branches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_branches)) AS DUPLICATE_ROWS FROM bank_branches
UNION ALL
SELECT 'bank_branches' AS TABLE_NAME, 'BRANCH_STREET' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(BRANCH_STREET) AS NULLS,
       count(DISTINCT BRANCH_STREET) AS DISTINCT_VALUES, (SELECT count(*) FROM bank_branches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_branches)) AS DUPLICATE_ROWS FROM bank_branches
UNION ALL
SELECT 'bank_branches' AS TABLE_NAME, 'BRANCH_CITY' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(BRANCH_CITY) AS NULLS,
       count(DISTINCT BRANCH_CITY) AS DISTINCT_VALUES, (SELECT count(*) FROM bank_branches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_branches)) AS DUPLICATE_ROWS FROM bank_branches
UNION ALL
SELECT 'bank_branches' AS TABLE_NAME, 'BRANCH_STATE' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(BRANCH_STATE) AS NULLS,
       count(DISTINCT BRANCH_STATE) AS DISTINCT_VALUES, (SELECT count(*) FROM bank_branches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_branches)) AS DUPLICATE_ROWS FROM bank_branches
UNION ALL
SELECT 'bank_branches' AS TABLE_NAME, 'BRANCH_ZIP' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(BRANCH_ZIP) AS NULLS,
       count(DISTINCT BRANCH_ZIP) AS DISTINCT_VALUES, (SELECT count(*) FROM bank_branches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_branches)) AS DUPLICATE_ROWS FROM bank_branches
UNION ALL
SELECT 'bank_branches' AS TABLE_NAME, 'BRANCH_PHONE' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(BRANCH_PHONE) AS NULLS,
       count(DISTINCT BRANCH_PHONE) AS DISTINCT_VALUES, (SELECT count(*) FROM bank_branches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_branches)) AS DUPLICATE_ROWS FROM bank_branches
UNION ALL
SELECT 'bank_branches' AS TABLE_NAME, 'LAST_UPDATED' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(LAST_UPDATED) AS NULLS,
       count(DISTINCT LAST_UPDATED) AS DISTINCT_VALUES, (SELECT count(*) FROM bank_branches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_branches)) AS DUPLICATE_ROWS FROM bank_branches
UNION ALL
SELECT 'card_transactions' AS TABLE_NAME, 'TRANSACTION_ID' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(TRANSACTION_ID) AS NULLS,
       count(DISTINCT TRANSACTION_ID) AS DISTINCT_VALUES, (SELECT count(*) FROM card_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions)) AS DUPLICATE_ROWS FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS TABLE_NAME, 'YEAR' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(YEAR) AS NULLS,
       count(DISTINCT YEAR) AS DISTINCT_VALUES, (SELECT count(*) FROM card_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions)) AS DUPLICATE_ROWS FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS TABLE_NAME, 'MONTH' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(MONTH) AS NULLS,
       count(DISTINCT MONTH) AS DISTINCT_VALUES, (SELECT count(*) FROM card_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions)) AS DUPLICATE_ROWS FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS TABLE_NAME, 'DAY' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(DAY) AS NULLS,
       count(DISTINCT DAY) AS DISTINCT_VALUES, (SELECT count(*) FROM card_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions)) AS DUPLICATE_ROWS FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS TABLE_NAME, 'CREDIT_CARD_NO' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(CREDIT_CARD_NO) AS NULLS,
       count(DISTINCT CREDIT_CARD_NO) AS DISTINCT_VALUES, (SELECT count(*) FROM card_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions)) AS DUPLICATE_ROWS FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS TABLE_NAME, 'CUST_SSN' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(CUST_SSN) AS NULLS,
       count(DISTINCT CUST_SSN) AS DISTINCT_VALUES, (SELECT count(*) FROM card_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions)) AS DUPLICATE_ROWS FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS TABLE_NAME, 'BRANCH_CODE' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(BRANCH_CODE) AS NULLS,
       count(DISTINCT BRANCH_CODE) AS DISTINCT_VALUES, (SELECT count(*) FROM card_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions)) AS DUPLICATE_ROWS FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS TABLE_NAME, 'TRANSACTION_TYPE' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(TRANSACTION_TYPE) AS NULLS,
       count(DISTINCT TRANSACTION_TYPE) AS DISTINCT_VALUES, (SELECT count(*) FROM card_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions)) AS DUPLICATE_ROWS FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS TABLE_NAME, 'TRANSACTION_VALUE' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(TRANSACTION_VALUE) AS NULLS,
       count(DISTINCT TRANSACTION_VALUE) AS DISTINCT_VALUES, (SELECT count(*) FROM card_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions)) AS DUPLICATE_ROWS FROM card_transactions
UNION ALL
SELECT 'card_transactions' AS TABLE_NAME, 'RECEIVED_AT' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(RECEIVED_AT) AS NULLS,
       count(DISTINCT RECEIVED_AT) AS DISTINCT_VALUES, (SELECT count(*) FROM card_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_transactions)) AS DUPLICATE_ROWS FROM card_transactions
UNION ALL
SELECT 'customer_edits' AS TABLE_NAME, 'SSN' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(SSN) AS NULLS,
       count(DISTINCT SSN) AS DISTINCT_VALUES, (SELECT count(*) FROM customer_edits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_edits)) AS DUPLICATE_ROWS FROM customer_edits
UNION ALL
SELECT 'customer_edits' AS TABLE_NAME, 'FIELD' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(FIELD) AS NULLS,
       count(DISTINCT FIELD) AS DISTINCT_VALUES, (SELECT count(*) FROM customer_edits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_edits)) AS DUPLICATE_ROWS FROM customer_edits
UNION ALL
SELECT 'customer_edits' AS TABLE_NAME, 'NEW_VALUE' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(NEW_VALUE) AS NULLS,
       count(DISTINCT NEW_VALUE) AS DISTINCT_VALUES, (SELECT count(*) FROM customer_edits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_edits)) AS DUPLICATE_ROWS FROM customer_edits
UNION ALL
SELECT 'customer_edits' AS TABLE_NAME, 'SEQ' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(SEQ) AS NULLS,
       count(DISTINCT SEQ) AS DISTINCT_VALUES, (SELECT count(*) FROM customer_edits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_edits)) AS DUPLICATE_ROWS FROM customer_edits
UNION ALL
SELECT 'customer_edits' AS TABLE_NAME, 'CHANGED_AT' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(CHANGED_AT) AS NULLS,
       count(DISTINCT CHANGED_AT) AS DISTINCT_VALUES, (SELECT count(*) FROM customer_edits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_edits)) AS DUPLICATE_ROWS FROM customer_edits
UNION ALL
SELECT 'loan_applications' AS TABLE_NAME, 'Application_ID' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(Application_ID) AS NULLS,
       count(DISTINCT Application_ID) AS DISTINCT_VALUES, (SELECT count(*) FROM loan_applications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS DUPLICATE_ROWS FROM loan_applications
UNION ALL
SELECT 'loan_applications' AS TABLE_NAME, 'Gender' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(Gender) AS NULLS,
       count(DISTINCT Gender) AS DISTINCT_VALUES, (SELECT count(*) FROM loan_applications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS DUPLICATE_ROWS FROM loan_applications
UNION ALL
SELECT 'loan_applications' AS TABLE_NAME, 'Married' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(Married) AS NULLS,
       count(DISTINCT Married) AS DISTINCT_VALUES, (SELECT count(*) FROM loan_applications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS DUPLICATE_ROWS FROM loan_applications
UNION ALL
SELECT 'loan_applications' AS TABLE_NAME, 'Dependents' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(Dependents) AS NULLS,
       count(DISTINCT Dependents) AS DISTINCT_VALUES, (SELECT count(*) FROM loan_applications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS DUPLICATE_ROWS FROM loan_applications
UNION ALL
SELECT 'loan_applications' AS TABLE_NAME, 'Education' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(Education) AS NULLS,
       count(DISTINCT Education) AS DISTINCT_VALUES, (SELECT count(*) FROM loan_applications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS DUPLICATE_ROWS FROM loan_applications
UNION ALL
SELECT 'loan_applications' AS TABLE_NAME, 'Self_Employed' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(Self_Employed) AS NULLS,
       count(DISTINCT Self_Employed) AS DISTINCT_VALUES, (SELECT count(*) FROM loan_applications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS DUPLICATE_ROWS FROM loan_applications
UNION ALL
SELECT 'loan_applications' AS TABLE_NAME, 'Credit_History' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(Credit_History) AS NULLS,
       count(DISTINCT Credit_History) AS DISTINCT_VALUES, (SELECT count(*) FROM loan_applications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS DUPLICATE_ROWS FROM loan_applications
UNION ALL
SELECT 'loan_applications' AS TABLE_NAME, 'Property_Area' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(Property_Area) AS NULLS,
       count(DISTINCT Property_Area) AS DISTINCT_VALUES, (SELECT count(*) FROM loan_applications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS DUPLICATE_ROWS FROM loan_applications
UNION ALL
SELECT 'loan_applications' AS TABLE_NAME, 'Income' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(Income) AS NULLS,
       count(DISTINCT Income) AS DISTINCT_VALUES, (SELECT count(*) FROM loan_applications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS DUPLICATE_ROWS FROM loan_applications
UNION ALL
SELECT 'loan_applications' AS TABLE_NAME, 'Application_Status' AS COLUMN_NAME, count(*) AS ROWS, count(*) - count(Application_Status) AS NULLS,
       count(DISTINCT Application_Status) AS DISTINCT_VALUES, (SELECT count(*) FROM loan_applications) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_applications)) AS DUPLICATE_ROWS FROM loan_applications
