SELECT 'CDW_SAPP_CUSTOMER' AS TABLE_NAME, 'overwrite' AS MODE, count(*) AS ROWS_READ_BACK FROM card_customers
UNION ALL SELECT 'CDW_SAPP_BRANCH', 'overwrite', count(*) FROM bank_branches
UNION ALL SELECT 'CDW_SAPP_CREDIT_CARD', 'overwrite', count(*) FROM card_transactions
