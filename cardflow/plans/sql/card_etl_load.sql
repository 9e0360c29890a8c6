SELECT 'CDW_SAPP_CUSTOMER' AS TABLE_NAME, count(*) AS ROWS_LOADED FROM card_customers
UNION ALL SELECT 'CDW_SAPP_BRANCH', count(*) FROM bank_branches
UNION ALL SELECT 'CDW_SAPP_CREDIT_CARD', count(*) FROM card_transactions
