-- Rows read, distinct rows kept and distinct keys of the five declared tables.
SELECT 'users' AS table_name, CAST((SELECT COUNT(*) FROM users) AS BIGINT) AS rows_read,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM users)) AS BIGINT) AS rows_kept,
       CAST((SELECT COUNT(DISTINCT user_id) FROM users) AS BIGINT) AS distinct_keys
UNION ALL
SELECT 'wallets', (SELECT COUNT(*) FROM wallets), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wallets)),
       (SELECT COUNT(DISTINCT wallet_id) FROM wallets)
UNION ALL
SELECT 'wallet_transactions', (SELECT COUNT(*) FROM wallet_transactions),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wallet_transactions)),
       (SELECT COUNT(DISTINCT transaction_id) FROM wallet_transactions)
UNION ALL
SELECT 'fraud_flags', (SELECT COUNT(*) FROM fraud_flags), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fraud_flags)),
       (SELECT COUNT(DISTINCT flag_id) FROM fraud_flags)
UNION ALL
SELECT 'loan_applications', (SELECT COUNT(*) FROM loan_applications),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM loan_applications)),
       (SELECT COUNT(DISTINCT loan_id) FROM loan_applications)
