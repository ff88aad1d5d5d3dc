-- Key values that are NULL or occur in more than one row, per declared table.
SELECT 'users' AS table_name, CAST(user_id AS BIGINT) AS key_value, CASE WHEN user_id IS NULL THEN 'null' ELSE 'duplicate' END AS problem,
       CAST(COUNT(*) AS BIGINT) AS occurrences,
       CASE WHEN user_id IS NOT NULL THEN (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM users x WHERE x.user_id = g.user_id)) = 1 END AS identical
FROM users g GROUP BY user_id HAVING user_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'wallets' AS table_name, CAST(wallet_id AS BIGINT) AS key_value, CASE WHEN wallet_id IS NULL THEN 'null' ELSE 'duplicate' END AS problem,
       CAST(COUNT(*) AS BIGINT) AS occurrences,
       CASE WHEN wallet_id IS NOT NULL THEN (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wallets x WHERE x.wallet_id = g.wallet_id)) = 1 END AS identical
FROM wallets g GROUP BY wallet_id HAVING wallet_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'wallet_transactions' AS table_name, CAST(transaction_id AS BIGINT) AS key_value, CASE WHEN transaction_id IS NULL THEN 'null' ELSE 'duplicate' END AS problem,
       CAST(COUNT(*) AS BIGINT) AS occurrences,
       CASE WHEN transaction_id IS NOT NULL THEN (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM wallet_transactions x WHERE x.transaction_id = g.transaction_id)) = 1 END AS identical
FROM wallet_transactions g GROUP BY transaction_id HAVING transaction_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'fraud_flags' AS table_name, CAST(flag_id AS BIGINT) AS key_value, CASE WHEN flag_id IS NULL THEN 'null' ELSE 'duplicate' END AS problem,
       CAST(COUNT(*) AS BIGINT) AS occurrences,
       CASE WHEN flag_id IS NOT NULL THEN (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fraud_flags x WHERE x.flag_id = g.flag_id)) = 1 END AS identical
FROM fraud_flags g GROUP BY flag_id HAVING flag_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'loan_applications' AS table_name, CAST(loan_id AS BIGINT) AS key_value, CASE WHEN loan_id IS NULL THEN 'null' ELSE 'duplicate' END AS problem,
       CAST(COUNT(*) AS BIGINT) AS occurrences,
       CASE WHEN loan_id IS NOT NULL THEN (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM loan_applications x WHERE x.loan_id = g.loan_id)) = 1 END AS identical
FROM loan_applications g GROUP BY loan_id HAVING loan_id IS NULL OR COUNT(*) > 1
