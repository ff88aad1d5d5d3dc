-- Non-NULL references with no parent row, with the number of child rows holding each value.
SELECT 'wallets' AS child_table, 'user_id' AS child_column, CAST(user_id AS BIGINT) AS key_value, 'users' AS parent_table, CAST(COUNT(*) AS BIGINT) AS child_rows
FROM wallets WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL
SELECT 'wallet_transactions' AS child_table, 'sender_wallet_id' AS child_column, CAST(sender_wallet_id AS BIGINT) AS key_value, 'wallets' AS parent_table, CAST(COUNT(*) AS BIGINT) AS child_rows
FROM wallet_transactions WHERE sender_wallet_id IS NOT NULL AND sender_wallet_id NOT IN (SELECT wallet_id FROM wallets WHERE wallet_id IS NOT NULL) GROUP BY sender_wallet_id
UNION ALL
SELECT 'wallet_transactions' AS child_table, 'receiver_wallet_id' AS child_column, CAST(receiver_wallet_id AS BIGINT) AS key_value, 'wallets' AS parent_table, CAST(COUNT(*) AS BIGINT) AS child_rows
FROM wallet_transactions WHERE receiver_wallet_id IS NOT NULL AND receiver_wallet_id NOT IN (SELECT wallet_id FROM wallets WHERE wallet_id IS NOT NULL) GROUP BY receiver_wallet_id
UNION ALL
SELECT 'fraud_flags' AS child_table, 'transaction_id' AS child_column, CAST(transaction_id AS BIGINT) AS key_value, 'wallet_transactions' AS parent_table, CAST(COUNT(*) AS BIGINT) AS child_rows
FROM fraud_flags WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM wallet_transactions WHERE transaction_id IS NOT NULL) GROUP BY transaction_id
UNION ALL
SELECT 'loan_applications' AS child_table, 'user_id' AS child_column, CAST(user_id AS BIGINT) AS key_value, 'users' AS parent_table, CAST(COUNT(*) AS BIGINT) AS child_rows
FROM loan_applications WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) GROUP BY user_id
