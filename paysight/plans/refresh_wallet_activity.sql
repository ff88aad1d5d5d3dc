-- Each wallet's latest completed payment date as sender or receiver, or its stored date when it has none.
WITH p AS (SELECT DISTINCT transaction_id, sender_wallet_id, receiver_wallet_id, transaction_date FROM wallet_transactions
           WHERE transaction_status = 'Completed' AND transaction_date IS NOT NULL),
e AS (SELECT sender_wallet_id AS wallet_id, transaction_date FROM p UNION ALL SELECT receiver_wallet_id, transaction_date FROM p),
a AS (SELECT wallet_id, CAST(MAX(transaction_date) AS DATE) AS d FROM e WHERE wallet_id IS NOT NULL GROUP BY wallet_id)
SELECT w.wallet_id, COALESCE(a.d, w.last_transaction_date) AS last_transaction_date,
       (a.d IS NOT NULL AND a.d IS DISTINCT FROM w.last_transaction_date) AS changed
FROM wallets w LEFT JOIN a ON w.wallet_id = a.wallet_id
