-- Per paying user: completed payments, exact volume, 1.5% fee (5 places) and last payment time.
WITH p AS (
  SELECT DISTINCT t.transaction_id, w.user_id, t.amount, t.transaction_date
  FROM wallet_transactions t JOIN wallets w ON t.sender_wallet_id = w.wallet_id JOIN users u ON w.user_id = u.user_id
  WHERE t.transaction_status = 'Completed'
)
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS total_transactions,
       CAST(SUM(amount) AS DECIMAL(25,2)) AS total_transaction_volume,
       CAST(SUM(amount) * 0.015 AS DECIMAL(28,5)) AS transaction_fee_revenue,
       MAX(transaction_date) AS last_transaction_date
FROM p GROUP BY user_id
