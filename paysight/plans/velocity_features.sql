-- Trailing-hour count and sum per completed payment's wallet, and the wallet's whole-history amount sum and count.
WITH p AS (
  SELECT DISTINCT t.transaction_id, t.sender_wallet_id, t.amount, t.transaction_date
  FROM wallet_transactions t JOIN wallets w ON t.sender_wallet_id = w.wallet_id JOIN users u ON w.user_id = u.user_id
  WHERE t.transaction_status = 'Completed'
),
framed AS (
  SELECT transaction_id, COUNT(*) OVER fr AS n, SUM(amount) OVER fr AS s
  FROM p WHERE transaction_date IS NOT NULL
  WINDOW fr AS (PARTITION BY sender_wallet_id ORDER BY transaction_date RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
  UNION ALL
  SELECT transaction_id, COUNT(*) OVER (PARTITION BY sender_wallet_id), SUM(amount) OVER (PARTITION BY sender_wallet_id)
  FROM p WHERE transaction_date IS NULL
)
SELECT p.transaction_id, p.sender_wallet_id, CAST(framed.n AS BIGINT) AS transactions_last_hour,
       CAST(framed.s AS DECIMAL(25,2)) AS amount_last_hour,
       CAST(SUM(p.amount) OVER (PARTITION BY p.sender_wallet_id) AS DECIMAL(25,2)) AS wallet_amount_sum,
       CAST(COUNT(p.amount) OVER (PARTITION BY p.sender_wallet_id) AS BIGINT) AS wallet_amount_count
FROM p JOIN framed USING (transaction_id)
