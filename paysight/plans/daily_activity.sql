-- Per calendar day: distinct owners of the sender wallets, payments and volume.
WITH p AS (
  SELECT DISTINCT t.transaction_id, CAST(t.transaction_date AS DATE) AS d, w.user_id, t.amount
  FROM wallet_transactions t JOIN wallets w ON t.sender_wallet_id = w.wallet_id
  WHERE t.transaction_status = 'Completed'
)
SELECT d AS activity_date, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(COUNT(*) AS BIGINT) AS total_transactions, CAST(SUM(amount) AS DECIMAL(25,2)) AS total_volume
FROM p GROUP BY d
