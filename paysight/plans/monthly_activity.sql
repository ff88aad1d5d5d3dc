-- Per calendar month: distinct owners of the sender wallets of completed payments.
WITH p AS (
  SELECT DISTINCT t.transaction_id, CAST(date_trunc('month', t.transaction_date) AS DATE) AS m, w.user_id
  FROM wallet_transactions t JOIN wallets w ON t.sender_wallet_id = w.wallet_id
  WHERE t.transaction_status = 'Completed'
)
SELECT m AS activity_month, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS mau FROM p GROUP BY m
