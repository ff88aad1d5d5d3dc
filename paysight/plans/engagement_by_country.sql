-- Monthly active paying users, payments and volume per home country as stored.
WITH p AS (
  SELECT DISTINCT t.transaction_id, w.user_id, t.amount, t.transaction_date
  FROM wallet_transactions t JOIN wallets w ON t.sender_wallet_id = w.wallet_id JOIN users u ON w.user_id = u.user_id
  WHERE t.transaction_status = 'Completed'
)
SELECT CAST(date_trunc('month', p.transaction_date) AS DATE) AS activity_month, u.country,
  CAST(COUNT(DISTINCT p.user_id) AS BIGINT) AS mau, CAST(COUNT(*) AS BIGINT) AS payments, CAST(SUM(p.amount) AS DECIMAL(25,2)) AS volume
FROM p JOIN users u ON p.user_id = u.user_id GROUP BY 1, 2
