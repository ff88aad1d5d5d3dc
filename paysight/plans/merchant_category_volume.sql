-- Completed merchant and bill payments per month, type and category, with distinct payers.
WITH p AS (
  SELECT DISTINCT transaction_id, transaction_date, transaction_type, merchant_category, amount, sender_wallet_id
  FROM wallet_transactions WHERE transaction_status = 'Completed' AND transaction_type IN ('Merchant', 'Bill_Payment')
),
g AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS activity_month, transaction_type, merchant_category,
    COUNT(*) AS n, SUM(amount) AS vol, COUNT(DISTINCT w.user_id) AS payers, COUNT(amount) AS nn
  FROM p LEFT JOIN wallets w ON p.sender_wallet_id = w.wallet_id GROUP BY 1, 2, 3
)
SELECT activity_month, transaction_type, merchant_category, CAST(n AS BIGINT) AS payments, CAST(vol AS DECIMAL(25,2)) AS volume,
  CAST(payers AS BIGINT) AS payers,
  CASE WHEN nn > 0 THEN CAST(CAST(sign(CAST(vol * 100 AS HUGEINT)) * ((2 * abs(CAST(vol * 100 AS HUGEINT)) + nn) // (2 * nn)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_amount
FROM g
