-- The ten busiest sender wallets of each day by completed payments, ties included.
WITH p AS (
  SELECT DISTINCT transaction_id, sender_wallet_id, transaction_date, amount FROM wallet_transactions
  WHERE transaction_status = 'Completed' AND sender_wallet_id IS NOT NULL AND transaction_date IS NOT NULL
),
g AS (SELECT CAST(transaction_date AS DATE) AS activity_date, sender_wallet_id, COUNT(*) AS payments, SUM(amount) AS volume FROM p GROUP BY 1, 2),
r AS (SELECT *, RANK() OVER (PARTITION BY activity_date ORDER BY payments DESC) AS day_rank FROM g)
SELECT activity_date, sender_wallet_id, CAST(payments AS BIGINT) AS payments, CAST(volume AS DECIMAL(25,2)) AS volume,
       CAST(day_rank AS BIGINT) AS day_rank
FROM r WHERE day_rank <= 10
