-- Directed cross-border corridors between the owners' home countries:
-- count, volume, mean, FX revenue and rate, first/last time, rank by volume.
WITH p AS (
  SELECT DISTINCT transaction_id, transaction_date, amount, sender_wallet_id, receiver_wallet_id
  FROM wallet_transactions WHERE transaction_status = 'Completed'
),
r AS (
  SELECT su.country AS sc, ru.country AS rc, p.amount, p.transaction_date
  FROM p
  JOIN wallets sw ON p.sender_wallet_id = sw.wallet_id JOIN users su ON sw.user_id = su.user_id
  JOIN wallets rw ON p.receiver_wallet_id = rw.wallet_id JOIN users ru ON rw.user_id = ru.user_id
  WHERE su.country <> ru.country
),
c AS (
  SELECT sc, rc, COUNT(*) AS n, SUM(amount) AS vol, COUNT(amount) AS nn,
         CAST(SUM(amount) * 100 AS HUGEINT) AS vol_c,
         MIN(transaction_date) AS first_transaction, MAX(transaction_date) AS last_transaction
  FROM r GROUP BY sc, rc
)
SELECT sc || ' → ' || rc AS corridor,
       CAST(n AS BIGINT) AS transaction_count,
       CAST(vol AS DECIMAL(38,2)) AS total_volume,
       CASE WHEN nn > 0 THEN CAST(CAST(sign(vol_c) * ((2 * abs(vol_c) + nn) // (2 * nn)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END
         AS avg_transaction_amount,
       CAST(CAST(sign(vol_c) * ((2 * abs(vol_c) * 3 + 100) // 200) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS fx_revenue,
       CASE WHEN vol IS NOT NULL THEN CAST(3.00 AS DECIMAL(38,2)) END AS fx_revenue_rate_pct,
       first_transaction, last_transaction,
       CAST(RANK() OVER (ORDER BY vol DESC NULLS FIRST) AS BIGINT) AS corridor_rank
FROM c
