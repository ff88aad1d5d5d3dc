-- Engagement: daily actives with the whole month's actives, stickiness, and growth against seven rows earlier.
WITH p AS (
  SELECT DISTINCT t.transaction_id, t.transaction_date, w.user_id, t.amount
  FROM wallet_transactions t JOIN wallets w ON t.sender_wallet_id = w.wallet_id
  WHERE t.transaction_status = 'Completed'
),
d AS (
  SELECT CAST(transaction_date AS DATE) AS activity_date, COUNT(DISTINCT user_id) AS dau,
         COUNT(*) AS total_transactions, SUM(amount) AS total_volume
  FROM p GROUP BY 1
),
m AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS activity_month, COUNT(DISTINCT user_id) AS mau
  FROM p GROUP BY 1
),
j AS (
  SELECT d.*, m.mau, LAG(dau, 7) OVER (ORDER BY activity_date ASC NULLS LAST) AS prev
  FROM d LEFT JOIN m ON CAST(date_trunc('month', d.activity_date) AS DATE) = m.activity_month
  
),
k AS (
  SELECT *, CAST(total_volume * 100 AS HUGEINT) AS vol_c FROM j
)
SELECT activity_date, CAST(dau AS BIGINT) AS dau, CAST(total_transactions AS BIGINT) AS total_transactions,
  CAST(total_volume AS DECIMAL(38,2)) AS daily_volume,
  CAST(CAST((2 * total_transactions * 100 + dau) // (2 * dau) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_transactions_per_user,
  CAST(CAST(sign(vol_c) * ((2 * abs(vol_c) + dau) // (2 * dau)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS avg_volume_per_user,
  CAST(mau AS BIGINT) AS mau,
  CAST(CAST((2 * dau * 10000 + mau) // (2 * mau) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS dau_mau_ratio,
  CAST(prev AS BIGINT) AS dau_7_days_ago,
  CASE WHEN prev <> 0 THEN CAST(CAST(sign(dau - prev) * ((2 * abs(dau - prev) * 10000 + prev) // (2 * prev)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END
    AS wow_growth_pct
FROM k
