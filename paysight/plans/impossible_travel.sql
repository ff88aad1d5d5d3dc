-- Impossible travel: per user, by time (NULL times last, ties by id), a payment
-- from another country than the previous one under 4 h (impossible) or 12 h (suspicious).
WITH p AS (
  SELECT DISTINCT t.transaction_id, w.user_id, u.username, t.amount, t.transaction_date, t.country_code
  FROM wallet_transactions t
  JOIN wallets w ON t.sender_wallet_id = w.wallet_id
  JOIN users u ON w.user_id = u.user_id
  WHERE t.transaction_status = 'Completed'
),
h AS (
  SELECT *,
    LAG(country_code) OVER seq AS previous_country,
    epoch_us(transaction_date) - epoch_us(LAG(transaction_date) OVER seq) AS gap
  FROM p
  WINDOW seq AS (PARTITION BY user_id ORDER BY transaction_date ASC NULLS LAST, transaction_id)
),
l AS (
  SELECT *, CASE
    WHEN previous_country IS NOT NULL AND country_code IS NOT NULL AND previous_country <> country_code AND gap < 14400000000 THEN 'Impossible Travel'
    WHEN previous_country IS NOT NULL AND country_code IS NOT NULL AND previous_country <> country_code AND gap < 43200000000 THEN 'Suspicious Travel'
    ELSE 'Normal' END AS anomaly_type
  FROM h
)
SELECT transaction_id, username, transaction_date, previous_country, country_code AS current_country,
       CAST(CAST(sign(gap) * ((2 * abs(CAST(gap AS HUGEINT)) * 100 + 3600000000) // 7200000000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
         AS hours_between_transactions,
       amount, anomaly_type
FROM l
WHERE anomaly_type <> 'Normal'
