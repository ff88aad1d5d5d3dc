-- Every location hop labelled impossible (under 4 h), suspicious (under 12 h) or normal.
WITH p AS (
  SELECT DISTINCT t.transaction_id, w.user_id, t.transaction_date, t.country_code
  FROM wallet_transactions t JOIN wallets w ON t.sender_wallet_id = w.wallet_id JOIN users u ON w.user_id = u.user_id
  WHERE t.transaction_status = 'Completed'
),
h AS (
  SELECT transaction_id, country_code, LAG(country_code) OVER seq AS prev,
         epoch_us(transaction_date) - epoch_us(LAG(transaction_date) OVER seq) AS gap
  FROM p WINDOW seq AS (PARTITION BY user_id ORDER BY transaction_date ASC NULLS LAST, transaction_id)
)
SELECT transaction_id, CASE
  WHEN prev IS NOT NULL AND country_code IS NOT NULL AND prev <> country_code AND gap < 14400000000 THEN 'Impossible Travel'
  WHEN prev IS NOT NULL AND country_code IS NOT NULL AND prev <> country_code AND gap < 43200000000 THEN 'Suspicious Travel'
  ELSE 'Normal' END AS anomaly_type
FROM h
