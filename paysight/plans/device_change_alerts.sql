-- Completed payments from another device type than the user's previous payment less than 24 hours earlier.
WITH p AS (
  SELECT DISTINCT t.transaction_id, w.user_id, t.transaction_date, t.device_type
  FROM wallet_transactions t JOIN wallets w ON t.sender_wallet_id = w.wallet_id JOIN users u ON w.user_id = u.user_id
  WHERE t.transaction_status = 'Completed'
),
h AS (
  SELECT *, LAG(device_type) OVER seq AS previous_device,
         epoch_us(transaction_date) - epoch_us(LAG(transaction_date) OVER seq) AS gap
  FROM p WINDOW seq AS (PARTITION BY user_id ORDER BY transaction_date ASC NULLS LAST, transaction_id)
)
SELECT transaction_id, user_id, transaction_date, previous_device, device_type AS current_device, CAST(gap AS BIGINT) AS gap_microseconds
FROM h WHERE previous_device IS NOT NULL AND device_type IS NOT NULL AND previous_device <> device_type AND gap < 86400000000
