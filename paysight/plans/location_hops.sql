-- Each completed payment with the same user's previous payment's country and time (NULL times last, ties by id).
WITH p AS (
  SELECT DISTINCT t.transaction_id, w.user_id, t.transaction_date, t.country_code
  FROM wallet_transactions t JOIN wallets w ON t.sender_wallet_id = w.wallet_id JOIN users u ON w.user_id = u.user_id
  WHERE t.transaction_status = 'Completed'
)
SELECT transaction_id, user_id, transaction_date, country_code,
       LAG(country_code) OVER seq AS previous_country, LAG(transaction_date) OVER seq AS previous_transaction_date,
       CAST(epoch_us(transaction_date) - epoch_us(LAG(transaction_date) OVER seq) AS BIGINT) AS gap_microseconds
FROM p WINDOW seq AS (PARTITION BY user_id ORDER BY transaction_date ASC NULLS LAST, transaction_id)
