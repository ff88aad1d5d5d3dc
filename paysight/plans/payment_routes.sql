-- Each completed payment between two known users, with both home countries,
-- domestic or cross-border category and 3% FX revenue on cross-border ones.
WITH p AS (
  SELECT DISTINCT transaction_id, transaction_date, amount, sender_wallet_id, receiver_wallet_id
  FROM wallet_transactions WHERE transaction_status = 'Completed'
)
SELECT p.transaction_id, p.transaction_date, p.amount,
       su.user_id AS sender_user_id, su.country AS sender_country,
       ru.user_id AS receiver_user_id, ru.country AS receiver_country,
       CASE WHEN su.country <> ru.country THEN 'Cross-Border' ELSE 'Domestic' END AS transaction_category,
       CAST(CASE WHEN su.country <> ru.country THEN p.amount * 0.03 ELSE 0 END AS DECIMAL(18,4)) AS fx_revenue
FROM p
JOIN wallets sw ON p.sender_wallet_id = sw.wallet_id
JOIN users su ON sw.user_id = su.user_id
JOIN wallets rw ON p.receiver_wallet_id = rw.wallet_id
JOIN users ru ON rw.user_id = ru.user_id
