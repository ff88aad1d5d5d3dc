-- Monthly payments, volume and rounded FX revenue per directed cross-border corridor.
WITH p AS (
  SELECT DISTINCT transaction_id, transaction_date, amount, sender_wallet_id, receiver_wallet_id
  FROM wallet_transactions WHERE transaction_status = 'Completed'
)
SELECT su.country AS sender_country, ru.country AS receiver_country,
       CAST(date_trunc('month', p.transaction_date) AS DATE) AS activity_month,
       CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(SUM(p.amount) AS DECIMAL(25,2)) AS volume,
       CAST(ROUND(SUM(p.amount * 0.03), 2) AS DECIMAL(25,2)) AS fx_revenue
FROM p
JOIN wallets sw ON p.sender_wallet_id = sw.wallet_id JOIN users su ON sw.user_id = su.user_id
JOIN wallets rw ON p.receiver_wallet_id = rw.wallet_id JOIN users ru ON rw.user_id = ru.user_id
WHERE su.country <> ru.country
GROUP BY 1, 2, 3
