-- Users whose KYC status is not exactly Verified who still send completed payments.
WITH p AS (
  SELECT DISTINCT t.transaction_id, w.user_id, t.amount, t.transaction_date
  FROM wallet_transactions t JOIN wallets w ON t.sender_wallet_id = w.wallet_id JOIN users u ON w.user_id = u.user_id
  WHERE t.transaction_status = 'Completed'
)
SELECT p.user_id, u.kyc_status, CAST(COUNT(*) AS BIGINT) AS payments, CAST(SUM(amount) AS DECIMAL(25,2)) AS volume,
       MIN(transaction_date) AS first_payment, MAX(transaction_date) AS last_payment
FROM p JOIN users u ON p.user_id = u.user_id
WHERE u.kyc_status IS DISTINCT FROM 'Verified'
GROUP BY p.user_id, u.kyc_status
