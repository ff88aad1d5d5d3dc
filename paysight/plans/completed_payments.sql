-- Completed payments (exact status, one per id) whose sender wallet has an owner present in users.
SELECT DISTINCT t.transaction_id, t.sender_wallet_id, t.receiver_wallet_id, w.user_id, u.username, t.amount, t.currency,
       t.transaction_date, t.country_code
FROM wallet_transactions t JOIN wallets w ON t.sender_wallet_id = w.wallet_id JOIN users u ON w.user_id = u.user_id
WHERE t.transaction_status = 'Completed'
