-- Transactions (any status, one per id) each known applicant sent from 90 days before the application onward.
WITH a AS (SELECT la.loan_id, la.user_id, la.application_date FROM loan_applications la JOIN users u ON la.user_id = u.user_id),
tx AS (SELECT DISTINCT transaction_id, sender_wallet_id, transaction_date FROM wallet_transactions)
SELECT a.loan_id, a.user_id, CAST(COUNT(DISTINCT tx.transaction_id) AS BIGINT) AS transaction_count_last_90_days
FROM a LEFT JOIN wallets w ON w.user_id = a.user_id
LEFT JOIN tx ON tx.sender_wallet_id = w.wallet_id AND tx.transaction_date >= a.application_date - INTERVAL 90 DAY
GROUP BY a.loan_id, a.user_id
