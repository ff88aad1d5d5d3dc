WITH payments AS (
    SELECT DISTINCT transaction_id, sender_wallet_id, receiver_wallet_id, transaction_date, amount
    FROM wallet_transactions WHERE transaction_status = 'Completed'),
entries AS (
    SELECT sender_wallet_id AS wallet_id, transaction_id, 'Debit' AS direction, transaction_date, -amount AS entry_amount, 0 AS turn
    FROM payments
    UNION ALL
    SELECT receiver_wallet_id, transaction_id, 'Credit', transaction_date, amount, 1 FROM payments)
SELECT wallet_id, row_number() OVER own AS entry_number, transaction_id, direction, transaction_date, entry_amount,
       CAST(coalesce(sum(entry_amount) OVER own, 0) AS DECIMAL(25,2)) AS running_flow
FROM entries JOIN wallets USING (wallet_id)
WINDOW own AS (PARTITION BY wallet_id ORDER BY transaction_date NULLS LAST, transaction_id, turn ROWS UNBOUNDED PRECEDING)
