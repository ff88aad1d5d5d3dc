-- Stored balance against completed inflows minus outflows, per wallet.
WITH p AS (SELECT DISTINCT transaction_id, sender_wallet_id, receiver_wallet_id, amount FROM wallet_transactions WHERE transaction_status = 'Completed'),
i AS (SELECT receiver_wallet_id AS wallet_id, SUM(amount) AS s FROM p GROUP BY 1),
o AS (SELECT sender_wallet_id AS wallet_id, SUM(amount) AS s FROM p GROUP BY 1)
SELECT w.wallet_id, w.balance, CAST(COALESCE(i.s, 0) AS DECIMAL(25,2)) AS inflow, CAST(COALESCE(o.s, 0) AS DECIMAL(25,2)) AS outflow,
  CAST(COALESCE(i.s, 0) - COALESCE(o.s, 0) AS DECIMAL(25,2)) AS net_flow,
  CAST(w.balance - (COALESCE(i.s, 0) - COALESCE(o.s, 0)) AS DECIMAL(25,2)) AS difference
FROM wallets w LEFT JOIN i ON w.wallet_id = i.wallet_id LEFT JOIN o ON w.wallet_id = o.wallet_id
