-- Velocity risk: completed payments (one per id) of owned wallets, scored on
-- trailing-hour count and sum and on size against the whole-history wallet mean.
WITH p AS (
  SELECT DISTINCT t.transaction_id, t.sender_wallet_id, u.username, t.amount, t.transaction_date
  FROM wallet_transactions t
  JOIN wallets w ON t.sender_wallet_id = w.wallet_id
  JOIN users u ON w.user_id = u.user_id
  WHERE t.transaction_status = 'Completed'
),
framed AS (
  SELECT transaction_id,
         COUNT(*) OVER fr AS n, SUM(amount) OVER fr AS s
  FROM p WHERE transaction_date IS NOT NULL
  WINDOW fr AS (PARTITION BY sender_wallet_id ORDER BY transaction_date
                RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
  UNION ALL
  SELECT transaction_id,
         COUNT(*) OVER (PARTITION BY sender_wallet_id), SUM(amount) OVER (PARTITION BY sender_wallet_id)
  FROM p WHERE transaction_date IS NULL
),
f AS (
  SELECT p.*, framed.n, framed.s,
         SUM(p.amount) OVER (PARTITION BY p.sender_wallet_id) AS ws,
         COUNT(p.amount) OVER (PARTITION BY p.sender_wallet_id) AS wc
  FROM p JOIN framed USING (transaction_id)
),
r AS (
  SELECT *,
    (CASE WHEN n > 10 THEN 30 WHEN n > 5 THEN 20 WHEN n > 3 THEN 10 ELSE 0 END)
  + (CASE WHEN wc > 0 AND amount * wc > 5 * ws THEN 30
          WHEN wc > 0 AND amount * wc > 3 * ws THEN 20
          WHEN wc > 0 AND amount * wc > 2 * ws THEN 10 ELSE 0 END)
  + (CASE WHEN s > 10000 THEN 25 WHEN s > 5000 THEN 15 ELSE 0 END) AS risk_score,
    CAST(ws * 100 AS HUGEINT) AS ws_cents
  FROM f
)
SELECT transaction_id, username, amount, transaction_date,
       CAST(n AS BIGINT) AS transactions_last_hour,
       CAST(s AS DECIMAL(38,2)) AS amount_last_hour,
       CASE WHEN wc > 0 THEN CAST(CAST(sign(ws_cents) * ((2 * abs(ws_cents) + wc) // (2 * wc)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END
         AS user_avg_transaction,
       CAST(risk_score AS INTEGER) AS risk_score,
       CASE WHEN risk_score >= 50 THEN 'High Risk - Block'
            WHEN risk_score >= 30 THEN 'Medium Risk - Review'
            WHEN risk_score >= 15 THEN 'Low Risk - Monitor'
            ELSE 'Normal' END AS risk_category
FROM r
WHERE risk_score > 0
