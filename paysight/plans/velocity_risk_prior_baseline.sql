-- Velocity risk with the size factor against the mean of the wallet's strictly
-- earlier payments (NULL for the first payment and for NULL times).
WITH p AS (
  SELECT DISTINCT t.transaction_id, t.sender_wallet_id, u.username, t.amount, t.transaction_date
  FROM wallet_transactions t
  JOIN wallets w ON t.sender_wallet_id = w.wallet_id
  JOIN users u ON w.user_id = u.user_id
  WHERE t.transaction_status = 'Completed'
),
framed AS (
  SELECT transaction_id,
         COUNT(*) OVER fr AS n, SUM(amount) OVER fr AS s,
         COALESCE(SUM(amount) OVER upto, 0) - COALESCE(SUM(amount) OVER peers, 0) AS ps,
         COUNT(amount) OVER upto - COUNT(amount) OVER peers AS pc
  FROM p WHERE transaction_date IS NOT NULL
  WINDOW fr AS (PARTITION BY sender_wallet_id ORDER BY transaction_date
                RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW),
         upto AS (PARTITION BY sender_wallet_id ORDER BY transaction_date
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         peers AS (PARTITION BY sender_wallet_id, transaction_date)
  UNION ALL
  SELECT transaction_id,
         COUNT(*) OVER (PARTITION BY sender_wallet_id), SUM(amount) OVER (PARTITION BY sender_wallet_id),
         NULL, NULL
  FROM p WHERE transaction_date IS NULL
),
r AS (
  SELECT p.*, framed.n, framed.s, framed.ps, framed.pc,
    (CASE WHEN n > 10 THEN 30 WHEN n > 5 THEN 20 WHEN n > 3 THEN 10 ELSE 0 END)
  + (CASE WHEN pc > 0 AND amount * pc > 5 * ps THEN 30
          WHEN pc > 0 AND amount * pc > 3 * ps THEN 20
          WHEN pc > 0 AND amount * pc > 2 * ps THEN 10 ELSE 0 END)
  + (CASE WHEN s > 10000 THEN 25 WHEN s > 5000 THEN 15 ELSE 0 END) AS risk_score,
    CAST(ps * 100 AS HUGEINT) AS ps_cents
  FROM p JOIN framed USING (transaction_id)
)
SELECT transaction_id, username, amount, transaction_date,
       CAST(n AS BIGINT) AS transactions_last_hour,
       CAST(s AS DECIMAL(38,2)) AS amount_last_hour,
       CASE WHEN pc > 0 THEN CAST(CAST(sign(ps_cents) * ((2 * abs(ps_cents) + pc) // (2 * pc)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END
         AS user_avg_transaction,
       CAST(risk_score AS INTEGER) AS risk_score,
       CASE WHEN risk_score >= 50 THEN 'High Risk - Block'
            WHEN risk_score >= 30 THEN 'Medium Risk - Review'
            WHEN risk_score >= 15 THEN 'Low Risk - Monitor'
            ELSE 'Normal' END AS risk_category
FROM r
WHERE risk_score > 0
