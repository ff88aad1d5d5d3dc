-- Count, size and sum points, total score and category of every completed payment, zero scores included.
WITH p AS (
  SELECT DISTINCT t.transaction_id, t.sender_wallet_id, t.amount, t.transaction_date
  FROM wallet_transactions t JOIN wallets w ON t.sender_wallet_id = w.wallet_id JOIN users u ON w.user_id = u.user_id
  WHERE t.transaction_status = 'Completed'
),
framed AS (
  SELECT transaction_id, COUNT(*) OVER fr AS n, SUM(amount) OVER fr AS s
  FROM p WHERE transaction_date IS NOT NULL
  WINDOW fr AS (PARTITION BY sender_wallet_id ORDER BY transaction_date RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
  UNION ALL
  SELECT transaction_id, COUNT(*) OVER (PARTITION BY sender_wallet_id), SUM(amount) OVER (PARTITION BY sender_wallet_id)
  FROM p WHERE transaction_date IS NULL
),
f AS (
  SELECT p.transaction_id, p.amount, framed.n, framed.s,
         SUM(p.amount) OVER (PARTITION BY p.sender_wallet_id) AS ws, COUNT(p.amount) OVER (PARTITION BY p.sender_wallet_id) AS wc
  FROM p JOIN framed USING (transaction_id)
),
pts AS (
  SELECT transaction_id,
    CASE WHEN n > 10 THEN 30 WHEN n > 5 THEN 20 WHEN n > 3 THEN 10 ELSE 0 END AS count_points,
    CASE WHEN wc > 0 AND amount * wc > 5 * ws THEN 30 WHEN wc > 0 AND amount * wc > 3 * ws THEN 20
         WHEN wc > 0 AND amount * wc > 2 * ws THEN 10 ELSE 0 END AS size_points,
    CASE WHEN s > 10000 THEN 25 WHEN s > 5000 THEN 15 ELSE 0 END AS sum_points
  FROM f
)
SELECT transaction_id, CAST(count_points AS INTEGER) AS count_points, CAST(size_points AS INTEGER) AS size_points,
       CAST(sum_points AS INTEGER) AS sum_points, CAST(count_points + size_points + sum_points AS INTEGER) AS risk_score,
       CASE WHEN count_points + size_points + sum_points >= 50 THEN 'High Risk - Block'
            WHEN count_points + size_points + sum_points >= 30 THEN 'Medium Risk - Review'
            WHEN count_points + size_points + sum_points >= 15 THEN 'Low Risk - Monitor' ELSE 'Normal' END AS risk_category
FROM pts
