-- Share of each registration-month cohort sending a completed payment in each later month.
WITH c AS (SELECT user_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort_month FROM users WHERE registration_date IS NOT NULL),
s AS (SELECT cohort_month, COUNT(*) AS size FROM c GROUP BY 1),
a AS (
  SELECT DISTINCT w.user_id, CAST(date_trunc('month', t.transaction_date) AS DATE) AS m
  FROM wallet_transactions t JOIN wallets w ON t.sender_wallet_id = w.wallet_id JOIN users u ON w.user_id = u.user_id
  WHERE t.transaction_status = 'Completed' AND t.transaction_date IS NOT NULL
),
g AS (
  SELECT c.cohort_month, CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER) AS months_since,
         COUNT(DISTINCT a.user_id) AS active
  FROM a JOIN c ON a.user_id = c.user_id GROUP BY 1, 2
)
SELECT g.cohort_month, months_since, CAST(s.size AS BIGINT) AS cohort_size, CAST(active AS BIGINT) AS active_users,
  CAST(CAST((2 * active * 10000 + s.size) // (2 * s.size) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(8,2)) AS retention_pct
FROM g JOIN s ON g.cohort_month = s.cohort_month WHERE months_since >= 0
