-- Users, active users, paying users and completed volume per KYC status, with share of all volume.
WITH p AS (
  SELECT DISTINCT t.transaction_id, w.user_id, t.amount
  FROM wallet_transactions t JOIN wallets w ON t.sender_wallet_id = w.wallet_id JOIN users u ON w.user_id = u.user_id
  WHERE t.transaction_status = 'Completed'
),
pu AS (SELECT user_id, SUM(amount) AS vol FROM p GROUP BY user_id),
tot AS (SELECT CAST(SUM(amount) * 100 AS HUGEINT) AS t FROM p),
g AS (
  SELECT u.kyc_status, COUNT(*) AS users, COUNT(*) FILTER (WHERE u.is_active) AS active_users,
         COUNT(pu.user_id) AS paying_users, SUM(pu.vol) AS vol
  FROM users u LEFT JOIN pu ON u.user_id = pu.user_id GROUP BY u.kyc_status
)
SELECT kyc_status, CAST(users AS BIGINT) AS users, CAST(active_users AS BIGINT) AS active_users,
  CAST(paying_users AS BIGINT) AS paying_users, CAST(vol AS DECIMAL(25,2)) AS completed_volume,
  CASE WHEN tot.t <> 0 THEN CAST(CAST(sign(CAST(vol * 100 AS HUGEINT)) * sign(tot.t) * ((2 * abs(CAST(vol * 100 AS HUGEINT)) * 10000 + abs(tot.t)) // (2 * abs(tot.t))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(8,2)) END
    AS volume_share_pct
FROM g, tot
