-- Customer lifetime value as of 2024-06-30: fees, loan interest and subscriptions (month component of the age), ranked.
WITH p AS (
  SELECT DISTINCT t.transaction_id, w.user_id, t.amount
  FROM wallet_transactions t JOIN wallets w ON t.sender_wallet_id = w.wallet_id JOIN users u ON w.user_id = u.user_id
  WHERE t.transaction_status = 'Completed'
),
f AS (SELECT user_id, COUNT(*) AS n, SUM(amount) AS vol, CAST(SUM(amount) * 100 AS HUGEINT) AS vol_c FROM p GROUP BY user_id),
l AS (
  SELECT user_id, SUM(CAST(loan_amount * 100 AS HUGEINT) * CAST(interest_rate * 100 AS HUGEINT) * loan_term_months) AS prm
  FROM loan_applications WHERE loan_status IN ('Disbursed', 'Repaid') GROUP BY user_id
),
b AS (
  SELECT f.user_id, u.username, u.account_tier, u.registration_date, CAST(date_part('month', age(DATE '2024-06-30', u.registration_date)) AS INTEGER) AS months_active,
         f.n, f.vol, f.vol_c, l.prm
  FROM f JOIN users u ON f.user_id = u.user_id LEFT JOIN l ON f.user_id = l.user_id
),
c AS (
  SELECT *,
    CASE WHEN account_tier = 'Premium' THEN 10 * months_active WHEN account_tier = 'Business' THEN 25 * months_active END AS subs,
    COALESCE(vol_c, 0) * 18000 + COALESCE(prm, 0) * 10
      + COALESCE(CASE WHEN account_tier = 'Premium' THEN 10 * months_active WHEN account_tier = 'Business' THEN 25 * months_active END, 0) * CAST(120000000 AS HUGEINT) AS units
  FROM b
),
d AS (
  SELECT *, sign(units) * ((2 * abs(units) + 1200000) // 2400000) AS total_c FROM c
)
SELECT user_id, username, account_tier, registration_date, months_active,
  CAST(n AS BIGINT) AS total_transactions,
  CAST(vol AS DECIMAL(38,2)) AS total_transaction_volume,
  CAST(CAST(sign(vol_c) * ((2 * abs(vol_c) * 15 + 1000) // 2000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS transaction_fee_revenue,
  CAST(CAST(COALESCE(sign(prm) * ((2 * abs(prm) + 120000) // 240000), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS loan_interest_revenue,
  CAST(COALESCE(subs, 0) AS DECIMAL(38,2)) AS subscription_revenue,
  CAST(CAST(total_c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS total_customer_ltv,
  CASE WHEN months_active <> 0 THEN CAST(CAST(sign(total_c) * sign(months_active) * ((2 * abs(total_c) + abs(months_active)) // (2 * abs(months_active))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END
    AS avg_monthly_revenue,
  CAST(RANK() OVER (ORDER BY total_c DESC) AS BIGINT) AS customer_value_rank
FROM d
