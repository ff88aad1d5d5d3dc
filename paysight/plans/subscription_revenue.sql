-- Paid tiers: tier price times the month component of the account age as of 2024-06-30.
SELECT user_id, account_tier,
       CAST(date_part('month', age(DATE '2024-06-30', registration_date)) AS INTEGER) AS months_active,
       CAST(CASE account_tier WHEN 'Premium' THEN 10 ELSE 25 END * date_part('month', age(DATE '2024-06-30', registration_date)) AS DECIMAL(12,2)) AS subscription_revenue
FROM users WHERE account_tier IN ('Premium', 'Business')
