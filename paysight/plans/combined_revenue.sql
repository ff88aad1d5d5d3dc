WITH owners AS (SELECT wallet_id, user_id FROM wallets JOIN users USING (user_id)),
fees AS (
    SELECT user_id, count(*) AS payments, sum(amount) AS volume
    FROM (SELECT DISTINCT transaction_id, sender_wallet_id, amount FROM wallet_transactions WHERE transaction_status = 'Completed') t
    JOIN owners ON wallet_id = sender_wallet_id GROUP BY 1),
interest AS (
    SELECT user_id, count(*) AS loans, sum(CAST(loan_amount * interest_rate * loan_term_months AS DECIMAL(30,4))) AS product
    FROM loan_applications WHERE loan_status IN ('Disbursed', 'Repaid') GROUP BY 1),
subscriptions AS (
    SELECT user_id, date_part('month', age(TIMESTAMP '2024-06-30', registration_date)) * CASE account_tier WHEN 'Premium' THEN 10 ELSE 25 END AS paid
    FROM users WHERE account_tier IN ('Premium', 'Business')),
-- Revenue in units of 1 / (1200 * 10^5), so that nothing is rounded before the end.
units AS (
    SELECT user_id, payments, volume, coalesce(loans, 0) AS loans,
           CAST(CAST(volume AS DECIMAL(20,2)) * 1800000 AS HUGEINT) AS fee,
           CAST(coalesce(CAST(product AS DECIMAL(28,4)), 0) * 100000 AS HUGEINT) AS booked, CAST(coalesce(paid, 0) AS HUGEINT) * 120000000 AS paid
    FROM fees LEFT JOIN interest USING (user_id) LEFT JOIN subscriptions USING (user_id)),
total AS (SELECT *, coalesce(fee, 0) + booked + paid AS whole FROM units)
SELECT user_id, payments AS total_transactions, CAST(volume AS DECIMAL(38,2)) AS total_transaction_volume,
       CAST(round(CAST(volume AS DECIMAL(25,2)) * 0.015, 2) AS DECIMAL(38,2)) AS transaction_fee_revenue, loans AS total_loans,
       CAST(sign(booked) * ((abs(booked) + 600000) // 1200000) AS DECIMAL(36,0)) * 0.01 AS loan_interest_revenue,
       CAST(paid // 120000000 AS DECIMAL(38,2)) AS subscription_revenue,
       CAST(sign(whole) * ((abs(whole) + 600000) // 1200000) AS DECIMAL(36,0)) * 0.01 AS total_customer_ltv
FROM total
