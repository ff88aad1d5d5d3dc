WITH payments AS (
    SELECT DISTINCT transaction_id, sender_wallet_id, receiver_wallet_id, transaction_date, currency, amount
    FROM wallet_transactions
    WHERE transaction_status = 'Completed' AND transaction_date IS NOT NULL AND amount IS NOT NULL),
quotes AS (
    SELECT currency, quoted_at, CAST(arg_max(usd_rate, rate_id) * 100000000 AS HUGEINT) AS rate
    FROM exchange_rates WHERE quoted_at IS NOT NULL AND usd_rate > 0 GROUP BY ALL),
sides AS (
    SELECT sender_wallet_id AS wallet_id, -1 AS sign, * FROM payments
    UNION ALL SELECT receiver_wallet_id, 1, * FROM payments),
moves AS (
    SELECT s.wallet_id, sign, transaction_date, s.currency AS paid_in, w.currency AS held_in, CAST(amount * 100 AS HUGEINT) AS cents
    FROM sides s JOIN wallets w USING (wallet_id)),
priced AS (
    SELECT m.*, p.rate AS paid_rate, h.rate AS held_rate
    FROM moves m ASOF LEFT JOIN quotes p ON m.paid_in = p.currency AND m.transaction_date >= p.quoted_at
    ASOF LEFT JOIN quotes h ON m.held_in = h.currency AND m.transaction_date >= h.quoted_at),
flows AS (
    SELECT wallet_id, CAST(transaction_date AS DATE) AS date,
           sum(sign * CASE WHEN paid_in IS NOT DISTINCT FROM held_in THEN cents
                           ELSE sign(cents) * ((2 * abs(cents) * paid_rate + held_rate) // (2 * held_rate)) END) AS cents
    FROM priced GROUP BY ALL),
dates AS (SELECT CAST(range AS DATE) AS balance_date FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY)),
balances AS (
    SELECT balance_date, w.wallet_id, any_value(currency) AS currency,
           CAST(any_value(balance) * 100 AS HUGEINT) - coalesce(sum(f.cents), 0) AS cents
    FROM dates CROSS JOIN wallets w
    LEFT JOIN flows f ON f.wallet_id = w.wallet_id AND f.date > balance_date AND f.date <= DATE '2024-06-30'
    WHERE balance IS NOT NULL GROUP BY balance_date, w.wallet_id)
SELECT balance_date, currency,
       CAST(CAST(coalesce(sum(cents) FILTER (cents > 0), 0) AS DECIMAL(34,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2)) AS customer_funds,
       CAST(CAST(coalesce(sum(cents) FILTER (cents < 0), 0) AS DECIMAL(34,0)) * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2)) AS overdrafts,
       count(*) FILTER (cents < 0) AS overdrawn_wallets
FROM balances GROUP BY balance_date, currency
