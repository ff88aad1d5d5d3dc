WITH payments AS (
    SELECT DISTINCT transaction_id, transaction_date, currency, amount
    FROM wallet_transactions WHERE transaction_status = 'Completed'),
quotes AS (
    SELECT currency, quoted_at, max(rate_id) AS rate_id, arg_max(usd_rate, rate_id) AS usd_rate
    FROM exchange_rates WHERE quoted_at IS NOT NULL AND usd_rate > 0 GROUP BY ALL),
dollars AS (
    SELECT transaction_id, transaction_date, p.currency, amount, rate_id, usd_rate,
           CAST(round(CAST(amount AS DECIMAL(15,2)) * usd_rate, 2) AS DECIMAL(38,2)) AS amount_usd
    FROM payments p ASOF LEFT JOIN quotes q ON p.currency = q.currency AND p.transaction_date >= q.quoted_at),
owners AS (SELECT wallet_id, country FROM wallets JOIN users USING (user_id)),
sent AS (
    SELECT d.*, s.country <> r.country AS abroad
    FROM dollars d JOIN (SELECT DISTINCT transaction_id, sender_wallet_id, receiver_wallet_id FROM wallet_transactions) USING (transaction_id)
    JOIN owners s ON s.wallet_id = sender_wallet_id LEFT JOIN owners r ON r.wallet_id = receiver_wallet_id),
months AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS activity_month, count(*) AS payments,
           count(*) FILTER (amount_usd IS NULL) AS unconverted_payments,
           coalesce(sum(amount_usd), 0) AS volume, coalesce(sum(amount_usd) FILTER (abroad), 0) AS crossed
    FROM sent GROUP BY 1)
SELECT activity_month, payments, unconverted_payments, CAST(volume AS DECIMAL(38,2)) AS volume_usd,
       CAST(round(CAST(volume AS DECIMAL(25,2)) * 0.015, 2) AS DECIMAL(38,2)) AS fee_revenue_usd,
       CAST(round(CAST(crossed AS DECIMAL(25,2)) * 0.03, 2) AS DECIMAL(38,2)) AS fx_revenue_usd,
       CAST(round(CAST(volume AS DECIMAL(25,2)) * 0.015 + CAST(crossed AS DECIMAL(25,2)) * 0.030, 2) AS DECIMAL(38,2)) AS total_revenue_usd
FROM months
