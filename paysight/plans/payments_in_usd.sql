WITH payments AS (
    SELECT DISTINCT transaction_id, transaction_date, currency, amount
    FROM wallet_transactions WHERE transaction_status = 'Completed'),
quotes AS (
    SELECT currency, quoted_at, max(rate_id) AS rate_id, arg_max(usd_rate, rate_id) AS usd_rate
    FROM exchange_rates WHERE quoted_at IS NOT NULL AND usd_rate > 0 GROUP BY ALL)
SELECT transaction_id, transaction_date, p.currency, amount, rate_id, usd_rate,
       CAST(round(CAST(amount AS DECIMAL(15,2)) * usd_rate, 2) AS DECIMAL(38,2)) AS amount_usd
FROM payments p ASOF LEFT JOIN quotes q ON p.currency = q.currency AND p.transaction_date >= q.quoted_at
