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
ends AS (
    SELECT sender_wallet_id AS wallet_id, 1 AS sent, amount_usd
    FROM dollars JOIN (SELECT DISTINCT transaction_id, sender_wallet_id FROM wallet_transactions) USING (transaction_id)
    UNION ALL
    SELECT receiver_wallet_id, 0, amount_usd
    FROM dollars JOIN (SELECT DISTINCT transaction_id, receiver_wallet_id FROM wallet_transactions) USING (transaction_id)),
flows AS (
    SELECT w.currency, count(*) FILTER (sent = 1) AS sent_payments, sum(amount_usd) FILTER (sent = 1) AS sent_usd,
           count(*) FILTER (sent = 0) AS received_payments, sum(amount_usd) FILTER (sent = 0) AS received_usd
    FROM ends JOIN wallets w USING (wallet_id) GROUP BY 1),
held AS (SELECT currency, count(*) AS wallets, CAST(sum(balance) AS DECIMAL(25,2)) AS balance FROM wallets GROUP BY 1),
latest AS (
    SELECT currency, arg_max(usd_rate, quoted_at) AS usd_rate FROM quotes WHERE quoted_at < TIMESTAMP '2024-07-01' GROUP BY 1)
SELECT h.currency, wallets, balance, CAST(round(CAST(balance AS DECIMAL(20,2)) * usd_rate, 2) AS DECIMAL(38,2)) AS balance_usd,
       coalesce(sent_payments, 0) AS sent_payments, CAST(coalesce(sent_usd, 0) AS DECIMAL(38,2)) AS sent_volume_usd,
       coalesce(received_payments, 0) AS received_payments, CAST(coalesce(received_usd, 0) AS DECIMAL(38,2)) AS received_volume_usd
FROM held h LEFT JOIN flows f ON h.currency IS NOT DISTINCT FROM f.currency LEFT JOIN latest l ON h.currency = l.currency
