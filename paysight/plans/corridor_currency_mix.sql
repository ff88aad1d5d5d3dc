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
mix AS (
    SELECT s.country AS sender_country, r.country AS receiver_country, d.currency, count(*) AS payments,
           sum(amount) AS volume, sum(amount_usd) AS volume_usd
    FROM dollars d JOIN (SELECT DISTINCT transaction_id, sender_wallet_id, receiver_wallet_id FROM wallet_transactions) USING (transaction_id)
    JOIN owners s ON s.wallet_id = sender_wallet_id JOIN owners r ON r.wallet_id = receiver_wallet_id
    WHERE s.country <> r.country GROUP BY 1, 2, 3),
shares AS (SELECT *, sum(volume_usd) OVER (PARTITION BY sender_country, receiver_country) AS corridor FROM mix)
SELECT sender_country, receiver_country, currency, payments, CAST(volume AS DECIMAL(25,2)) AS volume,
       CAST(volume_usd AS DECIMAL(38,2)) AS volume_usd,
       -- Rounded half away from zero in whole numbers, since a decimal quotient is not exact.
       CASE WHEN corridor <> 0 THEN CAST(sign(volume_usd) * sign(corridor)
            * ((CAST(abs(volume_usd) * 100 AS HUGEINT) * 20000 + CAST(abs(corridor) * 100 AS HUGEINT))
               // (CAST(abs(corridor) * 100 AS HUGEINT) * 2)) AS DECIMAL(36,0)) * 0.01 END AS share_pct,
       CAST(round(CAST(volume_usd AS DECIMAL(25,2)) * 0.03, 2) AS DECIMAL(38,2)) AS fx_revenue_usd
FROM shares
