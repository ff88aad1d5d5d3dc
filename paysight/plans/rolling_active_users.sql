WITH payments AS (
    SELECT CAST(transaction_date AS DATE) AS day, w.user_id
    FROM (SELECT DISTINCT transaction_id, sender_wallet_id, transaction_date FROM wallet_transactions
          WHERE transaction_status = 'Completed' AND transaction_date IS NOT NULL) t
    JOIN wallets w ON w.wallet_id = t.sender_wallet_id),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS activity_date FROM payments)
SELECT activity_date, count(DISTINCT user_id) FILTER (day = activity_date) AS active_1d,
       count(DISTINCT user_id) FILTER (day > activity_date - 7) AS active_7d, count(DISTINCT user_id) AS active_28d
FROM days JOIN payments ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
