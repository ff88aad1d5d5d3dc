WITH payments AS (
    SELECT DISTINCT transaction_id, ip_address, transaction_date AS made_at, user_id
    FROM wallet_transactions t JOIN wallets w ON w.wallet_id = t.sender_wallet_id JOIN users USING (user_id)
    WHERE ip_address IS NOT NULL AND transaction_date IS NOT NULL),
hours AS (
    SELECT a.ip_address, a.made_at, count(DISTINCT b.user_id) AS members, count(DISTINCT b.transaction_id) AS payments
    FROM payments a JOIN payments b ON b.ip_address = a.ip_address AND b.made_at BETWEEN a.made_at AND a.made_at + INTERVAL 1 HOUR
    GROUP BY a.ip_address, a.made_at),
peaks AS (SELECT * FROM hours QUALIFY row_number() OVER (PARTITION BY ip_address ORDER BY members DESC, made_at) = 1)
SELECT ip_address, members AS peak_users, p.made_at AS peak_start, p.payments AS peak_payments,
       count(DISTINCT user_id) AS total_users, count(*) AS total_payments
FROM peaks p JOIN payments q USING (ip_address) GROUP BY ALL
