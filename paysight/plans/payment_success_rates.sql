-- Attempts and outcomes (exact statuses; everything else is other) per day, type and device.
WITH p AS (SELECT DISTINCT transaction_id, transaction_date, transaction_type, device_type, transaction_status FROM wallet_transactions),
g AS (
  SELECT CAST(transaction_date AS DATE) AS activity_date, transaction_type, device_type, COUNT(*) AS attempts,
    COUNT(*) FILTER (WHERE transaction_status = 'Completed') AS completed,
    COUNT(*) FILTER (WHERE transaction_status = 'Failed') AS failed,
    COUNT(*) FILTER (WHERE transaction_status = 'Pending') AS pending,
    COUNT(*) FILTER (WHERE transaction_status = 'Reversed') AS reversed
  FROM p GROUP BY 1, 2, 3
)
SELECT activity_date, transaction_type, device_type, CAST(attempts AS BIGINT) AS attempts, CAST(completed AS BIGINT) AS completed,
  CAST(failed AS BIGINT) AS failed, CAST(pending AS BIGINT) AS pending, CAST(reversed AS BIGINT) AS reversed,
  CAST(attempts - completed - failed - pending - reversed AS BIGINT) AS other_status,
  CAST(CAST((2 * completed * 10000 + attempts) // (2 * attempts) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(8,2)) AS success_rate_pct
FROM g
