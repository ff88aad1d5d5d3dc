-- Flags per type and month: volumes, open backlog, confirmations, confirmation rate and mean score.
WITH g AS (
  SELECT flag_type, CAST(date_trunc('month', flagged_date) AS DATE) AS flag_month, COUNT(*) AS flags,
    COUNT(DISTINCT transaction_id) AS ft,
    COUNT(*) FILTER (WHERE investigation_status = 'Open') AS open,
    COUNT(*) FILTER (WHERE investigation_status = 'Cleared') AS cleared,
    COUNT(*) FILTER (WHERE investigation_status = 'Confirmed_Fraud') AS confirmed,
    CAST(SUM(risk_score) * 100 AS HUGEINT) AS rs, COUNT(risk_score) AS rn
  FROM fraud_flags GROUP BY 1, 2
)
SELECT flag_type, flag_month, CAST(flags AS BIGINT) AS flags, CAST(ft AS BIGINT) AS flagged_transactions,
  CAST(open AS BIGINT) AS open, CAST(cleared AS BIGINT) AS cleared, CAST(confirmed AS BIGINT) AS confirmed,
  CAST(flags - open - cleared - confirmed AS BIGINT) AS other_status,
  CASE WHEN confirmed + cleared > 0 THEN CAST(CAST((2 * confirmed * 10000 + confirmed + cleared) // (2 * (confirmed + cleared)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(8,2)) END AS confirmation_rate_pct,
  CASE WHEN rn > 0 THEN CAST(CAST(sign(rs) * ((2 * abs(rs) + rn) // (2 * rn)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(8,2)) END AS avg_risk_score
FROM g
