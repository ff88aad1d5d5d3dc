-- Loan book per application month and status: count, principal, booked interest, mean rate and credit score.
WITH g AS (
  SELECT CAST(date_trunc('month', application_date) AS DATE) AS application_month, loan_status,
    COUNT(*) AS n, SUM(loan_amount) AS principal,
    SUM(CAST(loan_amount * 100 AS HUGEINT) * CAST(interest_rate * 100 AS HUGEINT) * loan_term_months) AS prm,
    CAST(SUM(interest_rate) * 100 AS HUGEINT) AS rate_c, COUNT(interest_rate) AS rate_n,
    CAST(SUM(credit_score) AS HUGEINT) AS cs, COUNT(credit_score) AS cs_n
  FROM loan_applications GROUP BY 1, 2
)
SELECT application_month, loan_status, CAST(n AS BIGINT) AS applications, CAST(principal AS DECIMAL(25,2)) AS total_principal,
  CAST(CAST(sign(prm) * ((2 * abs(prm) + 120000) // 240000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS booked_interest,
  CASE WHEN rate_n > 0 THEN CAST(CAST(sign(rate_c) * ((2 * abs(rate_c) + rate_n) // (2 * rate_n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(8,2)) END AS avg_interest_rate,
  CASE WHEN cs_n > 0 THEN CAST(CAST(sign(cs) * ((2 * abs(cs) * 100 + cs_n) // (2 * cs_n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(8,2)) END AS avg_credit_score
FROM g
