-- Per borrower: disbursed or repaid loans, principal and simple interest rounded once.
WITH l AS (
  SELECT user_id, COUNT(*) AS n, SUM(loan_amount) AS principal,
         SUM(CAST(loan_amount * 100 AS HUGEINT) * CAST(interest_rate * 100 AS HUGEINT) * loan_term_months) AS prm
  FROM loan_applications WHERE loan_status IN ('Disbursed', 'Repaid') GROUP BY user_id
)
SELECT user_id, CAST(n AS BIGINT) AS total_loans, CAST(principal AS DECIMAL(25,2)) AS total_loan_amount,
       CAST(CAST(sign(prm) * ((2 * abs(prm) + 120000) // 240000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS total_interest_revenue
FROM l
