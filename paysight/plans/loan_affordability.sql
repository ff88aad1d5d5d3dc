-- Debt-to-income, monthly payment and payment-to-income of every application; NULL on a zero divisor.
WITH k AS (
  SELECT loan_id, loan_term_months AS m,
    CAST(loan_amount * 100 AS HUGEINT) AS pc, CAST(monthly_income * 100 AS HUGEINT) AS ic,
    CAST(loan_amount * 100 AS HUGEINT) * (120000 + CAST(interest_rate * 100 AS HUGEINT) * loan_term_months) AS repay
  FROM loan_applications
),
q AS (SELECT *, NULLIF(ic * m, 0) AS dden, NULLIF(12000000 * CAST(m AS HUGEINT), 0) AS mden, NULLIF(120000 * CAST(m AS HUGEINT) * ic, 0) AS pden FROM k)
SELECT loan_id,
  CAST(CAST(sign(pc) * sign(dden) * ((2 * abs(pc) * 10000 + abs(dden)) // (2 * abs(dden))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS dti_ratio_pct,
  CAST(CAST(sign(repay) * sign(mden) * ((2 * abs(repay) * 100 + abs(mden)) // (2 * abs(mden))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS monthly_payment,
  CAST(CAST(sign(repay) * sign(pden) * ((2 * abs(repay) * 10000 + abs(pden)) // (2 * abs(pden))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS payment_to_income_pct
FROM q
