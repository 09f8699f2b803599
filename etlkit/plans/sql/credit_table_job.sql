-- Schedules in sheet order with running totals missing where the input is, plus loan years.
SELECT *, CASE WHEN principal IS NOT NULL THEN CAST(sum(principal) OVER w AS DECIMAL(18,2)) END
            AS cum_principal,
          CASE WHEN interest IS NOT NULL THEN CAST(sum(interest) OVER w AS DECIMAL(18,2)) END
            AS cum_interest,
          round_even(payment_no / 12.0, 1) AS loan_year
FROM loan_schedules
WINDOW w AS (PARTITION BY loan_id, scenario ORDER BY row_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
