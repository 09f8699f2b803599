-- Per loan and scenario: payments, interest, amount paid and interest saved.
WITH per AS (
  SELECT loan_id, scenario, CAST(count(*) AS BIGINT) AS payments,
         CAST(coalesce(sum(interest), 0) AS DECIMAL(28,2)) AS total_interest,
         CAST(sum(payment) AS DECIMAL(28,2)) AS total_paid, max(pay_month) AS last_month
  FROM loan_schedules GROUP BY 1, 2)
SELECT p.*, CAST(b.total_interest - p.total_interest AS DECIMAL(28,2)) AS interest_saved
FROM per p LEFT JOIN per b ON b.loan_id = p.loan_id AND b.scenario = 'Обычный'
