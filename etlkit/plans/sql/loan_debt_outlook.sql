-- What all loans owe at the end of each month, per scenario.
WITH months AS (
  SELECT scenario, CAST(unnest(generate_series(date_trunc('month', min(pay_month)),
                                               date_trunc('month', max(pay_month)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM loan_schedules GROUP BY scenario),
owed AS (
  SELECT m.scenario, m.month, s.loan_id,
         last(s.balance ORDER BY s.pay_month, s.payment_no, s.row_no) AS balance
  FROM months m JOIN loan_schedules s ON s.scenario = m.scenario AND s.pay_month < m.month + INTERVAL 1 MONTH
  GROUP BY ALL)
SELECT scenario, month, CAST(sum(balance) AS DECIMAL(28,2)) AS debt, count(*) FILTER (balance > 0) AS open_loans
FROM owed GROUP BY scenario, month
