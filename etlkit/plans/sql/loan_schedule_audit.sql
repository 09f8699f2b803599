-- Faults per repayment schedule, each counted by comparing its rows with one another.
WITH s AS (SELECT *, row_number() OVER () AS n FROM loan_schedules),
pairs AS (
  SELECT a.n, coalesce(bool_or(b.row_no < a.row_no AND b.payment_no > a.payment_no), false) AS displaced,
         bool_or(b.payment_no = a.payment_no - 1)
         AND NOT coalesce(bool_or(b.payment_no = a.payment_no - 1
                                  AND b.balance = a.balance + a.principal), false) AS broken
  FROM s a JOIN s b ON a.loan_id = b.loan_id AND a.scenario = b.scenario GROUP BY a.n)
SELECT loan_id, scenario, count(*) AS payments, count(*) - count(DISTINCT payment_no) AS repeated,
       greatest(max(payment_no), 0) - count(DISTINCT payment_no) FILTER (payment_no > 0) AS missing,
       count(*) FILTER (displaced) AS displaced, count(*) FILTER (interest IS NULL) AS blank_interest,
       count(*) FILTER (payment <> principal + interest) AS unbalanced, count(*) FILTER (broken) AS broken
FROM s JOIN pairs USING (n) GROUP BY 1, 2
