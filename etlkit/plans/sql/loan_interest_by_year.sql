-- Interest and principal paid per loan, scenario and calendar year.
SELECT loan_id, scenario, CAST(year(pay_month) AS INTEGER) AS pay_year,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(coalesce(sum(interest), 0) AS DECIMAL(28,2)) AS interest_paid,
       CAST(sum(principal) AS DECIMAL(28,2)) AS principal_paid
FROM loan_schedules GROUP BY 1, 2, 3
