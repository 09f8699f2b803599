-- Distinct employees per (job, home city code).
SELECT job_code, city_code, CAST(count(DISTINCT employee_id) AS BIGINT) AS employees
FROM ({shared_employee_filled}) f WHERE employee_id IS NOT NULL GROUP BY job_code, city_code
