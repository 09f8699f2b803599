-- Distinct job codes and titles.
SELECT DISTINCT job_code, job FROM employee_sheet
