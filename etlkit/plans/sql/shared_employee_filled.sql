-- Employee sheet rows with the id filled down each (path, sheet) by row number.
SELECT path, sheet, row_no,
       last_value(employee_id IGNORE NULLS) OVER (
         PARTITION BY path, sheet ORDER BY row_no
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS employee_id,
       name, job_code, job, city_code, home_city
FROM employee_sheet
