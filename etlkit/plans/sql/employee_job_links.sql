-- De-duplicated employee-job links after filling ids.
SELECT DISTINCT employee_id, job_code FROM ({shared_employee_filled}) f WHERE employee_id IS NOT NULL
