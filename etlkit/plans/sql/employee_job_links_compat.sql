-- Legacy links: rows carrying an id themselves, no fill, no de-duplication.
SELECT employee_id, job_code FROM employee_sheet WHERE employee_id IS NOT NULL
