-- Distinct (employee, name, city code) after filling ids.
SELECT DISTINCT employee_id, name, city_code FROM ({shared_employee_filled}) f
