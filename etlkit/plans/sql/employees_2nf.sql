-- Distinct (employee, name, city code, home city) after filling ids.
SELECT DISTINCT employee_id, name, city_code, home_city FROM ({shared_employee_filled}) f
