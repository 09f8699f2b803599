-- Distinct city codes and names.
SELECT DISTINCT city_code, home_city FROM employee_sheet
