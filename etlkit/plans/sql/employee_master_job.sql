-- Employees with the most frequent name, city code and city name of their keys.
WITH f AS ({shared_employee_filled}),
names AS (SELECT employee_id, first(name ORDER BY n DESC, name) AS name FROM (
  SELECT employee_id, name, count(*) AS n FROM f WHERE name IS NOT NULL GROUP BY ALL) GROUP BY 1),
codes AS (SELECT employee_id, first(city_code ORDER BY n DESC, city_code) AS city_code FROM (
  SELECT employee_id, city_code, count(*) AS n FROM f WHERE city_code IS NOT NULL GROUP BY ALL) GROUP BY 1),
cities AS (SELECT city_code, first(home_city ORDER BY n DESC, home_city) AS home_city FROM (
  SELECT city_code, home_city, count(*) AS n FROM f WHERE home_city IS NOT NULL GROUP BY ALL) GROUP BY 1)
SELECT employee_id, name, city_code, home_city
FROM (SELECT DISTINCT employee_id FROM f WHERE employee_id IS NOT NULL)
LEFT JOIN names USING (employee_id) LEFT JOIN codes USING (employee_id) LEFT JOIN cities USING (city_code)
