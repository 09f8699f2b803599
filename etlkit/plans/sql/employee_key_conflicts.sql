-- Keys with two or more values of a column that they should determine.
WITH f AS ({shared_employee_filled}),
p AS (SELECT 'employee_id' AS key_column, employee_id AS key_value, 'name' AS attribute, name AS value FROM f
      UNION ALL SELECT 'employee_id', employee_id, 'city_code', CAST(city_code AS VARCHAR) FROM f
      UNION ALL SELECT 'city_code', CAST(city_code AS VARCHAR), 'home_city', home_city FROM f
      UNION ALL SELECT 'job_code', job_code, 'job', job FROM f)
SELECT key_column, key_value, attribute, CAST(count(DISTINCT value) AS BIGINT) AS variants
FROM p WHERE key_value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT value) > 1
