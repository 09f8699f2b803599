-- Per city: runs answered by both providers, mean signed and absolute difference.
WITH per AS (
  SELECT city, run_id, avg(temperature) FILTER (WHERE service = 'Yandex') AS a,
         avg(temperature) FILTER (WHERE service = 'OpenWeather') AS b
  FROM ({shared_weather_readings}) r WHERE temperature IS NOT NULL GROUP BY 1, 2)
SELECT city, CAST(count(*) AS BIGINT) AS runs, avg(a - b) AS mean_diff, avg(abs(a - b)) AS mean_abs_diff
FROM per WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY city
